"""Running streaming queries to completion and publishing their outputs."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.streaming.keyed_table import KeyedTable
from shopstream.streaming.seen_records import touched_blocks, unseen, with_offsets

Outputs = Callable[[DataFrame], dict[str, DataFrame]]


def output_path(sink_dir: str, name: str) -> str:
    """Folder of one output: the partition ``output=<name>`` of the job's sink."""
    return os.path.join(sink_dir, f"output={name}")


def batch_path(sink_dir: str, name: str, batch_id: int) -> str:
    return os.path.join(output_path(sink_dir, name), f"batch_id={batch_id}")


@contextmanager
def kept_frames() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that persists frames until the block ends, for those a micro-batch uses more than once."""
    frames: list[DataFrame] = []

    def keep(frame: DataFrame) -> DataFrame:
        frames.append(frame.persist())
        return frames[-1]

    try:
        yield keep
    finally:
        for frame in frames:
            frame.unpersist()


#: Adaptive plans, also for frames that are persisted.
_ADAPTIVE = ("spark.sql.adaptive.enabled", "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning")


@contextmanager
def adaptive_plans(spark: SparkSession) -> Iterator[None]:
    """Adaptive plans until the block ends. A stream's session has them off, as its own state
    needs a fixed number of partitions; what is made of a micro-batch's rows does not."""
    before = {name: spark.conf.get(name) for name in _ADAPTIVE}
    try:
        for name in _ADAPTIVE:
            spark.conf.set(name, "true")
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _commits_path(sink_dir: str) -> str:
    return f"{sink_dir}-commits"


def commit_batch(spark: SparkSession, sink_dir: str, query: str, batch_id: int, outputs: list[str]) -> None:
    """Record that all outputs of a batch are written. Readers take only recorded batches,
    so a stop between two outputs never shows one without the other."""
    names = F.explode(F.array(*[F.lit(name) for name in outputs]))
    path = os.path.join(_commits_path(sink_dir), f"query={query}", f"batch_id={batch_id}")
    spark.range(0, 1, 1, 1).select(names.alias("output")).write.mode("overwrite").parquet(path)


def committed_batches(spark: SparkSession, sink_dir: str) -> DataFrame:
    """(output, query, batch_id) of every batch whose outputs are all written."""
    schema = "output STRING, query STRING, batch_id BIGINT"
    try:
        return spark.read.schema(schema).parquet(_commits_path(sink_dir))
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def publish_batches(
    stream: DataFrame,
    outputs: Outputs,
    sink_dir: str,
    checkpoint_dir: str,
    name: str,
    output_mode: str = "append",
    available_now: bool = True,
    combine: Callable[[str, DataFrame], DataFrame] | None = None,
    seen: KeyedTable | None = None,
) -> StreamingQuery:
    """Start a query that writes every output of each micro-batch.

    ``outputs`` maps a micro-batch to named frames; each lands in
    ``<sink_dir>/output=<name>/batch_id=<id>``, replaced on replay, which makes
    a replayed batch idempotent. The micro-batch is persisted once for all
    outputs, and committed once all are written (see ``commit_batch``). With ``combine`` (which must give every output the same columns,
    including ``output``) all outputs go out in one write partitioned by
    output and batch, with dynamic partition overwrite. With ``seen`` (see ``seen_ranges``)
    copies of records are dropped, also those of earlier batches.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        with adaptive_plans(batch.sparkSession), kept_frames() as keep:
            if seen is not None:
                before = keep(seen.before(batch.sparkSession, batch_id, touched_blocks(batch)))
                batch = unseen(batch, before)
            batch = keep(batch)
            frames = outputs(batch)
            if combine is None:
                for out, frame in frames.items():
                    frame.write.mode("overwrite").parquet(batch_path(sink_dir, out, batch_id))
            else:
                union = reduce(DataFrame.unionByName, [combine(out, frame) for out, frame in frames.items()])
                (
                    union.withColumn("batch_id", F.lit(batch_id).cast("long"))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("output", "batch_id")
                    .parquet(sink_dir)
                )
            if seen is not None:
                seen.put(with_offsets(before, batch), batch_id)
            commit_batch(batch.sparkSession, sink_dir, name, batch_id, list(frames))

    writer = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="3 seconds")
    return writer.start()


def stage_files(stream: DataFrame, staging_dir: str, checkpoint_dir: str, name: str,
                available_now: bool = True) -> StreamingQuery:
    """Append a stream to a durable Parquet staging table (the file sink's own
    log makes it exactly-once); other queries can read it as a stream."""
    writer = (
        stream.writeStream.queryName(name)
        .format("parquet")
        .option("path", staging_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="3 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def read_output(spark: SparkSession, sink_dir: str, name: str) -> DataFrame | None:
    """Everything that committed batches published to one output, with the ``batch_id`` it
    came in; None when the output never received a batch."""
    rows = read_folder(spark, output_path(sink_dir, name))
    if rows is None:
        return None
    batches = committed_batches(spark, sink_dir).filter(F.col("output") == name).select("batch_id").distinct()
    return rows.join(batches, "batch_id", "left_semi").select(*rows.columns)


def read_folder(spark: SparkSession, path: str) -> DataFrame | None:
    """A folder of Parquet files; None when nothing was written there."""
    try:
        return spark.read.parquet(path)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def decode_count_updates(updates: DataFrame, key: str, count: str) -> DataFrame:
    """Readable (key, count) rows from published count-update records."""
    return updates.select(
        F.decode(F.col("key"), "UTF-8").alias(key),
        F.conv(F.hex(F.col("value")), 16, -10).cast("long").alias(count),
        "batch_id",
    )


def last_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The last published value of each key of an update (changelog) output."""
    value_cols = [c for c in updates.columns if c not in keys and c != "batch_id"]
    last = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_last")
    )
    return last.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in value_cols])


def refuse_same_path(source: str, sink: str) -> None:
    """A job must never publish into the topic it reads: neither folder may be, or hold, the other."""
    a, b = (_plain_path(p) + "/" for p in (source, sink))
    if a.startswith(b) or b.startswith(a):
        raise ValueError(f"output {sink!r} is the job's own input")


def _plain_path(path: str) -> str:
    """A path without the scheme of local files, relative steps and a last slash."""
    path = re.sub(r"^file:/+", "/", path)
    if "://" in path:
        scheme, _, rest = path.partition("://")
        return f"{scheme}://{os.path.normpath(rest)}"
    return os.path.normpath(os.path.abspath(path)).rstrip("/")
