"""The promotion job that stops at malformed input instead of setting it aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import promotions as promo
from shopstream.sources import decode_promotions, unique_records
from shopstream.streaming.jobs import landed_stream, sink_dir, stage_path, start_batches
from shopstream.streaming.keyed_table import KeyedTable
from shopstream.streaming.runner import batch_path, commit_batch, committed_batches, kept_frames, read_folder, refuse_same_path, run_to_end

_QUERY = "promotion_fail"
_RECORD = ["record_partition", "record_offset", "record_key", "value"]


class MalformedInput(ValueError):
    """Input that doesn't decode, under the policy of stopping there."""


def barrier_table(run_dir: str) -> KeyedTable:
    """The first bad record of each partition that has one: nothing from it on is published."""
    schema = "record_partition INT, record_offset BIGINT, record_key STRING, value STRING"
    return KeyedTable(stage_path(run_dir, "first_bad"), schema, ("record_partition",), buckets=1)


def run_strict_promotions(spark: SparkSession, source: str | DataFrame, run_dir: str, max_files: int | None = None) -> None:
    """Publish the upper-cased promotion codes of all records that are there, up to each
    partition's first bad one; then raise ``MalformedInput`` naming a bad record, if any.

    Micro-batches may bring a partition's records in any order, so they only stage what
    they decode and lower the barriers. Once all are read, everything staged below the
    barriers goes out as one committed batch. Barriers are kept: run again with the same
    ``run_dir``, the job reads what is new and publishes more of sound partitions only.
    """
    if not isinstance(source, DataFrame):
        refuse_same_path(source, sink_dir(run_dir))
    barriers, staged = barrier_table(run_dir), stage_path(run_dir, "decoded")

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        with kept_frames() as keep:
            batch = keep(batch)
            bad = batch.filter(~F.col("decoded")).select(*_RECORD).unionByName(barriers.before(session, batch_id))
            first = F.min_by(F.struct("record_offset", "record_key", "value"), "record_offset").alias("first")
            lowest = keep(bad.groupBy("record_partition").agg(first).select("record_partition", "first.*"))
            barriers.put(lowest, batch_id)
            good = _below(batch.filter("decoded"), lowest).select(*promo.ENVELOPE_COLS, F.upper("promotionCode").alias("promotionCode"))
            good.write.mode("overwrite").parquet(f"{staged}/batch_id={batch_id}")

    records = unique_records(landed_stream(spark, source, "promotion_wire", max_files))
    run_to_end(start_batches(decode_promotions(records, strict=True), step, run_dir, _QUERY, True))
    _release(spark, run_dir)
    first = barriers.current(spark).orderBy("record_partition").first()
    if first is not None:
        raise MalformedInput(f"partition {first['record_partition']}, offset {first['record_offset']}: not a promotion: {first['value']!r}")


def _below(rows: DataFrame, barriers: DataFrame) -> DataFrame:
    """Rows before their partition's barrier."""
    limits = barriers.select("record_partition", F.col("record_offset").alias("_limit"))
    return rows.join(limits, "record_partition", "left").filter("_limit is null or record_offset < _limit").drop("_limit")


def _release(spark: SparkSession, run_dir: str) -> None:
    """Publish what was staged since the last release, below the barriers."""
    staged = read_folder(spark, stage_path(run_dir, "decoded"))
    if staged is None:
        return
    released = committed_batches(spark, sink_dir(run_dir)).agg(F.max("batch_id")).first()[0]
    latest = staged.agg(F.max("batch_id")).first()[0]
    if latest is None or (released is not None and latest <= released):
        return
    new = staged if released is None else staged.filter(F.col("batch_id") > released)
    rows = _below(new.drop("batch_id"), barrier_table(run_dir).current(spark))
    rows.write.mode("overwrite").parquet(batch_path(sink_dir(run_dir), "promotion", latest))
    commit_batch(spark, sink_dir(run_dir), _QUERY, latest, ["promotion"])


def stop_report(spark: SparkSession, run_dir: str) -> DataFrame:
    """Where each partition stopped: its first bad record, and the number of good ones before."""
    barriers = barrier_table(run_dir).current(spark)
    staged = read_folder(spark, stage_path(run_dir, "decoded"))
    if staged is None:
        return barriers.withColumn("good_before", F.lit(0).cast("long"))
    good = _below(staged, barriers).groupBy("record_partition").agg(F.count(F.lit(1)).alias("good_before"))
    return barriers.join(good, "record_partition", "left").select(*_RECORD, F.coalesce("good_before", F.lit(0)).alias("good_before"))
