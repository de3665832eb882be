"""Landed topic tables.

Each table holds topic records as they arrived: an envelope
(record_key, record_ts, record_partition, record_offset) plus the payload.
Landing was at-least-once, so a record may appear more than once; copies share
(record_partition, record_offset) and are identical rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopstream.schemas import LANDED, RECORD_ID


#: Most files that one micro-batch takes: a backlog is worked off in several.
FILES_PER_BATCH = 256


def table_path(folder: str, name: str) -> str:
    """Location of a landed table inside a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one landed table with its fixed schema."""
    return spark.read.schema(LANDED[name]).parquet(table_path(folder, name))


def stream_landed(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of landed files of one topic, with the fixed schema.

    ``path`` is a Parquet file or a folder that receives new files; each
    micro-batch takes at most ``max_files_per_trigger`` (default
    ``FILES_PER_BATCH``) of the files that appeared since the last one.
    """
    reader = spark.readStream.schema(LANDED[name]).option("maxFilesPerTrigger", str(max_files_per_trigger or FILES_PER_BATCH))
    if path.endswith(".parquet"):
        # A pattern may match a file as well as a folder, on any storage.
        path = path[:-1] + "[t]"
    return reader.parquet(path)


def unique_records(df: DataFrame, *extra_key: str) -> DataFrame:
    """One row per landed record (plus ``extra_key`` for exploded rows).

    Copies are identical, so keeping any one is exact. Row-wise operators may
    run before this step: they commute with it and shrink what is shuffled.
    On a stream the seen keys live in the state store. A batch compares whole rows,
    which aggregates by hashing, without sorts.
    """
    if not df.isStreaming:
        return df.distinct()
    return df.dropDuplicates(RECORD_ID + list(extra_key))
