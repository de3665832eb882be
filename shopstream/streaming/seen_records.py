"""Recognising records that a topic delivered before, by ranges of offsets.

A topic partition numbers its records, so those seen are mostly one unbroken range. Kept
are such ranges, not record ids: what is stored grows with the gaps in a partition, plus
one row for each ``BLOCK`` offsets. A late copy is recognised however late it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.schemas import RECORD_ID
from shopstream.streaming.keyed_table import KeyedTable

#: Offsets whose ranges share one stored row. No row can hold more than half as many ranges.
BLOCK = 65_536

_BLOCK_KEY = ["record_partition", "block"]


def seen_ranges(path: str) -> KeyedTable:
    """The offsets seen in each block of a topic partition, as sorted ranges without overlap."""
    schema = "record_partition INT, block BIGINT, ranges ARRAY<STRUCT<first: BIGINT, last: BIGINT>>"
    return KeyedTable(path, schema, tuple(_BLOCK_KEY))


def unseen(batch: DataFrame, before: DataFrame) -> DataFrame:
    """One row for each record of ``batch`` whose offset is in no range of ``before``.
    A missing partition or offset counts as a value of its own."""
    rows = batch.dropDuplicates(RECORD_ID).withColumn("_block", _block())
    offset = F.col("record_offset")
    seen = F.exists("ranges", lambda r: offset.between(r["first"], r["last"]) | (offset.isNull() & r["first"].isNull()))
    known = before.select(F.col("record_partition").alias("_partition"), "block", "ranges")
    same = F.col("record_partition").eqNullSafe(F.col("_partition")) & F.col("_block").eqNullSafe(F.col("block"))
    return rows.join(known, same, "left").where(~F.coalesce(seen, F.lit(False))).select(*batch.columns)


def with_offsets(before: DataFrame, records: DataFrame) -> DataFrame:
    """The ranges of ``before`` grown by the offsets of ``records``; touching ranges become one."""
    old = before.select(*_BLOCK_KEY, F.inline("ranges"))
    new = records.select("record_partition", _block().alias("block"), F.col("record_offset").alias("first"), F.col("record_offset").alias("last"))
    ordered = Window.partitionBy(*_BLOCK_KEY).orderBy("first")
    reached = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first") <= reached + 1, 0).otherwise(1)
    numbered = old.unionByName(new).withColumn("starts", starts).withColumn("range", F.sum("starts").over(ordered))
    ranges = numbered.groupBy(*_BLOCK_KEY, "range").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return ranges.groupBy(*_BLOCK_KEY).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges"))


def touched_blocks(batch: DataFrame) -> DataFrame:
    return batch.select("record_partition", _block().alias("block")).distinct()


def _block():
    return F.floor(F.col("record_offset") / BLOCK)
