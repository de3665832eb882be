"""The history of program members' levels, kept right when records arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators.running import neighbour, sized_buckets
from shopstream.streaming.jobs import landed_stream, stage_path, start_batches
from shopstream.streaming.keyed_table import KeyedTable
from shopstream.streaming.runner import kept_frames

MEMBER = ["program", "username"]
_MOMENT = [*MEMBER, "record_ts"]


def level_table(run_dir: str) -> KeyedTable:
    """The level that each member was given at each moment, with the place of that record."""
    place = "STRUCT<record_partition: INT, record_offset: BIGINT, level: STRING>"
    return KeyedTable(stage_path(run_dir, "member_levels"), f"program STRING, username STRING, record_ts TIMESTAMP, given {place}", tuple(_MOMENT))


def start_member_history(
    spark: SparkSession, source: str | DataFrame, run_dir: str, max_files: int | None = None, available_now: bool = True
) -> list[StreamingQuery]:
    """Keep the level table up to date with member records, in whatever order they come.
    Of a member's records of the same time the last by partition and offset counts, so
    copies change nothing. A late record is one more row; ``periods`` then shows it."""
    given = F.struct("record_partition", "record_offset", "level").alias("given")
    records = landed_stream(spark, source, "member_log", max_files).where("program is not null and username is not null")
    levels = level_table(run_dir)

    def step(batch: DataFrame, batch_id: int) -> None:
        with kept_frames() as keep:
            incoming = keep(batch.groupBy(*_MOMENT).agg(F.max("given").alias("given")))
            before = levels.before(batch.sparkSession, batch_id, incoming)
            levels.put(before.unionByName(incoming).groupBy(*_MOMENT).agg(F.max("given").alias("given")), batch_id)

    return [start_batches(records.select(*_MOMENT, given), step, run_dir, "member_history", available_now)]


def periods(levels: DataFrame) -> DataFrame:
    """Periods in which a member's ``level`` stayed the same, from the levels given at each
    ``record_ts``. A null level ends membership; ``valid_to`` is null while a period lasts."""
    slot = F.col("_slot")
    rows = neighbour(sized_buckets(levels, MEMBER), MEMBER, "record_ts", "level", slot)
    starts = rows.where(F.col("near").isNull() | ~F.col("near.level").eqNullSafe(F.col("level"))).drop("near")
    ended = neighbour(starts, MEMBER, "record_ts", "record_ts", slot, after=True)
    return ended.where("level is not null").select(
        *MEMBER, "level", F.col("record_ts").alias("valid_from"), F.col("near.record_ts").alias("valid_to")
    )
