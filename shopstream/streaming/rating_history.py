"""What a stream of running ratings has seen: its records, and counts of them by hour and day.

A running rating depends on all earlier records of its location, and records may arrive
after later ones. A micro-batch changes results only at its own locations, and there only
from its earliest record on. Those records are read again from that record's hour; what came
before is the sum of a location's whole days and of the whole hours of that one day.

* ``<path>/records/batch_id=N/day=D``  records
* ``<path>/hours/batch_id=N/day=D``    their number for each location, hour and rating
* ``<path>/days/batch_id=N``           and for each location, day and rating

A batch that runs again after a stop sees only the batches before it, and replaces its own files.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.ratings import ORDER_COLS

RECORD = ["record_partition", "record_offset", "record_key", "record_ts", "location", "rating"]

_SCHEMAS = {
    "records": "record_partition INT, record_offset BIGINT, record_key STRING, record_ts TIMESTAMP, location STRING, rating INT, batch_id BIGINT, day BIGINT",
    "hours": "location STRING, hour BIGINT, rating INT, n BIGINT, batch_id BIGINT, day BIGINT",
    "days": "location STRING, day BIGINT, rating INT, n BIGINT, batch_id BIGINT",
}


def _number(time: Column, seconds: int) -> Column:
    """Number of the UTC hour or day of a time, whatever the session's time zone."""
    return F.floor(F.unix_seconds(time) / F.lit(seconds)).cast("long")


def _day(time: Column) -> Column:
    return _number(time, 86400)


def _hour(time: Column) -> Column:
    return _number(time, 3600)


def first_changes(batch: DataFrame) -> DataFrame:
    """For each location of a batch its earliest record's place in the order, as ``_since``."""
    return batch.groupBy("location").agg(F.min(F.struct(*ORDER_COLS)).alias("_since"))


@dataclass(frozen=True)
class RatingHistory:
    path: str

    def affected(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """The batch's records with all later ones at their locations and those of the same
        hour, and the number ``n`` of all earlier ones for each location and rating."""
        since, began = first_changes(batch), F.col("_since.record_ts")
        first_day = F.lit(batch.agg(F.min(_day(F.col("record_ts")))).first()[0])

        def before(part: str) -> DataFrame:
            return self._stored(batch.sparkSession, part).where(F.col("batch_id") < batch_id)

        later = before("records").where(F.col("day") >= first_day).join(since, "location").where(_hour(F.col("record_ts")) >= _hour(began))
        days = before("days").join(since, "location").where(F.col("day") < _day(began))
        hours = before("hours").where(F.col("day") >= first_day).join(since, "location")
        hours = hours.where((F.col("day") == _day(began)) & (F.col("hour") < _hour(began)))
        counts = days.select("location", "rating", "n").unionByName(hours.select("location", "rating", "n"))
        return later.select(*RECORD).unionByName(batch.select(*RECORD)), counts.groupBy("location", "rating").agg(F.sum("n").alias("n"))

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's records and their counts."""
        rows = batch.select(*RECORD, _day(F.col("record_ts")).alias("day"))
        hours = rows.groupBy("location", "day", _hour(F.col("record_ts")).alias("hour"), "rating").agg(F.count(F.lit(1)).alias("n"))
        days = rows.groupBy("location", "day", "rating").agg(F.count(F.lit(1)).alias("n"))
        # sorted, so that a later batch with few locations skips most of a file
        rows.sortWithinPartitions("day", "location").write.mode("overwrite").partitionBy("day").parquet(self._folder("records", batch_id))
        hours.write.mode("overwrite").partitionBy("day").parquet(self._folder("hours", batch_id))
        days.write.mode("overwrite").parquet(self._folder("days", batch_id))

    def _folder(self, part: str, batch_id: int) -> str:
        return os.path.join(self.path, part, f"batch_id={batch_id}")

    def _stored(self, spark: SparkSession, part: str) -> DataFrame:
        try:
            return spark.read.schema(_SCHEMAS[part]).parquet(os.path.join(self.path, part))
        except Exception as error:  # nothing written yet
            if "PATH_NOT_FOUND" not in str(error):
                raise
            return spark.createDataFrame([], _SCHEMAS[part])
