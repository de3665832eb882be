"""Rating queries over the landed ``feedback_log`` table.

Landed copies are removed first by ``unique_records``, whose map-side partial
aggregation collapses even a record copied very many times before any shuffle.
Running results then use ``operators.running.running_totals``: per-hour
totals spread a hot location over many tasks instead of one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import ratings as ops
from shopstream.sources import read_landed, unique_records


def _feedback(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each feedback record with a location; the location filter
    runs before the copy removal and reaches the scan."""
    located = ops.located(read_landed(spark, folder, "feedback_log"))
    return unique_records(located.select("record_ts", "record_partition", "record_offset", "record_key", "location", "rating"))


def rating_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per location over all history."""
    return ops.rating_average(_feedback(spark, folder))


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rating counts and mean per location."""
    return ops.rating_histogram(_feedback(spark, folder))


def rating_histogram_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Rating histogram in its compatibility form: off-by-one counts, biased mean."""
    return ops.rating_histogram(_feedback(spark, folder), literal=True)


def running_rating_average(spark: SparkSession, folder: str) -> DataFrame:
    """Per record, the mean rating at its location so far."""
    return ops.running_rating_average(_feedback(spark, folder))


def running_rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per record, the rating histogram and mean at its location so far."""
    return ops.running_rating_histogram(_feedback(spark, folder))


def running_rating_histogram_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Running histogram in its compatibility form: off-by-one counts, biased mean."""
    return ops.running_rating_histogram(_feedback(spark, folder), literal=True)


# --- the same results in SQL -------------------------------------------------

_LOCATED = "(SELECT DISTINCT * FROM feedback_log WHERE location IS NOT NULL)"
_ROUND = "floor({m} * 10 + 0.5) / 10"

RATING_AVERAGE_SQL = f"""
SELECT location, {_ROUND.format(m="CAST(sum(rating) AS DOUBLE) / count(*)")} AS averageRating
FROM {_LOCATED} GROUP BY location
"""

RATING_HISTOGRAM_SQL = f"""
WITH per_value AS (SELECT location, rating, count(*) AS n FROM {_LOCATED} GROUP BY location, rating)
SELECT location,
       {_ROUND.format(m="CAST(sum(CAST(rating AS BIGINT) * n) AS DOUBLE) / sum(n)")} AS averageRating,
       map_from_entries(list(struct_pack(k := rating, v := n) ORDER BY rating)) AS ratingMap
FROM per_value GROUP BY location
"""

RATING_HISTOGRAM_AS_WRITTEN_SQL = f"""
WITH per_value AS (SELECT location, rating, count(*) AS n FROM {_LOCATED} GROUP BY location, rating)
SELECT location,
       {_ROUND.format(m="CAST(1 + sum(CAST(rating AS BIGINT) * (n + 1)) AS DOUBLE) / sum(n + 1)")}
         AS averageRating,
       map_from_entries(list(struct_pack(k := rating, v := n + 1) ORDER BY rating)) AS ratingMap
FROM per_value GROUP BY location
"""

RUNNING_RATING_AVERAGE_SQL = f"""
SELECT record_partition, record_offset, record_key, location,
       {_ROUND.format(m="CAST(sum(rating) OVER w AS DOUBLE) / count(*) OVER w")} AS averageRating
FROM {_LOCATED}
WINDOW w AS (PARTITION BY location ORDER BY record_ts, record_partition, record_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_RUNNING = """(SELECT record_partition, record_offset, record_key, location, rating,
        histogram(rating) OVER w AS h, sum(rating) OVER w AS s, count(*) OVER w AS n
 FROM {located}
 WINDOW w AS (PARTITION BY location ORDER BY record_ts, record_partition, record_offset
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

RUNNING_RATING_HISTOGRAM_SQL = f"""
SELECT record_partition, record_offset, record_key, location,
       {_ROUND.format(m="CAST(s AS DOUBLE) / n")} AS averageRating,
       map_from_entries(list_transform(map_entries(h), lambda e: struct_pack(k := e.key, v := CAST(e.value AS BIGINT))))
         AS ratingMap
FROM {_RUNNING.format(located=_LOCATED)}
"""

RUNNING_RATING_HISTOGRAM_AS_WRITTEN_SQL = f"""
SELECT record_partition, record_offset, record_key, location,
       {_ROUND.format(m="CAST(1 + s + list_sum(map_keys(h)) AS DOUBLE) / (n + len(map_keys(h)))")}
         AS averageRating,
       map_from_entries(list_transform(map_entries(h),
                                       lambda e: struct_pack(k := e.key, v := CAST(e.value AS BIGINT) + 1)))
         AS ratingMap
FROM {_RUNNING.format(located=_LOCATED)}
"""
