"""Flash-sale vote queries over the landed ``vote_log`` table.

Latest-vote and tally results are insensitive to duplicated records, so they
skip the de-duplication exchange: one exchange on customer (after map-side
``max_by``) and one on item (after map-side sums). Per-record results remove
copies first with ``unique_records``, which collapses them map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import votes as ops
from shopstream.sources import read_landed, unique_records


def _votes(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "vote_log")


def votes_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Votes re-keyed by customer."""
    return unique_records(ops.by_customer(_votes(spark, folder)))


def non_null_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Vote records without deletion records, flattened."""
    return unique_records(ops.drop_null_votes(_votes(spark, folder)))


def sale_hour_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Vote records cast during the sale hour, flattened, nulls kept."""
    return unique_records(ops.flatten(ops.time_gate(_votes(spark, folder))))


def latest_vote_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's current vote."""
    return ops.current_votes(ops.considered(_votes(spark, folder)))


def vote_tally(spark: SparkSession, folder: str) -> DataFrame:
    """Customers currently voting for each item, 0 for items that lost all."""
    return ops.tally(ops.considered(_votes(spark, folder)))


def gated_vote_tally(spark: SparkSession, folder: str) -> DataFrame:
    """The tally over votes cast during the sale hour only."""
    return ops.tally(ops.considered(ops.time_gate(_votes(spark, folder))))


def vote_retractions(spark: SparkSession, folder: str) -> DataFrame:
    """Signed per-item deltas behind the tally."""
    deltas = ops.retractions(unique_records(ops.considered(_votes(spark, folder))))
    return deltas.select("record_partition", "record_offset", "customerId", "itemName", "delta")


def vote_tally_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Successive counts of each item after every change, with the
    record that caused it."""
    deltas = ops.retractions(unique_records(ops.considered(_votes(spark, folder))))
    return ops.tally_changelog(deltas)


# --- the same results in SQL -------------------------------------------------

_VOTES = """(SELECT DISTINCT record_partition, record_offset, record_key, record_ts,
        vote.customerId AS customerId, vote.itemName AS itemName, vote IS NULL AS deleted
 FROM vote_log)"""
_CONSIDERED = f"(SELECT * FROM {_VOTES} WHERE NOT deleted AND customerId IS NOT NULL)"
_GATED = (
    f"(SELECT * FROM {_CONSIDERED} WHERE date_trunc('millisecond', record_ts) "
    "BETWEEN TIMESTAMPTZ '2026-03-10 09:00:00+00' AND TIMESTAMPTZ '2026-03-10 10:00:00+00')"
)

VOTES_BY_CUSTOMER_SQL = f"""
SELECT record_partition, record_offset, customerId AS record_key, itemName FROM {_VOTES} WHERE NOT deleted
"""

NON_NULL_VOTES_SQL = f"""
SELECT record_partition, record_offset, record_key, record_ts, customerId, itemName
FROM {_VOTES} WHERE NOT deleted
"""

SALE_HOUR_VOTES_SQL = f"""
SELECT record_partition, record_offset, record_key, record_ts, customerId, itemName
FROM {_VOTES}
WHERE date_trunc('millisecond', record_ts)
      BETWEEN TIMESTAMPTZ '2026-03-10 09:00:00+00' AND TIMESTAMPTZ '2026-03-10 10:00:00+00'
"""

_LAST = """(SELECT customerId, itemName, record_partition, record_offset FROM {src}
 QUALIFY row_number() OVER (PARTITION BY customerId ORDER BY record_offset DESC, record_partition DESC) = 1)"""

LATEST_VOTE_SNAPSHOT_SQL = f"SELECT * FROM {_LAST.format(src=_CONSIDERED)} WHERE itemName IS NOT NULL"

_TALLY = """
SELECT i.itemName, CAST(count(l.customerId) AS BIGINT) AS votes
FROM (SELECT DISTINCT itemName FROM {src} WHERE itemName IS NOT NULL) i
LEFT JOIN {last} l ON l.itemName = i.itemName
GROUP BY i.itemName
"""

VOTE_TALLY_SQL = _TALLY.format(src=_CONSIDERED, last=_LAST.format(src=_CONSIDERED))

GATED_VOTE_TALLY_SQL = _TALLY.format(src=_GATED, last=_LAST.format(src=_GATED))

VOTE_RETRACTIONS_SQL = f"""
WITH steps AS (
  SELECT record_partition, record_offset, customerId, itemName AS q,
         lag(itemName) OVER (PARTITION BY customerId ORDER BY record_offset, record_partition) AS p
  FROM {_CONSIDERED}
)
SELECT record_partition, record_offset, customerId, p AS itemName, -1 AS delta
FROM steps WHERE p IS NOT NULL AND p IS DISTINCT FROM q
UNION ALL
SELECT record_partition, record_offset, customerId, q AS itemName, 1 AS delta
FROM steps WHERE q IS NOT NULL AND p IS DISTINCT FROM q
"""

VOTE_TALLY_CHANGELOG_SQL = f"""
WITH steps AS (
  SELECT record_partition, record_offset, record_ts, customerId, itemName AS q,
         lag(itemName) OVER (PARTITION BY customerId ORDER BY record_offset, record_partition) AS p
  FROM {_CONSIDERED}
), deltas AS (
  SELECT record_partition, record_offset, record_ts, customerId, p AS itemName, -1 AS delta
  FROM steps WHERE p IS NOT NULL AND p IS DISTINCT FROM q
  UNION ALL
  SELECT record_partition, record_offset, record_ts, customerId, q AS itemName, 1 AS delta
  FROM steps WHERE q IS NOT NULL AND p IS DISTINCT FROM q
)
SELECT record_partition, record_offset, record_ts, customerId, itemName, delta,
       CAST(sum(delta) OVER (PARTITION BY itemName ORDER BY record_ts, record_partition, record_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS votes
FROM deltas
"""
