"""Joins between the shop's streams: an order with its payment inside a time
interval, the latest choices of one user on two vote topics, a purchase with
the buyer's latest record as of its time, and enrichment from a small user
table.

The interval and latest-pair joins are equi-joins that Spark shuffles on the
key; on streams the interval join runs as a stream-stream join whose state
watermarks bound. The as-of join needs no pairs at all, and the lookup join
broadcasts only a table whose row count has been checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    within: str,
    how: str = "inner",
) -> DataFrame:
    """Rows of ``right`` whose key equals a ``left`` row's key and whose time
    lies in [left time, left time + within]. ``within`` is an interval text
    such as '30 minutes'. On streams, give both sides a watermark first."""
    lo = F.col(f"l.{left_time}")
    hi = lo + F.expr(f"INTERVAL {within}")
    condition: Column = (
        (F.col(f"l.{key}") == F.col(f"r.{key}"))
        & (F.col(f"r.{right_time}") >= lo)
        & (F.col(f"r.{right_time}") <= hi)
    )
    return left.alias("l").join(right.alias("r"), condition, how)


def latest_per_key(df: DataFrame, key: str, value: str, order: list[str]) -> DataFrame:
    """The last ``value`` of each ``key`` in ``order`` (map-side ``max_by``)."""
    last = df.groupBy(key).agg(F.max_by(F.col(value), F.struct(*order)).alias(value))
    return last


def latest_pair(
    first: DataFrame,
    second: DataFrame,
    key: str,
    value: str,
    order: list[str],
    names: tuple[str, str],
) -> DataFrame:
    """Per key, the latest value on each of two topics side by side; a key
    seen on one topic only has null for the other. Withdrawn (null) latest
    values stay null."""
    a = latest_per_key(first, key, value, order).withColumnRenamed(value, names[0])
    b = latest_per_key(second, key, value, order).withColumnRenamed(value, names[1])
    return a.join(b, on=key, how="full_outer")


def latest_record_as_of(
    facts: DataFrame,
    records: DataFrame,
    key: str,
    fact_time: str,
    record_time: str,
    record_order: list[str],
    bucket_width: str = "1 day",
) -> DataFrame:
    """Each fact with the last record of its key at or before the fact's
    time (an as-of join); ``rec`` is null when no record precedes it.

    Facts and records are interleaved per key in time order (records before
    facts at equal times, then by ``record_order``) and the latest record is
    carried forward with ``running.carry_forward``, which cuts each key into
    time buckets so that a key holding a large share of rows still spreads
    over many tasks. No pair of rows is ever formed.
    """
    from shopstream.operators.running import carry_forward

    rec_cols = list(records.columns)
    fact_cols = list(facts.columns)
    f = facts.select(
        F.col(key).alias("_key"), F.col(fact_time).alias("_time"), F.lit(1).alias("_kind"),
        F.lit(None).cast(records.select(F.struct(*record_order)).schema[0].dataType).alias("_tie"),
        F.struct(*fact_cols).alias("_fact"),
        F.lit(None).cast(records.select(F.struct(*rec_cols)).schema[0].dataType).alias("_rec"),
    )
    r = records.select(
        F.col(key).alias("_key"), F.col(record_time).alias("_time"), F.lit(0).alias("_kind"),
        F.struct(*record_order).alias("_tie"),
        F.lit(None).cast(facts.select(F.struct(*fact_cols)).schema[0].dataType).alias("_fact"),
        F.struct(*rec_cols).alias("_rec"),
    )
    both = f.unionByName(r)
    carried = carry_forward(
        both, keys=["_key"], order=["_time", "_kind", "_tie"], value="_rec",
        bucket=F.window("_time", bucket_width).start,
    )
    return carried.filter(F.col("_kind") == 1).select("_fact.*", F.col("_rec_so_far").alias("rec"))


def join_small(facts: DataFrame, table: DataFrame, key: str | list[str], max_rows: int = 2_000_000,
               how: str = "left") -> DataFrame:
    """Join ``facts`` to a lookup ``table`` on ``key``, broadcasting the table
    only when a count proves it has at most ``max_rows`` rows; larger tables
    take the shuffle join."""
    rows = table.count()
    side = F.broadcast(table) if rows <= max_rows else table
    return facts.join(side, on=key, how=how)


def pick_offer(tier: Column, offers: dict[str, str], default: str) -> Column:
    """The offer for a tier from a fixed mapping; ``default`` otherwise."""
    choice = F.lit(default)
    for name, offer in offers.items():
        choice = F.when(tier == F.lit(name), F.lit(offer)).otherwise(choice)
    return choice
