"""Running (cumulative) totals per key that stay parallel on hot keys.

A plain ``sum().over(partitionBy(key).orderBy(...))`` sends every row of a key
to one task, and a single location or item can hold a large share of all rows.
Instead the rows are cut into time buckets:

1. rows are exchanged once, on (key, bucket), and sorted by the ordering;
   repeated copies of a record sit next to each other there and are dropped;
2. a window inside each (key, bucket) gives the running sum of the bucket;
3. bucket totals are summed, each task's rows before they move, and a
   small window over them gives each bucket the total of all earlier buckets
   of its key;
4. those offsets are joined back; adaptive execution broadcasts them when their
   measured size is small, or shuffles only that small side otherwise.

The bucket must never decrease along the ordering, e.g. the hour of the first
ordering column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.joins import join_small

#: Rows of one key that a time bucket may hold before it is cut.
MOST_ROWS = 1_000_000

#: Hashes by which the rows of keys are counted.
_KEY_HASHES = 65_536


def running_totals(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: dict[str, Column],
    bucket: Column,
    unique_by: list[str] | None = None,
) -> DataFrame:
    """``df`` plus one column per ``values`` entry holding the sum of that
    value over the rows of the same ``keys`` up to and including this row in
    ``order``. Key columns must not be null.

    ``unique_by`` names the columns identifying a record; rows repeating an
    earlier row's identity are copies and are dropped. They must be part of
    ``order`` so that copies are adjacent. This is a guard: callers should
    remove copies first with ``sources.unique_records``, which collapses them
    map-side, because every copy of a record lands in the same task here.
    """
    names = list(values)
    rows = df.withColumn("_bucket", bucket)
    for name, expr in values.items():
        rows = rows.withColumn(f"_v_{name}", expr.cast("long"))
    valued = rows
    rows = rows.repartition(*keys, "_bucket")
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    if unique_by:
        repeats = reduce(
            lambda a, b: a & b,
            [F.lag(c).over(in_bucket).eqNullSafe(F.col(c)) for c in unique_by],
        )
        rows = rows.withColumn("_repeat", F.coalesce(repeats, F.lit(False)))
        rows = rows.filter(~F.col("_repeat")).drop("_repeat")
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("*", *[F.sum(f"_v_{n}").over(so_far).alias(f"_r_{n}") for n in names])
    # summed before the exchange where no copies are to be dropped, so that only sums move
    counted = rows if unique_by else valued
    totals = counted.groupBy(*keys, "_bucket").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}") for n in names],
    )
    joined = rows.join(offsets, on=[*keys, "_bucket"], how="inner")
    return joined.select(*df.columns, *[(F.col(f"_o_{n}") + F.col(f"_r_{n}")).alias(n) for n in names])


def hour_bucket(ts: str = "record_ts") -> Column:
    """Hour of a timestamp, the default bucket of running totals."""
    return F.date_trunc("hour", F.col(ts))


def hash_of(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_KEY_HASHES))


def busy_hashes(df: DataFrame, keys: list[str], most_rows: int = MOST_ROWS) -> list[int]:
    """Hashes of the keys with more than ``most_rows`` rows, and maybe of others. Hashes are
    counted, not keys, so the counts that move are few however many keys there are."""
    counts = df.groupBy(hash_of(keys).alias("_hash")).count()
    return [row[0] for row in counts.where(F.col("count") > most_rows).collect()]


def sized_buckets(df: DataFrame, keys: list[str], most_rows: int = MOST_ROWS, ts: str = "record_ts") -> DataFrame:
    """``df`` plus ``_slot``, a time bucket of each key that holds about ``most_rows`` rows at most.

    A key with few rows is one bucket. Those of busy keys are hours, and an hour with more
    rows is cut after minutes, where their running count passes a multiple of ``most_rows``.
    So a key with a third of all rows still spreads over many tasks; only a single minute
    stays whole. The slots of full hours are few, and joined without moving the rows. Slots
    never decrease with time.
    A key that shares its hash with a busy one is cut by hours too.
    """
    hour, minute = F.date_trunc("hour", ts), F.date_trunc("minute", ts)
    key_hash, busy = hash_of(keys), busy_hashes(df, keys, most_rows)
    start = F.timestamp_seconds(F.lit(0))
    if not busy:
        return df.withColumn("_slot", F.struct(start.alias("hour"), F.lit(0).cast("long").alias("part")))
    crowded = df.where(key_hash.isin(busy))
    full = crowded.groupBy(*keys, hour.alias("_hour")).count().where(F.col("count") > most_rows).select(*keys, "_hour")
    minutes = crowded.groupBy(*keys, hour.alias("_hour"), minute.alias("_minute")).count().join(full, [*keys, "_hour"], "left_semi")
    so_far = F.sum("count").over(Window.partitionBy(*keys, "_hour").orderBy("_minute"))
    cut = minutes.select(*keys, "_minute", F.floor((so_far - F.col("count")) / most_rows).alias("_part"))
    rows = join_small(df.withColumn("_minute", minute), cut, [*keys, "_minute"])
    slot = F.struct(F.when(key_hash.isin(busy), hour).otherwise(start).alias("hour"), F.coalesce("_part", F.lit(0)).alias("part"))
    return rows.select(*df.columns, slot.alias("_slot"))


def neighbour(df: DataFrame, keys: list[str], order: str, value: str, bucket: Column, after: bool = False) -> DataFrame:
    """``df`` plus ``near``: a struct of the ``value`` that the row just before has (with
    ``after``, the row just after) among those of the same ``keys`` by ``order``, or null
    without such a row. Rows of a key have different ``order`` values. As above, only
    one row of each bucket is looked at across buckets.
    """
    step, edge = (F.lead, F.min_by) if after else (F.lag, F.max_by)
    rows = df.withColumn("_bucket", bucket).repartition(*keys, "_bucket")
    rows = rows.withColumn("_within", step(F.struct(value)).over(Window.partitionBy(*keys, "_bucket").orderBy(order)))
    edges = rows.groupBy(*keys, "_bucket").agg(edge(F.struct(value), order).alias("_edge"))
    handed = edges.select(*keys, "_bucket", step("_edge").over(Window.partitionBy(*keys).orderBy("_bucket")).alias("_handed"))
    return rows.join(handed, [*keys, "_bucket"]).select(*df.columns, F.coalesce("_within", "_handed").alias("near"))


def carry_forward(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    bucket: Column,
) -> DataFrame:
    """``df`` plus ``<value>_so_far``: the last non-null ``value`` among the
    rows of the same ``keys`` up to and including this row in ``order``.

    Like ``running_totals`` the rows are cut into buckets that never decrease
    along the ordering: a window inside each (key, bucket) carries the value
    forward, and the last value of each bucket is handed to later buckets
    through a small per-bucket table, so a hot key spreads over many tasks.
    """
    rows = df.withColumn("_bucket", bucket).repartition(*keys, "_bucket")
    within = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = rows.withColumn("_within", F.last(value, ignorenulls=True).over(within))
    per_bucket = rows.groupBy(*keys, "_bucket").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_last")
    )
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    handed = per_bucket.select(*keys, "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_handed"))
    joined = rows.join(handed, on=[*keys, "_bucket"], how="inner")
    return joined.select(*df.columns, F.coalesce(F.col("_within"), F.col("_handed")).alias(f"{value}_so_far"))
