"""Flash-sale vote operators: re-keying, the sale-hour gate, each customer's
current vote, the tally per item and the signed deltas behind it.

A customer's records share one topic partition and arrive in offset order; the
last record decides, and a null item withdraws the vote. Customer ids and item
names compare exactly.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.running import running_totals

#: Default sale hour: 10 March 2026, 09:00 to 10:00 UTC, both ends included.
SALE_DAY = dt.date(2026, 3, 10)
SALE_START = dt.time(9, 0)
SALE_END = dt.time(10, 0)
SALE_ZONE = "UTC"


def flatten(df: DataFrame) -> DataFrame:
    """Envelope plus customerId and itemName; a null vote gives two nulls."""
    return df.select(
        "record_partition",
        "record_offset",
        "record_key",
        "record_ts",
        F.col("vote.customerId").alias("customerId"),
        F.col("vote.itemName").alias("itemName"),
    )


def drop_null_votes(df: DataFrame) -> DataFrame:
    """Records whose whole vote is null are deletions and are dropped; a
    vote with a null item (a withdrawal) is kept."""
    return flatten(df.filter(F.col("vote").isNotNull()))


def by_customer(df: DataFrame) -> DataFrame:
    """Votes keyed by customer, so a later vote replaces an earlier one."""
    return drop_null_votes(df).select(
        "record_partition", "record_offset", F.col("customerId").alias("record_key"), "itemName"
    )


def considered(df: DataFrame) -> DataFrame:
    """Votes that take part in the tally: non-null vote and customer."""
    return drop_null_votes(df).filter(F.col("customerId").isNotNull())


def time_gate(
    df: DataFrame,
    day: dt.date = SALE_DAY,
    start: dt.time = SALE_START,
    end: dt.time = SALE_END,
    zone: str = SALE_ZONE,
) -> DataFrame:
    """Records whose record time, truncated to the millisecond, lies in
    [day start, day end] in ``zone``, both ends included.

    Written as ``lo <= record_ts < hi + 1 ms`` on the raw column so that the
    bounds are literals a Parquet scan can push down.
    """
    lo_ts = _instant(day, start, zone)
    hi_ts = _instant(day, end, zone)
    return df.filter(
        (F.col("record_ts") >= lo_ts) & (F.col("record_ts") < hi_ts + F.expr("INTERVAL 1 MILLISECOND"))
    )


def _instant(day: dt.date, clock: dt.time, zone: str) -> F.Column:
    """The instant of a local date and clock time in ``zone``, as a literal.

    Resolved on the driver with the IANA zone database, so the session time
    zone plays no part.
    """
    local = dt.datetime.combine(day, clock, tzinfo=ZoneInfo(zone))
    return F.lit(local.astimezone(dt.timezone.utc)).cast("timestamp")


def _arrival() -> F.Column:
    """Arrival order of a customer's records."""
    return F.struct("record_offset", "record_partition")


def latest_votes(votes: DataFrame) -> DataFrame:
    """Each customer's last considered record (withdrawals included), from
    ``considered`` rows. Duplicated records do not change the result."""
    last = votes.groupBy("customerId").agg(
        F.max_by(F.struct("itemName", "record_partition", "record_offset"), _arrival()).alias("_last")
    )
    return last.select(
        "customerId",
        F.col("_last.itemName").alias("itemName"),
        F.col("_last.record_partition").alias("record_partition"),
        F.col("_last.record_offset").alias("record_offset"),
    )


def current_votes(votes: DataFrame) -> DataFrame:
    """Current vote per customer: the last record, unless it withdrew."""
    return latest_votes(votes).filter(F.col("itemName").isNotNull())


def tally(votes: DataFrame) -> DataFrame:
    """Customers currently voting for each item named by any considered
    record; an item that lost every vote shows 0.

    Both inputs aggregate map-side before the shuffle, so a hot item or a
    busy customer does not pile up in one task.
    """
    named = votes.filter(F.col("itemName").isNotNull()).select("itemName", F.lit(0).alias("_one"))
    current = current_votes(votes).select("itemName", F.lit(1).alias("_one"))
    return named.unionByName(current).groupBy("itemName").agg(F.sum("_one").cast("long").alias("votes"))


#: Width of the offset ranges that split one customer's records over tasks.
OFFSET_BUCKET = 1 << 16


def retractions(votes: DataFrame, offset_bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Signed deltas behind the tally, from ``considered`` rows.

    For each record, p is the customer's item before it and q its own item;
    when they differ, p loses one (if any) and q gains one (if any).

    A customer's records are split into offset ranges so that a customer with
    a large share of all votes still spreads over many tasks. Rows are
    exchanged once on (customer, range) and sorted; landed copies are adjacent
    there and dropped. Inside a range, p is the previous row's item; for the
    first row of a range it is the last item of the customer's nearest earlier
    range, taken from a small per-range table.
    """
    arrival = ["record_offset", "record_partition"]
    rows = votes.withColumn("_range", F.floor(F.col("record_offset") / F.lit(offset_bucket)))
    rows = rows.repartition("customerId", "_range")
    in_range = Window.partitionBy("customerId", "_range").orderBy(*arrival)
    repeat = F.lag("record_offset").over(in_range).eqNullSafe(F.col("record_offset")) & F.lag(
        "record_partition"
    ).over(in_range).eqNullSafe(F.col("record_partition"))
    rows = rows.withColumn("_repeat", F.coalesce(repeat, F.lit(False)))
    rows = rows.filter(~F.col("_repeat")).drop("_repeat")
    # lag of a struct tells "no earlier row" (null) from "earlier row withdrew" (null item).
    rows = rows.withColumn("_before", F.lag(F.struct(F.col("itemName").alias("item"))).over(in_range))
    last_in_range = rows.groupBy("customerId", "_range").agg(
        F.max_by(F.struct(F.col("itemName").alias("item")), F.struct(*arrival)).alias("_last")
    )
    earlier = Window.partitionBy("customerId").orderBy("_range")
    carried = last_in_range.select(
        "customerId", "_range", F.lag("_last").over(earlier).alias("_carried")
    )
    steps = rows.join(carried, on=["customerId", "_range"], how="inner").select(
        "record_partition",
        "record_offset",
        "record_ts",
        "customerId",
        F.coalesce(F.col("_before"), F.col("_carried")).getField("item").alias("_p"),
        F.col("itemName").alias("_q"),
    ).filter(~F.col("_p").eqNullSafe(F.col("_q")))
    deltas = F.array(
        F.when(F.col("_p").isNotNull(), F.struct(F.col("_p").alias("itemName"), F.lit(-1).alias("delta"))),
        F.when(F.col("_q").isNotNull(), F.struct(F.col("_q").alias("itemName"), F.lit(1).alias("delta"))),
    )
    exploded = steps.select(
        "record_partition", "record_offset", "record_ts", "customerId",
        F.explode(F.filter(deltas, lambda d: d.isNotNull())).alias("_d"),
    )
    return exploded.select(
        "record_partition",
        "record_offset",
        "record_ts",
        "customerId",
        F.col("_d.itemName").alias("itemName"),
        F.col("_d.delta").cast("int").alias("delta"),
    )


def tally_changelog(deltas: DataFrame) -> DataFrame:
    """Each item's count republished after every change, in the order
    (record_ts, record_partition, record_offset): a running sum of deltas.

    Votes crowd into the sale hour, so the running sum is cut into minutes
    rather than hours to keep a popular item spread over many tasks."""
    counted = running_totals(
        deltas,
        keys=["itemName"],
        order=["record_ts", "record_partition", "record_offset"],
        values={"votes": F.col("delta")},
        bucket=F.date_trunc("minute", F.col("record_ts")),
    )
    return counted.select("record_partition", "record_offset", "record_ts", "customerId", "itemName", "delta", "votes")
