"""When orders are paid, and when stock lets paid orders ship in turn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.running import MOST_ROWS, busy_hashes, hash_of, running_totals, sized_buckets

#: Stock levels that are looked through together: a bucket holds each level, and the one
#: order that needs it, at most once.
_UNITS = 1_000_000


def paid_times(orders: DataFrame, payments: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """``orders`` (orderNumber, ordered_at, owed, ...) plus ``paid_at``: the first time, from
    ``ordered_at`` on, at which the payments so far (orderNumber, record_ts, amount) reach
    what is owed, or null. Orders have different numbers. Each is joined with its payments
    and judged in place; only orders with over ``most_rows`` payments are cut by time."""
    busy = busy_hashes(payments, ["orderNumber"], most_rows)
    moment = F.greatest("ordered_at", "record_ts").alias("moment")  # earlier payments count when the order comes
    moments = orders.join(payments.select("orderNumber", "record_ts", "amount"), "orderNumber", "left")
    moments = moments.select(*orders.columns, moment, F.coalesce(F.col("amount").cast("long"), F.lit(0)).alias("amount"))
    so_far = Window.partitionBy("orderNumber").orderBy("moment")  # with all payments of the same moment
    totals = moments.where(~hash_of(["orderNumber"]).isin(busy)).withColumn("paid", F.sum("amount").over(so_far))
    if busy:
        crowded = moments.where(hash_of(["orderNumber"]).isin(busy)).groupBy(*orders.columns, "moment").agg(F.sum("amount").alias("amount"))
        crowded = sized_buckets(crowded, ["orderNumber"], most_rows, "moment")
        totals = totals.unionByName(running_totals(crowded, ["orderNumber"], ["moment"], {"paid": F.col("amount")}, F.col("_slot")).drop("_slot"))
    found = totals.groupBy(*orders.columns).agg(
        F.min("moment").alias("first"), F.min(F.when(F.col("paid") >= F.col("owed"), F.col("moment"))).alias("reached")
    )
    free = (F.col("owed") <= 0) & (F.col("first") > F.col("ordered_at"))
    return found.select(*orders.columns, F.when(free, F.col("ordered_at")).otherwise(F.col("reached")).alias("paid_at"))


def shipping_times(paid: DataFrame, deliveries: DataFrame) -> DataFrame:
    """(orderNumber, ships_at) of paid orders (orderNumber, itemName, quantity, paid_at) that
    stock (itemName, record_ts, quantity) ever suffices for; quantities ordered are positive.

    Orders of an item queue by payment. An order's place is the units that it and those
    before it need. The place served at a moment is the smaller of the stock delivered and
    the units paid for by then, so an order ships at the first moment that serves its place.
    """
    item = ["itemName"]
    queue = running_totals(
        sized_buckets(paid, item, ts="paid_at"), item, ["paid_at", "orderNumber"], {"place": F.col("quantity")}, F.col("_slot")
    )
    none = F.lit(0).cast("long")
    moments = deliveries.select(*item, "record_ts", F.col("quantity").cast("long").alias("came"), none.alias("ordered")).unionByName(
        paid.select(*item, F.col("paid_at").alias("record_ts"), none.alias("came"), F.col("quantity").cast("long").alias("ordered"))
    )
    moments = sized_buckets(moments, item).groupBy(*item, "_slot", "record_ts").agg(F.sum("came").alias("came"), F.sum("ordered").alias("ordered"))
    totals = {"stock": F.col("came"), "needed": F.col("ordered")}
    served = running_totals(moments, item, ["record_ts"], totals, F.col("_slot"))
    served = served.withColumn("place", F.least("stock", "needed")).where("place > 0").groupBy(*item, "place").agg(F.min("record_ts").alias("at"))

    bucket = F.floor(F.col("place") / _UNITS).alias("bucket")
    both = served.unionByName(queue.select(*item, "place", "orderNumber"), allowMissingColumns=True).select("*", bucket)
    within = Window.partitionBy(*item, "bucket").orderBy(F.desc("place"), F.col("orderNumber").isNotNull())
    above = Window.partitionBy(*item).orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    both = both.withColumn("soonest", F.min("at").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    buckets = both.groupBy(*item, "bucket").agg(F.min("at").alias("at"))
    higher = buckets.select(*item, "bucket", F.min("at").over(above).alias("higher"))
    found = both.where("orderNumber is not null").join(higher, [*item, "bucket"])
    return found.select("orderNumber", F.least("soonest", "higher").alias("ships_at")).where("ships_at is not null")
