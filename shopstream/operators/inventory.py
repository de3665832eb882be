"""Stock per item: totals per event-time window, running totals, and lowest levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.running import sized_buckets


def windowed_totals(
    movements: DataFrame, item: str, quantity: str, event_time: str, width: str = "1 hour"
) -> DataFrame:
    """Per item and tumbling event-time window: the sum of quantities (64-bit),
    and the running total of the item up to the end of that window.

    The window sums aggregate map-side; the running total is a window over the
    per-item window rows, which number at most the windows of the span, so a
    popular item costs no more than a rare one.
    """
    per_window = movements.groupBy(item, F.window(event_time, width).alias("w")).agg(
        F.sum(F.col(quantity).cast("long")).alias("quantity")
    )
    so_far = (
        Window.partitionBy(item)
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    shaped = per_window.select(
        item,
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "quantity",
    )
    return shaped.withColumn("running_quantity", F.sum("quantity").over(so_far))


def stock_depletion(changes: DataFrame, key: str, order: list[str], most_rows: int = 1_000_000) -> DataFrame:
    """Per ``key``: stock after its last change, its lowest level after any change, and
    ``short_since``, the time of the first change that left it below 0, or null.

    ``changes`` holds ``change`` and the columns of ``order``, of which the first is the time.
    The levels are a scan: each time bucket of a key gives its total and its lowest level
    from a start of 0, and these pairs are added up along the buckets. Only the bucket in
    which a key first falls below 0 is looked through again for the moment. Buckets are
    sized by their rows, so a key with very many changes spreads over many tasks.
    """
    time = order[0]
    rows = sized_buckets(changes.select(key, "change", *order), [key], most_rows, time)
    within = Window.partitionBy(key, "_slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = rows.withColumn("level", F.sum(F.col("change").cast("long")).over(within))
    buckets = levels.groupBy(key, "_slot").agg(F.sum(F.col("change").cast("long")).alias("total"), F.min("level").alias("lowest"))
    earlier = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("start", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    lowest = F.col("start") + F.col("lowest")
    stocks = buckets.groupBy(key).agg(
        F.sum("total").alias("stock"),
        F.min(lowest).alias("lowest_stock"),
        F.min(F.when(lowest < 0, F.struct("_slot", "start"))).alias("_short"),
    )
    short = stocks.where("_short is not null").select(key, "_short._slot", "_short.start")
    since = levels.join(short, [key, "_slot"]).where("start + level < 0").groupBy(key).agg(F.min(time).alias("short_since"))
    return stocks.join(since, key, "left").select(key, "stock", "lowest_stock", "short_since")
