"""Stock and program offers: orders against deliveries, purchases against member levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.fulfilment import paid_times, shipping_times
from shopstream.operators.inventory import stock_depletion
from shopstream.operators.joins import join_small, latest_record_as_of
from shopstream.plans.sales import latest_orders
from shopstream.sources import read_landed, unique_records
from shopstream.sources.landed import table_path
from shopstream.streaming.workspace import new_run_dir

#: An item's changes in order: at the same time, deliveries come before orders.
_CHANGE_ORDER = ["record_ts", "kind", "record_partition", "record_offset"]


def stock_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Per item, the stock left after all deliveries and orders, its lowest level, and since
    when orders exceed it. A resent order replaces its earlier records."""
    envelope = ["record_ts", "record_partition", "record_offset"]
    unnumbered = read_landed(spark, folder, "order_log").filter(F.col("orderNumber").isNull())
    orders = unique_records(unnumbered.select(*envelope, "itemName", "quantity"))
    orders = orders.unionByName(latest_orders(spark, folder, *envelope, "itemName", "quantity").drop("orderNumber"))
    deliveries = unique_records(read_landed(spark, folder, "inventory_log").select(*envelope, "itemName", "quantity"))
    changes = deliveries.select("*", F.lit(0).alias("kind"), F.col("quantity").cast("long").alias("change")).unionByName(
        orders.select("*", F.lit(1).alias("kind"), (-F.col("quantity").cast("long")).alias("change"))
    )
    return stock_depletion(changes.filter(F.col("itemName").isNotNull()), "itemName", _CHANGE_ORDER)


def daily_offer_uptake(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, buyers and amount per day and program offer, each purchase judged by the
    level that its buyer had in the program at that time."""
    member = F.struct("program", "username").alias("member")
    known = F.col("program").isNotNull() & F.col("username").isNotNull()
    purchases = read_landed(spark, folder, "purchase_log").filter(known)
    purchases = unique_records(purchases.select("record_partition", "record_offset", "record_ts", member, "amount"))
    levels = read_landed(spark, folder, "member_log").filter(known)
    levels = unique_records(levels.select("record_partition", "record_offset", "record_ts", member, "level"))
    judged = latest_record_as_of(purchases, levels, "member", "record_ts", "record_ts", ["record_partition", "record_offset"])
    judged = judged.select("record_ts", "member.program", "member.username", "amount", F.col("rec.level").alias("level"))
    rules = spark.read.parquet(table_path(folder, "offer_rule")).select("program", "level", "offer").distinct()
    earned = join_small(judged.filter(F.col("level").isNotNull()), rules, ["program", "level"], how="inner")
    return earned.groupBy(F.to_date("record_ts").alias("day"), "program", "offer").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("username").alias("buyers"), F.sum("amount").alias("amount")
    )


def order_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, when it was fully paid and when stock first allows it to ship, paid orders
    of an item being served in turn. Paid orders are written once, as several steps read them."""
    records = ["record_partition", "record_offset", "record_ts"]
    orders = latest_orders(spark, folder, "record_ts", "itemName", "price", "quantity").where("itemName is not null and quantity >= 1")
    owed = F.col("price").cast("long") * F.col("quantity")
    orders = orders.select("orderNumber", "itemName", "quantity", F.col("record_ts").alias("ordered_at"), owed.alias("owed"))
    payments = unique_records(read_landed(spark, folder, "payment_log").where("orderNumber is not null").select(*records, "orderNumber", "amount"))
    path = new_run_dir(spark, "paid-orders")
    paid_times(orders, payments).select("orderNumber", "itemName", "quantity", "paid_at").write.parquet(path)
    judged = spark.read.parquet(path)
    deliveries = unique_records(read_landed(spark, folder, "inventory_log").where("itemName is not null").select(*records, "itemName", "quantity"))
    return judged.join(shipping_times(judged.where("paid_at is not null"), deliveries), "orderNumber", "left")


STOCK_LEVELS_SQL = """
WITH counted AS (
    SELECT * FROM (SELECT DISTINCT * FROM order_log) QUALIFY orderNumber IS NULL OR row_number() OVER
        (PARTITION BY orderNumber ORDER BY record_ts DESC, record_partition DESC, record_offset DESC) = 1),
changes AS (
    SELECT itemName, record_ts, 1 AS kind, record_partition, record_offset, -CAST(quantity AS BIGINT) AS change FROM counted
    UNION ALL
    SELECT itemName, record_ts, 0, record_partition, record_offset, quantity FROM (SELECT DISTINCT * FROM inventory_log)),
levels AS (
    SELECT *, CAST(sum(change) OVER (PARTITION BY itemName ORDER BY record_ts, kind, record_partition, record_offset) AS BIGINT) AS level
    FROM changes WHERE itemName IS NOT NULL)
SELECT itemName, CAST(sum(change) AS BIGINT) AS stock, min(level) AS lowest_stock, min(record_ts) FILTER (level < 0) AS short_since
FROM levels GROUP BY itemName"""
DAILY_OFFER_UPTAKE_SQL = """
WITH bought AS (SELECT DISTINCT * FROM purchase_log WHERE program IS NOT NULL AND username IS NOT NULL),
judged AS (
    SELECT p.*, m.level FROM bought p JOIN member_log m
        ON m.program = p.program AND m.username = p.username AND m.record_ts <= p.record_ts
    QUALIFY row_number() OVER (PARTITION BY p.record_partition, p.record_offset
        ORDER BY m.record_ts DESC, m.record_partition DESC, m.record_offset DESC) = 1)
SELECT CAST(record_ts AS DATE) AS day, program, offer, count(*) AS purchases, count(DISTINCT username) AS buyers,
       CAST(sum(amount) AS BIGINT) AS amount
FROM judged JOIN (SELECT DISTINCT * FROM offer_rule) USING (program, level) GROUP BY ALL"""
