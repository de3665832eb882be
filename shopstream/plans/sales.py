"""Sales and payments per order number, over the landed order and payment tables.

A resent order replaces its earlier records. The latest record of an order number is
found by an aggregation that combines before the shuffle, so an order sent very often
does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.text import mask_separated_card
from shopstream.plans.orders import ORDER_COLS
from shopstream.sources import read_landed, unique_records

_ARRIVAL = ["record_ts", "record_partition", "record_offset"]


def latest_orders(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The last record of each non-null order number, with ``columns``."""
    orders = read_landed(spark, folder, "order_log").filter(F.col("orderNumber").isNotNull())
    last = orders.groupBy("orderNumber").agg(F.max_by(F.struct(*columns), F.struct(*_ARRIVAL)).alias("_last"))
    return last.select("orderNumber", "_last.*")


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and amount per day and location, resent orders counted once.
    Orders without a number all count; a missing day or location is a group of its own."""
    columns = ["orderDateTime", "orderLocation", "price", "quantity"]
    unnumbered = read_landed(spark, folder, "order_log").filter(F.col("orderNumber").isNull())
    unnumbered = unique_records(unnumbered.select("record_partition", "record_offset", *columns)).select(*columns)
    counted = latest_orders(spark, folder, *columns).select(*columns).unionByName(unnumbered)
    return counted.groupBy(F.to_date("orderDateTime").alias("day"), "orderLocation").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("price").cast("long") * F.col("quantity")).alias("amount"),
    )


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What each order number owes and was paid, and whether that is settled.
    Payments that name no order number are set aside."""
    due = latest_orders(spark, folder, "price", "quantity").select(
        "orderNumber", (F.col("price").cast("long") * F.col("quantity")).alias("due")
    )
    payments = read_landed(spark, folder, "payment_log").filter(F.col("orderNumber").isNotNull())
    payments = unique_records(payments.select("record_partition", "record_offset", "orderNumber", "amount"))
    paid = payments.groupBy("orderNumber").agg(F.sum("amount").alias("paid"), F.count(F.lit(1)).alias("payments"))
    both = due.join(paid, "orderNumber", "full").select(
        "orderNumber", "due", F.coalesce("paid", F.lit(0)).alias("paid"), F.coalesce("payments", F.lit(0)).alias("payments")
    )
    status = (
        F.when(F.col("due").isNull(), "no_order").when(F.col("payments") == 0, "unpaid").when(F.col("paid") == F.col("due"), "settled")
        .when(F.col("paid") < F.col("due"), "underpaid").otherwise("overpaid")
    )
    return both.withColumn("status", status)


def separated_masked_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its card number masked, also where separators part the digits."""
    orders = read_landed(spark, folder, "order_log").withColumn("creditCardNumber", mask_separated_card(F.col("creditCardNumber")))
    return unique_records(orders.select(*ORDER_COLS))


_LATEST = (
    "(SELECT * FROM (SELECT DISTINCT * FROM order_log) QUALIFY orderNumber IS NULL OR row_number() OVER "
    "(PARTITION BY orderNumber ORDER BY record_ts DESC, record_partition DESC, record_offset DESC) = 1)"
)
DAILY_SALES_SQL = f"""
SELECT CAST(orderDateTime AS DATE) AS day, orderLocation, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(price AS BIGINT) * quantity) AS BIGINT) AS amount
FROM {_LATEST} GROUP BY ALL"""
PAYMENT_RECONCILIATION_SQL = f"""
WITH due AS (SELECT orderNumber, CAST(price AS BIGINT) * quantity AS due FROM {_LATEST} WHERE orderNumber IS NOT NULL),
paid AS (SELECT orderNumber, CAST(sum(amount) AS BIGINT) AS paid, count(*) AS payments
         FROM (SELECT DISTINCT * FROM payment_log) WHERE orderNumber IS NOT NULL GROUP BY orderNumber)
SELECT orderNumber, due, coalesce(paid, 0) AS paid, coalesce(payments, 0) AS payments,
       CASE WHEN due IS NULL THEN 'no_order' WHEN payments IS NULL THEN 'unpaid' WHEN paid = due THEN 'settled'
            WHEN paid < due THEN 'underpaid' ELSE 'overpaid' END AS status
FROM due FULL JOIN paid USING (orderNumber)"""
