"""Order queries over the landed ``order_log`` table.

All are narrow: scan, row-wise expressions, and one exchange on the record id
that keeps one copy of each landed record. Filters run before that exchange
(copies are identical rows, so filtering first is exact) and reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import orders as ops
from shopstream.schemas import ORDER_FIELDS
from shopstream.sources import decode_orders, read_landed, unique_records

ORDER_COLS = ["record_partition", "record_offset", "record_key", *ORDER_FIELDS]


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "order_log")


def masked_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its card number masked."""
    return unique_records(ops.mask_orders(_orders(spark, folder)).select(*ORDER_COLS))


def order_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Order patterns with the exact 64-bit line total."""
    return unique_records(ops.order_pattern(_orders(spark, folder)))


def order_patterns_wrapped(spark: SparkSession, folder: str) -> DataFrame:
    """Order patterns whose line total wraps at 32 bits, as int arithmetic does."""
    return unique_records(ops.order_pattern(_orders(spark, folder), literal=True))


def order_rewards(spark: SparkSession, folder: str) -> DataFrame:
    """Reward records: every order field except the card number."""
    return unique_records(ops.order_reward(_orders(spark, folder)))


def large_quantity_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of more than 200 units."""
    return unique_records(ops.large_quantity(_orders(spark, folder)).select(*ORDER_COLS))


def not_cheap_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with a unit price of at least 100."""
    return unique_records(ops.not_cheap(_orders(spark, folder)).select(*ORDER_COLS))


def storage_keyed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders keyed by the Base64 of their order number."""
    return unique_records(ops.storage_keyed(_orders(spark, folder)).select(*ORDER_COLS))


def rewards_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Reward records keyed by order location."""
    return unique_records(ops.reward_by_location(_orders(spark, folder)))


def plastic_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Order patterns split into plastic and non-plastic routes."""
    return unique_records(ops.route_plastic(_orders(spark, folder)))


def suspected_fraud_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders from locations starting with C, unmasked."""
    return unique_records(ops.fraud_filter(_orders(spark, folder)).select(*ORDER_COLS))


def fraud_alert_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Alert rows: suspected orders with the card masked."""
    masked = ops.mask_orders(ops.fraud_filter(_orders(spark, folder)))
    return unique_records(masked.select(*ORDER_COLS))


def append_alerts(alerts: DataFrame, destination: str) -> DataFrame:
    """Append alert rows to the alert table at ``destination`` and return
    the table as it now stands."""
    alerts.write.mode("append").parquet(destination)
    return alerts.sparkSession.read.schema(alerts.schema).parquet(destination)


def fraud_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Suspected orders, masked, appended to a new alert table in the shared
    workspace; returns that table."""
    from shopstream.streaming.workspace import new_run_dir

    destination = os.path.join(new_run_dir(spark, "fraud_alerts"), "alerts")
    return append_alerts(fraud_alert_rows(spark, folder), destination)


def fraud_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Per suspected order: key 'C***' and the exact amount."""
    return unique_records(ops.fraud_amount(_orders(spark, folder)))


def fraud_amounts_wrapped(spark: SparkSession, folder: str) -> DataFrame:
    """Per suspected order: key 'C***' and the 32-bit wrapped amount."""
    return unique_records(ops.fraud_amount(_orders(spark, folder), literal=True))


def fraud_amount_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Suspected-fraud amounts as published key and value bytes."""
    return unique_records(ops.fraud_amount_bytes(_orders(spark, folder)))


def published_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Masked orders as keyed wire-format JSON text."""
    return unique_records(ops.order_json(ops.mask_orders(_orders(spark, folder))))


# --- the same results in SQL, over a view per landed table --------------------

_UNIQUE_ORDERS = "(SELECT DISTINCT * FROM order_log)"
_COLS = ", ".join(ORDER_COLS)
_MASK = "regexp_replace(creditCardNumber, '[0-9]{12}', '************')"

MASKED_ORDERS_SQL = f"""
SELECT record_partition, record_offset, record_key, {_MASK} AS creditCardNumber,
       itemName, orderDateTime, orderLocation, orderNumber, price, quantity
FROM {_UNIQUE_ORDERS}
"""

ORDER_PATTERNS_SQL = f"""
SELECT record_partition, record_offset, record_key, itemName,
       CAST(CAST(price AS BIGINT) * quantity AS DOUBLE) AS totalItemAmount,
       orderDateTime, orderLocation, orderNumber
FROM {_UNIQUE_ORDERS}
"""

ORDER_PATTERNS_WRAPPED_SQL = f"""
SELECT record_partition, record_offset, record_key, itemName,
       CAST(((CAST(price AS BIGINT) * quantity + 2147483648) % 4294967296 + 4294967296) % 4294967296
            - 2147483648 AS DOUBLE) AS totalItemAmount,
       orderDateTime, orderLocation, orderNumber
FROM {_UNIQUE_ORDERS}
"""

ORDER_REWARDS_SQL = f"""
SELECT record_partition, record_offset, record_key, itemName, orderDateTime, orderLocation,
       orderNumber, price, quantity
FROM {_UNIQUE_ORDERS}
"""

LARGE_QUANTITY_ORDERS_SQL = f"SELECT {_COLS} FROM {_UNIQUE_ORDERS} WHERE quantity > 200"

NOT_CHEAP_ORDERS_SQL = f"SELECT {_COLS} FROM {_UNIQUE_ORDERS} WHERE price >= 100"

STORAGE_KEYED_ORDERS_SQL = f"""
SELECT record_partition, record_offset, base64(encode(orderNumber)) AS record_key,
       creditCardNumber, itemName, orderDateTime, orderLocation, orderNumber, price, quantity
FROM {_UNIQUE_ORDERS}
"""

REWARDS_BY_LOCATION_SQL = f"""
SELECT record_partition, record_offset, orderLocation AS record_key, itemName, orderDateTime,
       orderLocation, orderNumber, price, quantity
FROM {_UNIQUE_ORDERS}
"""

PLASTIC_ROUTES_SQL = f"""
SELECT record_partition, record_offset, record_key,
       CASE WHEN regexp_matches(itemName, '^[Pp][Ll][Aa][Ss][Tt][Ii][Cc]') THEN 'plastic'
            ELSE 'not_plastic' END AS route,
       itemName, CAST(CAST(price AS BIGINT) * quantity AS DOUBLE) AS totalItemAmount,
       orderDateTime, orderLocation, orderNumber
FROM {_UNIQUE_ORDERS}
"""

_SUSPECT = "left(orderLocation, 1) IN ('C', 'c')"

SUSPECTED_FRAUD_ORDERS_SQL = f"SELECT {_COLS} FROM {_UNIQUE_ORDERS} WHERE {_SUSPECT}"

FRAUD_ALERT_ROWS_SQL = f"""
SELECT record_partition, record_offset, record_key, {_MASK} AS creditCardNumber,
       itemName, orderDateTime, orderLocation, orderNumber, price, quantity
FROM {_UNIQUE_ORDERS} WHERE {_SUSPECT}
"""

FRAUD_AMOUNTS_SQL = f"""
SELECT record_partition, record_offset, 'C***' AS record_key, CAST(price AS BIGINT) * quantity AS amount
FROM {_UNIQUE_ORDERS} WHERE {_SUSPECT}
"""

FRAUD_AMOUNTS_WRAPPED_SQL = f"""
SELECT record_partition, record_offset, 'C***' AS record_key,
       CAST(((CAST(price AS BIGINT) * quantity + 2147483648) % 4294967296 + 4294967296) % 4294967296
            - 2147483648 AS INTEGER) AS amount
FROM {_UNIQUE_ORDERS} WHERE {_SUSPECT}
"""


def _wire(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "order_wire")


def strict_order_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order records that fail strict decoding, with key and text."""
    decoded = decode_orders(_wire(spark, folder), strict=True)
    rejected = decoded.filter(~F.col("decoded")).select(
        "record_partition", "record_offset", "record_key", "value"
    )
    return unique_records(rejected)


def decoded_orders(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Typed orders decoded from raw order text (batch form of the ingest job)."""
    decoded = decode_orders(_wire(spark, folder), strict=strict)
    return unique_records(
        decoded.filter(F.col("decoded")).select(
            "record_partition", "record_offset", "record_key", "record_ts", *ORDER_FIELDS
        )
    )

FRAUD_AMOUNT_MESSAGES_SQL = f"""
SELECT record_partition, record_offset, encode('C***') AS key,
       unhex(right(lpad(hex(CAST(((CAST(price AS BIGINT) * quantity + 2147483648) % 4294967296 + 4294967296)
                                  % 4294967296 - 2147483648 AS BIGINT)), 16, '0'), 8)) AS value
FROM {_UNIQUE_ORDERS} WHERE {_SUSPECT}
"""
