"""Order operators: card masking, line totals, product routes, rewards,
archive keys, suspected-fraud flags and the fan-out of a masked order stream.

Every operator here is row-wise (projection or filter), so none shuffles; they
fuse into one whole-stage-codegen span after the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions import (
    base64_key,
    exact_product,
    int_bytes_be,
    mask_card,
    masked_initial,
    starts_with_plastic,
    wrap_int32,
)
from shopstream.schemas import ORDER_FIELDS

ENVELOPE_COLS = ["record_partition", "record_offset", "record_key"]
REWARD_FIELDS = ["itemName", "orderDateTime", "orderLocation", "orderNumber", "price", "quantity"]
PATTERN_FIELDS = ["itemName", "totalItemAmount", "orderDateTime", "orderLocation", "orderNumber"]

#: Columns of the single table that unions every fan-out output.
FANOUT_COLUMNS = (
    ["output"] + ENVELOPE_COLS + ORDER_FIELDS + ["totalItemAmount", "amount"]
)
FANOUT_TYPES = {
    "output": "string",
    "record_partition": "int",
    "record_offset": "bigint",
    "record_key": "string",
    "creditCardNumber": "string",
    "itemName": "string",
    "orderDateTime": "timestamp_ntz",
    "orderLocation": "string",
    "orderNumber": "string",
    "price": "int",
    "quantity": "int",
    "totalItemAmount": "double",
    "amount": "bigint",
}


def mask_orders(df: DataFrame) -> DataFrame:
    """Orders with the first 12-digit run of the card number masked."""
    return df.withColumn("creditCardNumber", mask_card(F.col("creditCardNumber")))


def line_total(literal: bool = False) -> Column:
    """price * quantity as a double; ``literal`` wraps it at 32 bits first,
    as 32-bit int arithmetic does."""
    product = exact_product(F.col("price"), F.col("quantity"))
    if literal:
        product = wrap_int32(product)
    return product.cast("double")


def order_pattern(df: DataFrame, literal: bool = False) -> DataFrame:
    """Item, time, location, number and line total of each order."""
    return df.select(
        *ENVELOPE_COLS,
        "itemName",
        line_total(literal).alias("totalItemAmount"),
        "orderDateTime",
        "orderLocation",
        "orderNumber",
    )


def order_reward(df: DataFrame) -> DataFrame:
    """Every order field except the card number."""
    return df.select(*ENVELOPE_COLS, *REWARD_FIELDS)


def reward_by_location(df: DataFrame) -> DataFrame:
    """Reward records keyed by the order location, as stored."""
    return order_reward(df).withColumn("record_key", F.col("orderLocation"))


def large_quantity(df: DataFrame, above: int = 200) -> DataFrame:
    """Orders of more than ``above`` units."""
    return df.filter(F.col("quantity") > F.lit(above))


def not_cheap(df: DataFrame, floor: int = 100) -> DataFrame:
    """Orders whose unit price is at least ``floor``."""
    return df.filter(F.col("price") >= F.lit(floor))


def storage_keyed(df: DataFrame) -> DataFrame:
    """Orders keyed by the Base64 form of their order number, for archiving."""
    return df.withColumn("record_key", base64_key(F.col("orderNumber")))


def plastic_route() -> Column:
    """'plastic' or 'not_plastic'; the non-plastic route is the default."""
    return F.when(starts_with_plastic(F.col("itemName")), F.lit("plastic")).otherwise(
        F.lit("not_plastic")
    )


def route_plastic(df: DataFrame) -> DataFrame:
    """Order patterns with their product route."""
    return df.select(
        *ENVELOPE_COLS,
        plastic_route().alias("route"),
        "itemName",
        line_total().alias("totalItemAmount"),
        "orderDateTime",
        "orderLocation",
        "orderNumber",
    )


def is_suspect(initial: str = "C") -> Column:
    """The suspected-fraud rule: the upper-cased location (Unicode default
    mapping, no trimming) starts with ``initial``; null never qualifies."""
    return F.coalesce(F.upper(F.col("orderLocation")).startswith(initial), F.lit(False))


def fraud_filter(df: DataFrame, initial: str = "C") -> DataFrame:
    """Orders from locations that start with ``initial``."""
    return df.filter(is_suspect(initial))


def fraud_amount(df: DataFrame, literal: bool = False, initial: str = "C") -> DataFrame:
    """Per suspected order: key '<initial>***' and the order amount.

    The amount is exact in 64 bits; ``literal`` gives the 32-bit wrapped int.
    """
    amount = exact_product(F.col("price"), F.col("quantity"))
    if literal:
        amount = wrap_int32(amount)
    return fraud_filter(df, initial).select(
        "record_partition",
        "record_offset",
        masked_initial(F.col("orderLocation")).alias("record_key"),
        amount.alias("amount"),
    )


def fraud_amount_bytes(df: DataFrame, initial: str = "C") -> DataFrame:
    """Suspected-fraud amounts as published bytes: UTF-8 key and a 4-byte
    big-endian value of the 32-bit wrapped amount."""
    return fraud_amount(df, literal=True, initial=initial).select(
        "record_partition",
        "record_offset",
        F.encode(F.col("record_key"), "UTF-8").alias("key"),
        int_bytes_be(F.col("amount")).alias("value"),
    )


def order_json(df: DataFrame) -> DataFrame:
    """Orders as keyed, compact JSON text in the wire format: all seven fields
    in schema order, nulls written out, times as yyyy-MM-dd HH:mm:ss."""
    value = F.to_json(
        F.struct(*ORDER_FIELDS),
        {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"},
    )
    return df.select(*ENVELOPE_COLS, value.alias("value"))


# --- fan-out -----------------------------------------------------------------

#: Shapes of the order jobs: which outputs each job publishes.
FANOUT_SHAPES = ("one", "branch", "default_route", "location_reward", "fraud_alerts", "fraud_amounts")


def order_fanout(masked: DataFrame, shape: str) -> dict[str, DataFrame]:
    """The outputs of one order job over already-masked orders.

    Shapes, each a step of the same job:

    * ``one``: 'pattern' (every order), 'reward' (more than 200 units),
      'storage' (every order, source key);
    * ``branch`` / ``default_route``: 'pattern_plastic' and
      'pattern_not_plastic', 'reward' (more than 200 units at a price of at
      least 100), 'storage' keyed by Base64 of the order number;
    * ``location_reward``: as ``default_route`` with rewards keyed by location;
    * ``fraud_alerts``: plus 'fraud_alert', each suspected order, masked;
    * ``fraud_amounts``: plus 'fraud', key 'C***' and the 64-bit amount.

    Outputs are projections of one input, so a caller that writes several of
    them should persist the input once.
    """
    if shape not in FANOUT_SHAPES:
        raise ValueError(f"unknown order job shape {shape!r}; expected one of {FANOUT_SHAPES}")
    outputs: dict[str, DataFrame] = {}
    if shape == "one":
        outputs["pattern"] = order_pattern(masked)
        outputs["reward"] = order_reward(large_quantity(masked))
        outputs["storage"] = masked.select(*ENVELOPE_COLS, *ORDER_FIELDS)
        return outputs
    routed = masked.withColumn("_route", plastic_route())
    outputs["pattern_plastic"] = order_pattern(routed.filter(F.col("_route") == "plastic"))
    outputs["pattern_not_plastic"] = order_pattern(routed.filter(F.col("_route") == "not_plastic"))
    rewards = not_cheap(large_quantity(masked))
    if shape in ("branch", "default_route"):
        outputs["reward"] = order_reward(rewards)
    else:
        outputs["reward"] = reward_by_location(rewards)
    outputs["storage"] = storage_keyed(masked).select(*ENVELOPE_COLS, *ORDER_FIELDS)
    if shape == "fraud_alerts":
        outputs["fraud_alert"] = fraud_filter(masked).select(*ENVELOPE_COLS, *ORDER_FIELDS)
    if shape == "fraud_amounts":
        outputs["fraud"] = fraud_amount(masked)
    return outputs


def as_fanout_rows(name: str, df: DataFrame) -> DataFrame:
    """One output in the common fan-out layout, missing columns as nulls."""
    cols = []
    for c in FANOUT_COLUMNS:
        if c == "output":
            cols.append(F.lit(name).alias("output"))
        elif c in df.columns:
            cols.append(F.col(c).cast(FANOUT_TYPES[c]).alias(c))
        else:
            cols.append(F.lit(None).cast(FANOUT_TYPES[c]).alias(c))
    return df.select(*cols)


def union_fanout(outputs: dict[str, DataFrame]) -> DataFrame:
    """All outputs of a fan-out as one table with an ``output`` column."""
    frames = [as_fanout_rows(name, df) for name, df in outputs.items()]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result
