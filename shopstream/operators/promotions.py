"""Promotion-code operators: upper-casing raw text or the decoded code, with
lenient or strict JSON decoding, and labelled audit copies.

Upper-casing uses Spark's ``upper``, the Unicode default full case mapping
independent of locale: 'ß' gives 'SS' and the ligature 'ﬁ' gives 'FI'.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.sources.wire import decode_promotions

ENVELOPE_COLS = ["record_partition", "record_offset", "record_key"]


def upper_raw(df: DataFrame) -> DataFrame:
    """The whole message text upper-cased, field names included."""
    return df.select(*ENVELOPE_COLS, F.upper(F.col("value")).alias("value"))


def upper_json(df: DataFrame) -> DataFrame:
    """Messages that decode strictly and carry a code become
    ``{"promotionCode":"CODE"}`` with the code upper-cased; every other
    non-null message becomes the empty string, and a null value stays null."""
    decoded = decode_promotions(df, strict=True)
    code = F.upper(F.col("promotionCode"))
    text = F.to_json(F.struct(code.alias("promotionCode")))
    value = (
        F.when(F.col("value").isNull(), F.lit(None).cast("string"))
        .when(F.col("decoded") & F.col("promotionCode").isNotNull(), text)
        .otherwise(F.lit(""))
    )
    return decoded.select(*ENVELOPE_COLS, value.alias("value"))


def upper_typed(df: DataFrame, strict: bool = False) -> DataFrame:
    """Decoded promotions with the code upper-cased; records that fail to
    decode and deletion records (null value) give no row."""
    decoded = decode_promotions(df, strict=strict)
    return decoded.filter(F.col("decoded")).select(
        *ENVELOPE_COLS, F.upper(F.col("promotionCode")).alias("promotionCode")
    )


def rejects(df: DataFrame, strict: bool = True) -> DataFrame:
    """Non-null records that fail decoding, with their key and raw text."""
    decoded = decode_promotions(df, strict=strict)
    return decoded.filter(~F.col("decoded")).select(*ENVELOPE_COLS, "value")


def audit_tap(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame] = upper_raw
) -> DataFrame:
    """Two labelled copies of each record: 'before' and 'after' ``transform``."""
    before = df.select(F.lit("before").alias("stage"), *ENVELOPE_COLS, "value")
    after = transform(df).select(F.lit("after").alias("stage"), *ENVELOPE_COLS, "value")
    return before.unionByName(after)
