"""Promotion queries over the landed ``promotion_wire`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import promotions as ops
from shopstream.sources import read_landed, unique_records


def _wire(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "promotion_wire")


def upper_raw_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """Every promotion message upper-cased as raw text."""
    return unique_records(ops.upper_raw(_wire(spark, folder)))


def upper_json_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """Valid promotions re-serialized with the code upper-cased, others ''."""
    return unique_records(ops.upper_json(_wire(spark, folder)))


def typed_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """Leniently decoded promotion codes, upper-cased."""
    return unique_records(ops.upper_typed(_wire(spark, folder), strict=False))


def strict_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly decoded promotion codes, upper-cased."""
    return unique_records(ops.upper_typed(_wire(spark, folder), strict=True))


def strict_promotion_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Promotion records that fail strict decoding."""
    return unique_records(ops.rejects(_wire(spark, folder), strict=True))


def promotion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit copies of each promotion before and after raw upper-casing."""
    return unique_records(ops.audit_tap(_wire(spark, folder)), "stage")
