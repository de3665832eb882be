"""Kafka topics as landed-record frames, and publishing back to topics.

Spark's Kafka connector returns key and value as bytes plus topic, partition,
offset and timestamp columns. ``kafka_envelope`` maps those onto the record
envelope the operators expect, so a job switches from landed files to a live
topic by changing its source only. The connector package must be on the
classpath (``spark.jars.packages``); nothing else here depends on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def kafka_envelope(raw: DataFrame) -> DataFrame:
    """Kafka-shaped rows as envelope plus the value text (UTF-8)."""
    return raw.select(
        F.col("key").cast("string").alias("record_key"),
        F.col("timestamp").alias("record_ts"),
        F.col("partition").alias("record_partition"),
        F.col("offset").alias("record_offset"),
        F.col("value").cast("string").alias("value"),
    )


def typed_payload(df: DataFrame, payload: StructType, column: str | None = None) -> DataFrame:
    """Envelope plus the JSON value decoded leniently into ``payload``
    (flattened, or nested under ``column``); for trusted topics. Raw or
    untrusted text should go through ``sources.wire`` instead."""
    parsed = F.from_json(F.col("value"), payload, {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"})
    envelope = ["record_key", "record_ts", "record_partition", "record_offset"]
    if column:
        return df.select(*envelope, parsed.alias(column))
    return df.select(*envelope, parsed.alias("_p")).select(*envelope, "_p.*")


def read_topic(
    spark: SparkSession, servers: str, topic: str, streaming: bool = True, starting: str = "earliest"
) -> DataFrame:
    """A topic as envelope plus value text, as a stream or a bounded batch."""
    reader = spark.readStream if streaming else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return kafka_envelope(raw)


def write_topic(df: DataFrame, servers: str, topic: str) -> None:
    """Publish a batch frame with ``key`` and ``value`` (string or binary)
    columns to a topic; inside ``foreachBatch`` this is at-least-once."""
    (
        df.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
