"""Publishing keyed byte messages to topics, and the order job that does so.

A destination has one method, ``publish(messages, job, batch_id)``. ``messages`` holds the
output topic of each message, its key and value as bytes, and the record it came from:
``topic, record_partition, record_offset, key, value``.
"""

from __future__ import annotations

from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators import orders
from shopstream.schemas import ORDER_FIELDS, RECORD_ID
from shopstream.sources import decode_orders
from shopstream.streaming.jobs import landed_stream, stage_path, start_batches
from shopstream.streaming.runner import commit_batch, kept_frames, read_output
from shopstream.streaming.seen_records import seen_ranges, touched_blocks, unseen, with_offsets

MESSAGE = "record_partition INT, record_offset BIGINT, key BINARY, value BINARY"
ORDER_TOPICS = ("pattern_plastic", "pattern_not_plastic", "reward", "storage", "fraud")
QUARANTINE = "quarantine"


class Destination(Protocol):
    def publish(self, messages: DataFrame, job: str, batch_id: int) -> None:
        """Send the messages of one batch of ``job``."""


class TopicFolders:
    """Topics as Parquet folders. A batch that runs again replaces its messages, and readers
    see a batch once all its topics are written, so each message is there exactly once."""

    def __init__(self, root: str, topics: tuple[str, ...]):
        self.root = root
        self.topics = topics

    def publish(self, messages: DataFrame, job: str, batch_id: int) -> None:
        placed = messages.withColumnRenamed("topic", "output").withColumn("batch_id", F.lit(batch_id).cast("long"))
        writer = placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("output", "batch_id").parquet(self.root)
        commit_batch(messages.sparkSession, self.root, job, batch_id, list(self.topics))

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """All messages of a topic."""
        found = read_output(spark, self.root, topic)
        return spark.createDataFrame([], MESSAGE) if found is None else found.drop("batch_id")


class KafkaTopics:
    """Topics of a Kafka cluster. A batch that runs again sends its messages again; the
    header ``source`` names the record a message came from, so that consumers can tell."""

    def __init__(self, servers: str, prefix: str = ""):
        self.servers = servers
        self.prefix = prefix

    def records(self, messages: DataFrame) -> DataFrame:
        """The messages in the columns that Spark's Kafka sink takes."""
        source = F.encode(F.concat_ws(":", *RECORD_ID), "UTF-8")
        header = F.struct(F.lit("source").alias("key"), source.alias("value"))
        return messages.select(F.concat(F.lit(self.prefix), "topic").alias("topic"), "key", "value", F.array(header).alias("headers"))

    def publish(self, messages: DataFrame, job: str, batch_id: int) -> None:
        self.records(messages).write.format("kafka").option("kafka.bootstrap.servers", self.servers).save()


def order_messages(masked: DataFrame) -> DataFrame:
    """What the full order job publishes for masked orders, as messages: JSON values under
    their topic's key, and for suspected fraud the amount in 4 bytes."""
    fields = {
        "pattern_plastic": orders.PATTERN_FIELDS, "pattern_not_plastic": orders.PATTERN_FIELDS,
        "reward": orders.REWARD_FIELDS, "storage": ORDER_FIELDS,
    }
    outputs = orders.order_fanout(masked, "fraud_amounts")
    frames = [_json_messages(outputs[topic], names).withColumn("topic", F.lit(topic)) for topic, names in fields.items()]
    frames.append(orders.fraud_amount_bytes(masked).withColumn("topic", F.lit("fraud")))
    return reduce(DataFrame.unionByName, frames)


def _json_messages(rows: DataFrame, fields: list[str]) -> DataFrame:
    options = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
    value = F.to_json(F.struct(*fields), options)
    return rows.select(*RECORD_ID, F.encode("record_key", "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"))


def start_order_topics(
    spark: SparkSession, source: str | DataFrame, destination: Destination, run_dir: str,
    max_files: int | None = None, available_now: bool = True,
) -> list[StreamingQuery]:
    """Publish raw order messages to every order topic.

    ``source`` is any stream of the record envelope and the message text ``value``, such as
    ``sources.kafka.read_topic``, or the path of landed files. Records that don't decode go to
    the topic ``quarantine`` with their key and text; deletions publish nothing. The job runs
    to the end of what is there, or with ``available_now=False`` until it is stopped, and
    goes on where it was when started again with the same ``run_dir``. Copies of a record
    publish nothing, also when they come much later.
    """
    ranges = seen_ranges(stage_path(run_dir, "order_topics_seen"))

    def step(batch: DataFrame, batch_id: int) -> None:
        with kept_frames() as keep:
            batch = keep(batch)
            before = keep(ranges.before(batch.sparkSession, batch_id, touched_blocks(batch)))
            decoded = keep(decode_orders(unseen(batch, before)))
            failed = decoded.where("not decoded").select(
                *RECORD_ID, F.encode("record_key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"), F.lit(QUARANTINE).alias("topic")
            )
            good = orders.mask_orders(decoded.where("decoded"))
            destination.publish(order_messages(good).unionByName(failed), "order_topics", batch_id)
            ranges.put(with_offsets(before, decoded), batch_id)

    return [start_batches(landed_stream(spark, source, "order_wire", max_files), step, run_dir, "order_topics", available_now)]
