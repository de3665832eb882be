"""Order messages published as bytes, and records recognised by their offsets."""

import json
import os
import random
import re
import tempfile

import pyarrow.parquet as pq
import pytest

from shopstream.plans import jobs
from shopstream.schemas import ORDER_WIRE
from shopstream.sources.landed import table_path
from shopstream.streaming import topics
from shopstream.streaming.jobs import start_order_fanout
from shopstream.streaming.runner import run_to_end
from shopstream.streaming.seen_records import BLOCK, seen_ranges, touched_blocks, unseen, with_offsets
from tests.helpers import rows


def test_messages_hold_what_the_typed_job_publishes(spark, odd):
    found = jobs.order_topic_job(spark, odd)
    assert found.columns == ["output", "record_partition", "record_offset", "key", "value"]
    messages = {(m.output, m.record_partition, m.record_offset): m for m in found.collect()}
    assert len(messages) == found.count()
    typed = jobs.order_wire_fanout_job(spark, odd).collect()
    assert len(typed) == len(messages) > 0
    for row in typed:
        message = messages[row.output, row.record_partition, row.record_offset]
        assert (message.key and bytes(message.key).decode()) == row.record_key
        value = bytes(message.value)
        if row.output == "fraud":
            assert value == (row.amount % 2**32).to_bytes(4, "big")
            continue
        fields = json.loads(value)
        time = fields.pop("orderDateTime")
        assert time == (row.orderDateTime and row.orderDateTime.strftime("%Y-%m-%d %H:%M:%S"))
        assert fields == {name: row[name] for name in fields}
        size = {"storage": 7, "reward": 6}.get(row.output, 5)
        assert len(fields) == size - 1


def made_up_wire(spark, folder, part, numbers):
    """Order messages invented for the test; every tenth is cut short."""
    records = []
    for number in numbers:
        text = json.dumps({"itemName": "Plastic cup", "orderLocation": "China", "orderNumber": str(number), "price": 2_500_000, "quantity": 1000})
        records.append((f"k{number}", None, 0, number, text[:9] if number % 10 == 0 else text))
    pq.write_table(spark.createDataFrame(records, ORDER_WIRE).toArrow(), os.path.join(folder, f"{part}.parquet"))


def test_topics_resume_and_drop_late_copies(spark, scratch):
    source = tempfile.mkdtemp(prefix="wire-", dir=scratch)
    folders = topics.TopicFolders(os.path.join(scratch, "topics"), (*topics.ORDER_TOPICS, topics.QUARANTINE))
    for part, numbers in enumerate([range(1, 30), range(20, 50), [5, 60, 60, 7], range(1, 61)]):
        made_up_wire(spark, source, part, numbers)
        for query in topics.start_order_topics(spark, source, folders, os.path.join(scratch, "run")):
            run_to_end(query)
    storage = folders.read(spark, "storage").collect()
    assert sorted(m.record_offset for m in storage) == [n for n in range(1, 61) if n % 10]
    assert sorted(m.record_offset for m in folders.read(spark, topics.QUARANTINE).collect()) == [10, 20, 30, 40, 50, 60]
    pattern = folders.read(spark, "pattern_plastic").first()
    assert re.match(rb'\{"itemName":"Plastic cup","totalItemAmount":2.5E9,"orderDateTime":null,', bytes(pattern.value))
    seen = seen_ranges(os.path.join(scratch, "run", "stage", "order_topics_seen")).current(spark).collect()
    assert [(r.first, r.last) for row in seen for r in row.ranges] == [(1, 60)]


def test_kafka_records_name_topic_and_source(spark):
    messages = spark.createDataFrame([("reward", 3, 9, b"k", b"v")], f"topic STRING, {topics.MESSAGE}")
    record = topics.KafkaTopics("host:9092", "shop-").records(messages).first()
    assert (record.topic, bytes(record.key), bytes(record.value)) == ("shop-reward", b"k", b"v")
    assert (record.headers[0].key, bytes(record.headers[0].value)) == ("source", b"3:9")


def test_ranges_follow_gaps_not_records(spark, scratch):
    draw = random.Random(4)
    table, seen = seen_ranges(os.path.join(scratch, "seen")), set()
    for batch_id in range(3):
        places = [(draw.randrange(2), draw.randrange(BLOCK - 40, BLOCK + 40)) for _ in range(70)]
        batch = spark.createDataFrame(places, "record_partition INT, record_offset LONG")
        before = table.before(spark, batch_id, touched_blocks(batch))
        fresh = unseen(batch, before)
        assert rows(fresh.collect()) == rows(set(places) - seen)
        table.put(with_offsets(before, fresh), batch_id)
        seen |= set(places)
    kept = [(row.record_partition, r.first, r.last) for row in table.current(spark).collect() for r in row.ranges]
    assert sorted((p, o) for p, first, last in kept for o in range(first, last + 1)) == sorted(seen)
    gaps = sum((p, o - 1) not in seen or o == BLOCK for p, o in seen)
    assert len(kept) == gaps


def test_order_job_keeps_ranges_of_records_not_their_ids(spark, scratch):
    """Made-up orders in two files; the second repeats half of the first."""
    columns = "record_key STRING, record_ts TIMESTAMP, record_partition INT, record_offset BIGINT, itemName STRING, price INT, quantity INT"
    landing, run = os.path.join(scratch, "landing"), os.path.join(scratch, "run")
    for first in (0, 50):
        orders = [(None, None, 0, k, "Plastic cup", 5, 1) for k in range(first, first + 100)]
        spark.createDataFrame(orders, columns).coalesce(1).write.mode("append").parquet(landing)
    for query in start_order_fanout(spark, landing, run, "fraud_amounts", max_files=1):
        run_to_end(query)
    found = jobs.fanout_result(spark, run, "fraud_amounts").where("output = 'storage'").collect()
    assert sorted(row.record_offset for row in found) == list(range(150))
    seen = seen_ranges(os.path.join(run, "stage", "order_fraud_amounts_seen")).current(spark).collect()
    assert [(r.first, r.last) for row in seen for r in row.ranges] == [(0, 149)]
    assert not os.path.exists(os.path.join(run, "checkpoints", "order_fraud_amounts", "state"))
