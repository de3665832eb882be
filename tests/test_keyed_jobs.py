"""State kept by key across micro-batches, committed outputs, and stopping at bad input.
All records are made up for the tests."""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from shopstream.plans.jobs import ingest_result, run_job, web_vote_result
from shopstream.schemas import COLOR_VOTE_LOG, LAYOUT_VOTE_LOG, ORDER_WIRE, PROMOTION_WIRE
from shopstream.streaming import jobs, keyed_table, runner, strict_promotions, web_votes
from shopstream.streaming.runner import read_output
from tests.helpers import rows
from tests.test_streaming import land_in_files

T0 = dt.datetime(2026, 3, 10, 9, 0, tzinfo=dt.timezone.utc)


def test_keyed_table_over_bases_and_replays(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_EVERY", 2)
    table = keyed_table.KeyedTable(os.path.join(scratch, "t"), "k STRING, v INT", ("k",))
    held = {}
    for batch in range(7):
        changed = {key: batch for key in ("a", "bcd"[batch % 3], None)}
        frame = spark.createDataFrame(list(changed.items()), "k string, v int")
        assert rows(table.before(spark, batch, frame).collect()) == rows((k, v) for k, v in held.items() if k in changed)
        for _ in range(2 if batch in (3, 4) else 1):  # a batch that ran before replaces its rows
            table.put(frame, batch)
        assert rows(table.before(spark, batch).collect()) == rows(held.items())
        held |= changed
    assert rows(table.current(spark).collect()) == rows(held.items())


@pytest.mark.parametrize("first", ["color", "layout"])
def test_web_votes_whichever_topic_arrives_first(spark, scratch, first):
    draw = random.Random(6)
    records, folders, last = {}, {}, {}
    for topic, schema in (("color", COLOR_VOTE_LOG), ("layout", LAYOUT_VOTE_LOG)):
        made = [(None, T0, 0, k, draw.choice(["u1", "u2", "u3", "u4", None]), draw.choice(["x", "y", None])) for k in range(20)]
        for record in made:
            if record[4]:
                last.setdefault(record[4], {})[topic] = record[5]
        records[topic] = made + made[3:5]
        folders[topic] = os.path.join(scratch, topic)
        os.makedirs(folders[topic])
    run_dir = os.path.join(scratch, "run")
    for topic in (first, "layout" if first == "color" else "color"):
        schema = COLOR_VOTE_LOG if topic == "color" else LAYOUT_VOTE_LOG
        land_in_files(spark, records[topic], schema, folders[topic], topic, 2)
        run_job(web_votes.start_web_vote_tally(spark, folders, run_dir, max_files=1))
    want = {}
    for choices in last.values():
        pair = (choices.get("color"), choices.get("layout"))
        if pair != (None, None):
            want[pair] = want.get(pair, 0) + 1
    assert rows(web_vote_result(spark, run_dir).collect()) == rows((*pair, n) for pair, n in want.items())


@pytest.mark.parametrize("files, max_files", [(3, 1), (1, None)])
def test_stop_at_bad_promotions(spark, scratch, files, max_files):
    good, bad = '{"promotionCode": "a%d"}', '{"promotionCode": "a", "x": 1}'
    bad_places = {0: (7, 12), 1: (), 2: (0,)}
    records = [(f"k{p}", T0, p, k, None if k == 3 else bad if k in bad_places[p] else good % k) for k in range(15) for p in bad_places]
    records.append(records[4])
    random.Random(1).shuffle(records)  # batches need not follow the offsets
    landing = land_in_files(spark, records, PROMOTION_WIRE, os.path.join(scratch, "in"), "promotions", files)
    run_dir = os.path.join(scratch, "run")
    for _ in range(2):  # the barriers hold in the next run too
        with pytest.raises(strict_promotions.MalformedInput, match="partition 0, offset 7"):
            strict_promotions.run_strict_promotions(spark, landing, run_dir, max_files)
    assert rows(strict_promotions.stop_report(spark, run_dir).collect()) == rows([(0, 7, "k0", bad, 6), (2, 0, "k2", bad, 0)])
    published = read_output(spark, jobs.sink_dir(run_dir), "promotion").select("record_partition", "record_offset", "promotionCode")
    want = [(p, k, f"A{k}") for p, end in ((0, 7), (1, 15)) for k in range(end) if k != 3]
    assert rows(published.collect()) == rows(want)


def test_sound_promotions_are_all_published(spark, scratch):
    landing = land_in_files(spark, [("k", T0, 0, 1, '{"promotionCode": "a"}')], PROMOTION_WIRE, os.path.join(scratch, "in"), "p", 1)
    run_dir = os.path.join(scratch, "run")
    strict_promotions.run_strict_promotions(spark, landing, run_dir)
    assert strict_promotions.stop_report(spark, run_dir).count() == 0
    assert read_output(spark, jobs.sink_dir(run_dir), "promotion").count() == 1


def test_stop_between_two_outputs(spark, scratch, monkeypatch):
    """A batch with one of its two outputs written isn't read, and is complete after a restart."""
    values = [json.dumps({"itemName": f"i{k}", "price": k}) if k % 3 else f" broken {k}\n" for k in range(12)]
    landing = land_in_files(spark, [("k", T0, 0, k, v) for k, v in enumerate(values)], ORDER_WIRE, os.path.join(scratch, "in"), "orders", 2)
    run_dir = os.path.join(scratch, "run")
    plain, written = runner.batch_path, []

    def stopping(sink, name, batch_id):
        written.append((name, batch_id))
        if len(written) == 4:
            raise RuntimeError("stopped between two outputs")
        return plain(sink, name, batch_id)

    monkeypatch.setattr(runner, "batch_path", stopping)
    with pytest.raises(StreamingQueryException):
        run_job(jobs.start_order_ingest(spark, landing, run_dir, max_files=1))
    monkeypatch.setattr(runner, "batch_path", plain)
    assert {r["record_offset"] for r in ingest_result(spark, run_dir).collect()} == set(range(6))
    run_job(jobs.start_order_ingest(spark, landing, run_dir, max_files=1))
    found = [(r["output"], r["record_offset"], r["itemName"], r["value"]) for r in ingest_result(spark, run_dir).collect()]
    assert rows(found) == rows(("typed", k, f"i{k}", None) if k % 3 else ("quarantine", k, None, v) for k, v in enumerate(values))
