"""Streaming jobs on made-up topic files: the published results equal the
batch queries whatever the batch boundaries, and survive a restart."""

import datetime as dt
import os

from shopstream.operators import feedback, ratings, votes
from shopstream.plans.jobs import record_results, published, run_job, tally_result
from shopstream.schemas import FEEDBACK_LOG, VOTE_LOG
from shopstream.streaming import jobs
from shopstream.streaming.runner import read_output, refuse_same_path
from tests.helpers import rows, write_landed

import pytest

T0 = dt.datetime(2026, 3, 10, 9, 0, tzinfo=dt.timezone.utc)


def land_in_files(spark, records, schema, folder, name, files):
    """Made-up records split into ``files`` files, oldest first by mtime."""
    os.makedirs(folder, exist_ok=True)
    size = -(-len(records) // files)
    paths = []
    for i in range(files):
        chunk = records[i * size:(i + 1) * size]
        if chunk:
            paths.append(write_landed(spark, chunk, schema, folder, f"{name}-{i:03d}"))
    for i, path in enumerate(paths):
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def vote_records(n=120):
    items = ["A", "B", "C", None]
    out = []
    for i in range(n):
        customer = f"u{i % 7}"
        item = items[(i * 5 + i // 7) % 4]
        out.append((customer, T0 + dt.timedelta(seconds=i), 0, i, (customer, item)))
    out.append((None, T0, 0, n, None))
    out.append(out[10])  # a landed copy
    return out


def test_vote_tally_stream_equals_batch_and_restarts(spark, scratch):
    records = vote_records()
    landing = land_in_files(spark, records, VOTE_LOG, os.path.join(scratch, "in"), "votes", 6)
    run_dir = os.path.join(scratch, "run")
    first = jobs.start_vote_tally(spark, landing, run_dir, max_files=1, available_now=False)
    deadline = 0
    while deadline < 600 and not any(p.get("numInputRows", 0) for p in first[-1].recentProgress):
        first[-1].awaitTermination(0.2)
        deadline += 1
    for q in first:
        q.stop()
    run_job(jobs.start_vote_tally(spark, landing, run_dir, max_files=1))
    got = rows(tally_result(spark, run_dir).collect())
    batch = votes.tally(votes.considered(spark.createDataFrame(records, VOTE_LOG)))
    assert got == rows(batch.collect())


def test_snapshot_merge_equals_latest(spark, scratch):
    records = vote_records()
    landing = land_in_files(spark, records, VOTE_LOG, os.path.join(scratch, "in"), "votes", 5)
    run_dir = os.path.join(scratch, "run")
    run_job(jobs.start_vote_snapshot_merge(spark, landing, run_dir, max_files=1))
    from shopstream.plans.jobs import snapshot_result

    got = rows(snapshot_result(spark, run_dir).collect())
    want = votes.current_votes(votes.considered(spark.createDataFrame(records, VOTE_LOG)))
    assert got == rows(want.collect())


def feedback_records(n=90, step=dt.timedelta(minutes=1)):
    texts = ["good", "Happy, but sad.", "bad bad", "", None, "helpful angry", "very good"]
    locs = ["L1", "L2", None, "l1"]
    return [
        (f"f{i}", T0 + step * i, i % 2, i, texts[i % 7], None, locs[i % 4], (i * 3) % 7 - 1)
        for i in range(n)
    ]


@pytest.mark.parametrize("arrival", ["in_time_order", "latest_first", "shuffled"])
@pytest.mark.parametrize("step", [dt.timedelta(minutes=1), dt.timedelta(hours=7)])
def test_rating_jobs_equal_running_batch(spark, scratch, arrival, step):
    """Whatever order the files arrive in, over one day or many, the last
    published value of each record equals the running value of the batch
    query."""
    import random

    records = feedback_records(step=step)
    landed = list(records)
    if arrival == "latest_first":
        landed.reverse()
    elif arrival == "shuffled":
        random.Random(11).shuffle(landed)
    landing = land_in_files(spark, landed, FEEDBACK_LOG, os.path.join(scratch, "in"), "feedback", 4)
    frame = spark.createDataFrame(records, FEEDBACK_LOG)
    avg_dir, hist_dir = os.path.join(scratch, "avg"), os.path.join(scratch, "hist")
    run_job(jobs.start_rating_average(spark, landing, avg_dir, max_files=1))
    run_job(jobs.start_rating_histogram(spark, landing, hist_dir, max_files=1))
    assert rows(record_results(spark, avg_dir, "rating").collect()) == rows(
        ratings.running_rating_average(frame).collect()
    )
    assert rows(record_results(spark, hist_dir, "histogram").collect()) == rows(
        ratings.running_rating_histogram(frame).collect()
    )


def test_late_rating_changes_only_later_results_of_its_location(spark, scratch):
    """Made-up ratings of two shops over four days; the last file holds one record that comes late."""
    records = [(f"f{k}", T0 + dt.timedelta(hours=k), 0, k, None, None, "AB"[k % 2], k % 5) for k in range(100)]
    landing = land_in_files(spark, records, FEEDBACK_LOG, os.path.join(scratch, "in"), "feedback", 3)
    single = write_landed(spark, [("late", T0 + dt.timedelta(hours=70, minutes=1), 1, 0, None, None, "A", 5)], FEEDBACK_LOG, landing, "late")
    os.utime(single, (1_700_000_100, 1_700_000_100))
    run_dir = os.path.join(scratch, "run")
    run_job(jobs.start_rating_average(spark, landing, run_dir, max_files=1))
    published = read_output(spark, jobs.sink_dir(run_dir), "rating")
    written = {row.batch_id: row["count"] for row in published.groupBy("batch_id").count().collect()}
    # the third batch brings 32 records in order; the fourth one changes A's 14 results of hours 72 to 98
    assert written == {0: 34, 1: 34, 2: 32, 3: 15}
    assert {row.location for row in published.where("batch_id = 3").collect()} == {"A"}
    frame = spark.read.schema(FEEDBACK_LOG).parquet(landing)
    assert rows(record_results(spark, run_dir, "rating").collect()) == rows(ratings.running_rating_average(frame).collect())


def test_staged_counts_equal_batch(spark, scratch):
    records = feedback_records()
    landing = land_in_files(spark, records, FEEDBACK_LOG, os.path.join(scratch, "in"), "feedback", 3)
    run_dir = os.path.join(scratch, "run")
    run_job(jobs.start_feedback_staged_counts(spark, landing, run_dir, word_counts=True, max_files=1))
    from shopstream.plans.jobs import _counts

    got = {(r.output, r.location, r.word): r["count"]
           for f in _counts(spark, run_dir, ["good_count", "bad_count"], "location")
           + _counts(spark, run_dir, ["good_word", "bad_word"], "word") for r in f.collect()}
    frame = spark.createDataFrame(records, FEEDBACK_LOG)
    want = {}
    for s in ("good", "bad"):
        for r in feedback.mention_counts(frame, s, "n").collect():
            want[(f"{s}_count", r.location, None)] = r.n
    for r in feedback.word_message_counts(feedback.sentiment_words(frame)).collect():
        want[(f"{r.sentiment}_word", None, r.word)] = r.message_count
    assert got == want


def test_output_may_not_be_input():
    with pytest.raises(ValueError):
        refuse_same_path("/data/promotions", "/data/promotions/")


def test_streamed_deltas_equal_batch_retractions(spark, scratch):
    records = vote_records()
    landing = land_in_files(spark, records, VOTE_LOG, os.path.join(scratch, "in"), "votes", 7)
    run_dir = os.path.join(scratch, "run")
    run_job(jobs.start_vote_tally(spark, landing, run_dir, max_files=1))
    got = rows(published(spark, run_dir, "deltas").collect())
    batch = votes.retractions(votes.considered(spark.createDataFrame(records, VOTE_LOG)))
    want = rows(batch.select("record_partition", "record_offset", "customerId", "itemName", "delta").collect())
    assert got == want


def _stop_early(queries):
    """Stop every query once the last one has finished a non-empty batch."""
    import time

    deadline = time.time() + 300
    while time.time() < deadline:
        if any(p.get("numInputRows", 0) for p in queries[-1].recentProgress) or not queries[-1].isActive:
            break
        time.sleep(0.2)
    for q in queries:
        q.stop()


def order_wire_records(n=80):
    # Made-up raw order messages: valid, unknown field, quoted number, broken, deletion.
    texts = [
        '{"itemName":"Plastic Cup","orderLocation":"Corvale","orderNumber":"SO-%d","price":120,"quantity":250}',
        '{"itemName":"Mug","orderLocation":"Lakeside","orderNumber":"SO-%d","price":5,"quantity":2,"gift":true}',
        '{"itemName":"Mug","orderNumber":"SO-%d","price":"5"}',
        '{"itemName":"Tray","orderNumber":"SO-%d"',
        None,
    ]
    out = []
    for i in range(n):
        text = texts[i % 5]
        out.append((f"SO-{i}", T0 + dt.timedelta(minutes=i), i % 3, i, None if text is None else text % i))
    return out


@pytest.mark.parametrize("job", ["feedback_counts", "ingest", "promotion"])
def test_restart_equals_uninterrupted_run(spark, scratch, job):
    import functools

    from shopstream.schemas import ORDER_WIRE, PROMOTION_WIRE
    from shopstream.streaming.runner import decode_count_updates, last_per_key, read_output

    if job == "feedback_counts":
        records, schema, name = feedback_records(), FEEDBACK_LOG, "feedback"
        start = jobs.start_feedback_sentiment_counts
        outputs = ["good_words", "bad_words", "good_count", "bad_count"]
    elif job == "ingest":
        records, schema, name = order_wire_records(), ORDER_WIRE, "orders"
        start = jobs.start_order_ingest
        outputs = ["orders", "quarantine"]
    else:
        # Made-up promotion messages.
        values = ['{"promotionCode":"sale%d"}', 'code %d', '{"promotionCode":"x%d","extra":1}']
        records = [(None, T0, 0, i, values[i % 3] % i) for i in range(60)]
        schema, name = PROMOTION_WIRE, "promotions"
        start = functools.partial(jobs.start_promotion, mode="strict")
        outputs = ["promotion", "audit", "quarantine"]
    landing = land_in_files(spark, records, schema, os.path.join(scratch, "in"), name, 5)

    def result(run_dir):
        frames = {}
        for out in outputs:
            df = published(spark, run_dir, out)
            if df is None:
                frames[out] = []
            elif out.endswith("_count"):
                updates = read_output(spark, jobs.sink_dir(run_dir), out)
                frames[out] = rows(last_per_key(decode_count_updates(updates, "location", "n"), ["location"]).collect())
            else:
                frames[out] = rows(df.collect())
        return frames

    whole = os.path.join(scratch, "whole")
    run_job(start(spark, landing, whole, max_files=1))
    stopped = os.path.join(scratch, "stopped")
    _stop_early(start(spark, landing, stopped, max_files=1, available_now=False))
    run_job(start(spark, landing, stopped, max_files=1))
    assert result(stopped) == result(whole)


def test_wire_fanout_job_equals_batch_composition(spark, sf001):
    """Raw order text streamed end to end equals batch decoding followed by
    the batch fan-out of the same shape."""
    from shopstream.operators import orders as order_ops
    from shopstream.plans import jobs as job_plans
    from shopstream.plans import orders as order_plans

    streamed = job_plans.order_wire_fanout_job(spark, sf001)
    decoded = order_plans.decoded_orders(spark, sf001)
    batch = order_ops.union_fanout(order_ops.order_fanout(order_ops.mask_orders(decoded), "fraud_amounts"))
    assert streamed.columns == batch.columns
    assert rows(streamed.collect()) == rows(batch.collect())


@pytest.mark.parametrize(
    "job, batch",
    [
        ("promotion_raw_job", "upper_raw_promotions"),
        ("promotion_json_job", "upper_json_promotions"),
        ("promotion_typed_job", "typed_promotions"),
        ("promotion_strict_job", "strict_promotions"),
        ("order_ingest_job", "decoded_orders"),
        ("order_ingest_strict_job", "decoded_orders_strict"),
    ],
)
def test_wire_jobs_equal_batch_queries(spark, sf001, job, batch):
    from shopstream.plans import jobs as job_plans
    from shopstream.plans import orders as order_plans
    from shopstream.plans import promotions as promo_plans

    batch_queries = {
        "decoded_orders": order_plans.decoded_orders,
        "decoded_orders_strict": lambda s, f: order_plans.decoded_orders(s, f, strict=True),
        **{n: getattr(promo_plans, n) for n in
           ["upper_raw_promotions", "upper_json_promotions", "typed_promotions", "strict_promotions"]},
    }
    streamed = getattr(job_plans, job)(spark, sf001)
    expected = batch_queries[batch](spark, sf001)
    assert streamed.columns == expected.columns
    assert rows(streamed.collect()) == rows(expected.collect())


def tally_of(spark, scratch, batches, gated=False):
    """Last published counts after each list of (customer, item, offset) landed as one file."""
    folder = os.path.join(scratch, "in")
    os.makedirs(folder, exist_ok=True)
    for i, votes_in in enumerate(batches):
        records = [(c, T0 + dt.timedelta(seconds=o), 0, o, (c, item)) for c, item, o in votes_in]
        os.utime(write_landed(spark, records, VOTE_LOG, folder, f"v-{i}"), (1_700_000_000 + i,) * 2)
    run_dir = os.path.join(scratch, "run")
    run_job(jobs.start_vote_tally(spark, folder, run_dir, gated=gated, max_files=1))
    return {r.itemName: r.votes for r in tally_result(spark, run_dir).collect()}


def test_changed_and_withdrawn_votes_leave_their_item(spark, scratch):
    assert tally_of(spark, scratch, [[("u1", "A", 1), ("u2", "C", 2)], [("u1", "B", 3), ("u2", None, 4)]]) == {"A": 0, "B": 1, "C": 0}


def test_copy_after_withdrawal_changes_nothing(spark, scratch):
    batches = [[("u1", "A", 1)], [("u1", None, 2)], [("u1", "A", 1)]]
    assert tally_of(spark, scratch, batches) == {"A": 0}
    deltas = published(spark, os.path.join(scratch, "run"), "deltas").select("itemName", "delta").collect()
    assert sorted(map(tuple, deltas)) == [("A", -1), ("A", 1)]


def test_many_items_in_tiny_batches_equal_the_batch_tally(spark, scratch):
    import random

    draw = random.Random(5)
    made = [(f"u{draw.randrange(6)}", draw.choice([None, *"ABCDEFGH"]), o) for o in range(24)]
    got = tally_of(spark, scratch, [made[k : k + 4] for k in range(0, 24, 4)], gated=True)
    records = [(c, T0 + dt.timedelta(seconds=o), 0, o, (c, item)) for c, item, o in made]
    want = votes.tally(votes.considered(spark.createDataFrame(records, VOTE_LOG)))
    assert got == {r.itemName: r.votes for r in want.collect()}


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_job_reads_a_table_folder(spark, scratch, scheme):
    folder = os.path.join(scratch, "feedback_log.parquet")
    land_in_files(spark, feedback_records(), FEEDBACK_LOG, folder, "feedback", 2)
    run_dir = os.path.join(scratch, "run")
    run_job(jobs.start_feedback_words(spark, scheme + folder, run_dir))
    want = feedback.good_words(spark.createDataFrame(feedback_records(), FEEDBACK_LOG), key="record_key")
    assert published(spark, run_dir, "good_words").count() == want.count() > 0


def test_job_takes_any_stream_in_the_table_columns(spark, scratch):
    from shopstream.sources import stream_landed

    folder = land_in_files(spark, feedback_records(), FEEDBACK_LOG, os.path.join(scratch, "in"), "feedback", 2)
    run_dir = os.path.join(scratch, "run")
    run_job(jobs.start_feedback_words(spark, stream_landed(spark, folder, "feedback_log"), run_dir))
    assert published(spark, run_dir, "good_words").count() > 0


def test_promotion_job_refuses_its_own_output_folder(spark, scratch):
    run_dir = os.path.join(scratch, "run")
    for source in ("out/output=promotion", "out", "out/output=promotion/batch_id=0"):
        with pytest.raises(ValueError):
            jobs.start_promotion(spark, os.path.join(run_dir, source), run_dir, "raw")
        with pytest.raises(ValueError):
            jobs.start_promotion(spark, "file://" + os.path.join(run_dir, source), run_dir, "raw")
