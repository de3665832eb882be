"""Operators on small made-up tables, checked against hand-derived values and
brute-force Python versions."""

import datetime as dt
import math
import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstream.operators import feedback, orders, promotions, ratings, votes
from shopstream.schemas import FEEDBACK_LOG, ORDER_LOG, PROMOTION_WIRE, VOTE_LOG

T0 = dt.datetime(2026, 3, 10, 9, 0, tzinfo=dt.timezone.utc)


def order_rows(spark, specs):
    # Made-up orders; the card number is a test value, not a real card.
    records = [
        ("k%d" % i, T0, 0, i, "1234567890123456", item, dt.datetime(2026, 3, 10, 8), loc, "ORD-%d" % i, p, q)
        for i, (item, loc, p, q) in enumerate(specs)
    ]
    return spark.createDataFrame(records, ORDER_LOG)


def test_order_fanout_vectors(spark):
    df = orders.mask_orders(order_rows(spark, [
        ("Plastic Cup", "Canada", 100, 201),
        ("PLASTIC chair", "chile", 100, 200),
        ("Non-plastic Bag", "Mexico", 99, 201),
        (None, "India", 50000, 50000),
    ]))
    outs = orders.order_fanout(df, "fraud_amounts")
    plastic = {r.record_offset for r in outs["pattern_plastic"].collect()}
    assert plastic == {0, 1}
    rewards = {r.record_offset: r.record_key for r in outs["reward"].collect()}
    assert rewards == {0: "Canada", 3: "India"}
    fraud = {r.record_offset: (r.record_key, r.amount) for r in outs["fraud"].collect()}
    assert fraud == {0: ("C***", 20100), 1: ("C***", 20000)}
    storage = {r.record_offset: r.record_key for r in outs["storage"].collect()}
    assert storage[1] == "T1JELTE="
    assert all(r.creditCardNumber == "************3456" for r in outs["storage"].collect())
    one = orders.order_fanout(df, "one")
    assert {r.record_offset for r in one["reward"].collect()} == {0, 2, 3}
    totals = {r.record_offset: r.totalItemAmount for r in orders.order_pattern(df).collect()}
    wrapped = {r.record_offset: r.totalItemAmount for r in orders.order_pattern(df, literal=True).collect()}
    assert totals[3] == 2500000000.0 and wrapped[3] == -1794967296.0


def test_fraud_rule_edges(spark):
    df = order_rows(spark, [(None, loc, 1, 1) for loc in ["cressida", "CORVALE", " Corvale", "Çedar", "", None]])
    assert sorted(r.orderLocation for r in orders.fraud_filter(df).collect()) == ["CORVALE", "cressida"]


def test_order_json_wire_format(spark):
    df = order_rows(spark, [("Café \"Cup\"", None, 7, 3)])
    value = orders.order_json(orders.mask_orders(df)).first().value
    assert value == (
        '{"creditCardNumber":"************3456","itemName":"Café \\"Cup\\"",'
        '"orderDateTime":"2026-03-10 08:00:00","orderLocation":null,"orderNumber":"ORD-0",'
        '"price":7,"quantity":3}'
    )


def promo_rows(spark, values):
    return spark.createDataFrame([("c", T0, 0, i, v) for i, v in enumerate(values)], PROMOTION_WIRE)


def test_promotion_vectors(spark):
    # Made-up promotion messages, valid and broken.
    values = ['{"promotionCode":"ab1"}', "oops", '{"promotionCode":"a","x":1}', "{}", None, '{"promotionCode":"straße"}']
    df = promo_rows(spark, values)
    raw = {r.record_offset: r.value for r in promotions.upper_raw(df).collect()}
    assert raw[0] == '{"PROMOTIONCODE":"AB1"}' and raw[1] == "OOPS" and raw[4] is None
    js = {r.record_offset: r.value for r in promotions.upper_json(df).collect()}
    assert js == {0: '{"promotionCode":"AB1"}', 1: "", 2: "", 3: "", 4: None, 5: '{"promotionCode":"STRASSE"}'}
    typed = {r.record_offset: r.promotionCode for r in promotions.upper_typed(df).collect()}
    assert typed == {0: "AB1", 2: "A", 3: None, 5: "STRASSE"}
    strict = {r.record_offset for r in promotions.upper_typed(df, strict=True).collect()}
    assert strict == {0, 3, 5}
    assert {r.record_offset for r in promotions.rejects(df).collect()} == {1, 2}
    audit = promotions.audit_tap(df).groupBy("stage").count().collect()
    assert {r.stage: r["count"] for r in audit} == {"before": 6, "after": 6}


def feedback_rows(spark, specs):
    records = [
        (None, T0 + dt.timedelta(seconds=ts), 0, i, text, None, loc, rating)
        for i, (ts, text, loc, rating) in enumerate(specs)
    ]
    return spark.createDataFrame(records, FEEDBACK_LOG)


def test_feedback_counts(spark):
    df = feedback_rows(spark, [
        (0, "good and happy", "L1", 5),
        (1, "good good", "L1", 4),
        (2, "sad, BAD day", "L1", 1),
        (3, "very good", None, 3),
        (4, "angry", "L2", 2),
    ])
    good = {r.location: r.good_count for r in feedback.mention_counts(df, "good", "good_count").collect()}
    bad = {r.location: r.bad_count for r in feedback.mention_counts(df, "bad", "bad_count").collect()}
    wired = {r.location: r.bad_count for r in feedback.mention_counts(df, "bad", "bad_count", True).collect()}
    assert good == {"L1": 3} and bad == {"L1": 2, "L2": 1} and wired == good
    words = {(r.sentiment, r.word): r.message_count for r in feedback.word_message_counts(feedback.sentiment_words(df)).collect()}
    assert words == {("good", "good"): 3, ("good", "happy"): 1, ("bad", "sad"): 1, ("bad", "bad"): 1, ("bad", "angry"): 1}
    changelog = sorted((r.record_offset, r.word, r.good_count) for r in feedback.good_count_changelog(feedback.good_mentions(df)).collect())
    assert changelog == [(0, "good", 1), (0, "happy", 2), (1, "good", 3)]
    summary = {r.location: tuple(r)[1:] for r in feedback.location_summary(df).collect()}
    assert summary == {"L1": (3, 3.3, 3, 2), "L2": (1, 2.0, 0, 1)}


def test_rating_vectors(spark):
    df = feedback_rows(spark, [(i, "", "L", r) for i, r in enumerate([5, 4, 4, 4])])
    avg = [r.averageRating for r in ratings.running_rating_average(df).orderBy("record_offset").collect()]
    assert avg == [5.0, 4.5, 4.3, 4.3]
    hist = ratings.running_rating_histogram(df, literal=True).orderBy("record_offset").collect()
    assert [(dict(r.ratingMap), r.averageRating) for r in hist] == [
        ({5: 2}, 5.5), ({4: 2, 5: 2}, 4.8), ({4: 3, 5: 2}, 4.6), ({4: 4, 5: 2}, 4.5)
    ]
    last = ratings.rating_histogram(df, literal=True).first()
    assert dict(last.ratingMap) == {4: 4, 5: 2} and last.averageRating == 4.5


def brute_running(specs):
    """Running histogram per record in the (ts, offset) order, by brute force."""
    seen: dict[str, Counter] = {}
    out = {}
    for i, (ts, _, loc, rating) in sorted(enumerate(specs), key=lambda e: (e[1][0], e[0])):
        if loc is None:
            continue
        counts = seen.setdefault(loc, Counter())
        counts[rating] += 1
        total = sum(counts.values())
        mean = float(sum(k * v for k, v in counts.items())) / float(total)
        out[i] = (dict(counts), mean)
    return out


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5000), st.sampled_from(["L1", "L2", None]), st.integers(-1, 6)),
                min_size=1, max_size=60))
def test_running_histogram_matches_brute_force(spark, entries):
    specs = [(ts, "", loc, r) for ts, loc, r in entries]
    df = feedback_rows(spark, specs)
    got = {r.record_offset: (dict(r.ratingMap), r.averageRating)
           for r in ratings.running_rating_histogram(df).collect()}
    want = brute_running(specs)
    assert set(got) == set(want)
    for i, (hist, mean) in want.items():
        assert got[i][0] == hist
        assert got[i][1] == math.floor(mean * 10 + 0.5) / 10


def vote_rows(spark, specs, ts=None):
    records = []
    for i, spec in enumerate(specs):
        vote = None if spec is None else spec
        records.append((None if vote is None else vote[0], ts[i] if ts else T0, 0, i, vote))
    return spark.createDataFrame(records, VOTE_LOG)


def test_vote_example(spark):
    df = vote_rows(spark, [("u1", "A"), ("u2", "A"), ("u1", "B"), ("u1", "B"), ("u2", None), None, (None, "C")])
    counted = {r.itemName: r.votes for r in votes.tally(votes.considered(df)).collect()}
    assert counted == {"A": 0, "B": 1}
    deltas = sorted((r.record_offset, r.itemName, r.delta) for r in votes.retractions(votes.considered(df)).collect())
    assert deltas == [(0, "A", 1), (1, "A", 1), (2, "A", -1), (2, "B", 1), (4, "A", -1)]
    assert len(votes.drop_null_votes(df).collect()) == 6


def test_time_gate_edges(spark):
    edges = [
        T0 - dt.timedelta(milliseconds=1),
        T0,
        T0 + dt.timedelta(hours=1),
        T0 + dt.timedelta(hours=1, microseconds=900),
        T0 + dt.timedelta(hours=1, milliseconds=1),
        T0 + dt.timedelta(days=1, minutes=30),
    ]
    df = vote_rows(spark, [("u1", "A")] * len(edges), ts=edges)
    kept = sorted(r.record_offset for r in votes.time_gate(df).collect())
    assert kept == [1, 2, 3]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["u1", "u2", "U1", "u3"]), st.sampled_from(["A", "B", " A", None])),
                min_size=1, max_size=40))
def test_tally_properties(spark, specs):
    df = votes.considered(vote_rows(spark, specs))
    counted = {r.itemName: r.votes for r in votes.tally(df).collect()}
    current = {}
    for customer, item in specs:
        current[customer] = item
    live = Counter(item for item in current.values() if item is not None)
    assert {k: v for k, v in counted.items() if v} == dict(live)
    assert set(counted) == {item for _, item in specs if item is not None}
    deltas = Counter()
    for r in votes.retractions(df).collect():
        deltas[r.itemName] += r.delta
    assert {k: v for k, v in deltas.items() if v} == dict(live)


def test_routes_are_disjoint_and_cover(spark):
    rng = random.Random(7)
    names = ["Plastic Cup", "plastic", "Paper", None, " plastic", "PLASTICx"]
    df = order_rows(spark, [(rng.choice(names), "L", 1, 1) for _ in range(50)])
    routed = orders.route_plastic(df)
    assert routed.count() == 50
    assert routed.filter(F.col("route").isNull()).count() == 0


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["u1", "u2"]), st.sampled_from(["A", "B", None]), st.booleans()),
                min_size=1, max_size=40))
def test_retractions_across_offset_ranges(spark, specs):
    """Tiny offset ranges force the carried-over item path."""
    records = []
    for i, (customer, item, copy) in enumerate(specs):
        records.append((customer, T0, 0, i, (customer, item)))
        if copy:
            records.append((customer, T0, 0, i, (customer, item)))
    df = votes.considered(spark.createDataFrame(records, VOTE_LOG))
    got = sorted((r.record_offset, r.itemName, r.delta) for r in votes.retractions(df, offset_bucket=3).collect())
    current, want = {}, []
    for i, (customer, item, _) in enumerate(specs):
        before = current.get(customer)
        if before != item:
            if before is not None:
                want.append((i, before, -1))
            if item is not None:
                want.append((i, item, 1))
        current[customer] = item
    assert got == sorted(want)
