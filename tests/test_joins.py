"""Join operators on made-up orders, payments and votes, batch and stream."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shopstream.operators import inventory, joins

T0 = dt.datetime(2026, 3, 10, 9, 0)


def test_interval_join_bounds(spark):
    orders = spark.createDataFrame([("A", T0), ("B", T0), ("C", T0)], "k string, t timestamp_ntz")
    pays = spark.createDataFrame(
        [("A", T0 + dt.timedelta(minutes=30)), ("B", T0 + dt.timedelta(minutes=31)), ("C", T0 - dt.timedelta(seconds=1))],
        "k string, paid timestamp_ntz",
    )
    out = joins.interval_join(orders, pays, "k", "t", "paid", "30 minutes").select("l.k").collect()
    assert [r.k for r in out] == ["A"]


def test_interval_join_on_streams(spark, scratch):
    """Stream-stream form: both sides watermarked, appended as matches appear."""
    left_dir, right_dir = os.path.join(scratch, "orders"), os.path.join(scratch, "payments")
    spark.createDataFrame([("A", T0), ("B", T0)], "k string, t timestamp").write.parquet(left_dir)
    spark.createDataFrame([("A", T0 + dt.timedelta(minutes=5)), ("B", T0 + dt.timedelta(hours=2))],
                          "k string, paid timestamp").write.parquet(right_dir)
    left = spark.readStream.schema("k string, t timestamp").parquet(left_dir).withWatermark("t", "1 hour")
    right = spark.readStream.schema("k string, paid timestamp").parquet(right_dir).withWatermark("paid", "1 hour")
    joined = joins.interval_join(left, right, "k", "t", "paid", "30 minutes").select(F.col("l.k").alias("k"))
    query = (joined.writeStream.format("memory").queryName("paid_orders")
             .option("checkpointLocation", os.path.join(scratch, "chk")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert [r.k for r in spark.sql("SELECT k FROM paid_orders").collect()] == ["A"]


def test_latest_pair(spark):
    df = spark.createDataFrame(
        [("u1", "red", 0), ("u1", "blue", 2), ("u2", "green", 4)], "user string, choice string, offset long"
    )
    layout = spark.createDataFrame([("u1", "grid", 1), ("u3", "list", 3)], "user string, choice string, offset long")
    out = {r.user: (r.colour, r.layout) for r in
           joins.latest_pair(df, layout, "user", "choice", ["offset"], ("colour", "layout")).collect()}
    assert out == {"u1": ("blue", "grid"), "u2": ("green", None), "u3": (None, "list")}


def test_windowed_totals(spark):
    rows = [("cup", 2, T0), ("cup", 3, T0 + dt.timedelta(minutes=59)), ("cup", 4, T0 + dt.timedelta(hours=1)),
            ("mug", 1, T0)]
    df = spark.createDataFrame(rows, "item string, q int, ts timestamp")
    out = sorted((r.item, r.quantity, r.running_quantity)
                 for r in inventory.windowed_totals(df, "item", "q", "ts").collect())
    assert out == [("cup", 4, 9), ("cup", 5, 5), ("mug", 1, 1)]


def test_as_of_join_across_buckets(spark):
    """A single hot key spread over many day buckets, some without records."""
    import random

    rng = random.Random(3)
    records, facts = [], []
    for i in range(300):
        at = T0 + dt.timedelta(hours=rng.randint(0, 24 * 20))
        if rng.random() < 0.4:
            records.append(("hot", at, f"v{i}", i))
        else:
            facts.append(("hot", at, i))
    records.append(("cold", T0, "only", 999))
    facts.append(("cold", T0 + dt.timedelta(days=30), 1000))
    facts.append(("none", T0, 1001))
    rec = spark.createDataFrame(records, "k string, at timestamp, v string, seq int")
    fac = spark.createDataFrame(facts, "k string, at timestamp, id int")
    got = {r.id: (r.rec.v if r.rec else None)
           for r in joins.latest_record_as_of(fac, rec, "k", "at", "at", ["seq"]).collect()}
    want = {}
    for k, at, fid in facts:
        before = sorted((r[1], r[3], r[2]) for r in records if r[0] == k and r[1] <= at)
        want[fid] = before[-1][2] if before else None
    assert got == want


def test_join_small_broadcasts_only_below_the_bound(spark):
    facts = spark.createDataFrame([(i % 5, i) for i in range(50)], "k int, v int")
    table = spark.createDataFrame([(i, f"t{i}") for i in range(5)], "k int, name string")
    small = joins.join_small(facts, table, "k", max_rows=10)
    large = joins.join_small(facts, table, "k", max_rows=2)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    assert small.count() == large.count() == 50


def test_pick_offer(spark):
    df = spark.createDataFrame([("gold",), ("basic",), (None,)], "tier string")
    got = [r.o for r in df.select(joins.pick_offer(F.col("tier"), {"gold": "g"}, "d").alias("o")).collect()]
    assert got == ["g", "d", "d"]
