"""Order fulfilment and member histories, replayed in plain Python."""

import datetime as dt
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shopstream.operators import fulfilment
from shopstream.plans import jobs, stock
from shopstream.schemas import MEMBER_LOG
from shopstream.streaming import member_history
from shopstream.streaming.runner import run_to_end
from tests.helpers import rows

T0 = dt.datetime(2026, 3, 10, 9, 0, tzinfo=dt.timezone.utc)


def unique(folder, table):
    found = pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()
    return list({(r["record_partition"], r["record_offset"]): r for r in found}.values())


def arrival(record):
    return record["record_ts"], record["record_partition"], record["record_offset"]


def first_time(moments, since, wanted):
    """First time from ``since`` on at which the amounts (time, amount) so far reach ``wanted``."""
    moments = sorted(moments)
    for time in sorted({since, *(t for t, _ in moments if t > since)}):
        if sum(amount for t, amount in moments if t <= time) >= wanted:
            return time
    return None


def replayed_fulfilment(orders, payments, deliveries):
    """orders: number -> (item, quantity, time, owed); the others: key -> [(time, amount)]."""
    paid = {n: first_time(payments.get(n, []), time, owed) for n, (_, _, time, owed) in orders.items()}
    ships, places = {}, Counter()
    for number in sorted((n for n in orders if paid[n]), key=lambda n: (paid[n], n.encode())):
        item, quantity = orders[number][:2]
        places[item] += quantity
        ships[number] = first_time(deliveries.get(item, []), paid[number], places[item])
    return [(n, item, quantity, paid[n], ships.get(n)) for n, (item, quantity, _, _) in orders.items()]


def grouped(records, key, amount):
    found = {}
    for record in records:
        found.setdefault(record[key], []).append((record["record_ts"], record[amount]))
    return found


def test_fulfilment_of_landed_tables(spark, odd):
    last = {}
    for record in sorted(unique(odd, "order_log"), key=arrival):
        last[record["orderNumber"]] = record
    orders = {
        n: (r["itemName"], r["quantity"], r["record_ts"], r["price"] * r["quantity"])
        for n, r in last.items() if n is not None and r["itemName"] is not None and r["quantity"] >= 1
    }
    want = replayed_fulfilment(orders, grouped(unique(odd, "payment_log"), "orderNumber", "amount"),
                               grouped(unique(odd, "inventory_log"), "itemName", "quantity"))
    found = stock.order_fulfilment(spark, odd)
    assert found.columns == ["orderNumber", "itemName", "quantity", "paid_at", "ships_at"]
    assert rows(found.collect()) == rows(want)


@pytest.mark.parametrize("units", [3, 1_000_000])
def test_fulfilment_of_busy_items(spark, monkeypatch, units):
    """Made-up orders, refunds and stock that is taken back, with many equal times."""
    monkeypatch.setattr(fulfilment, "_UNITS", units)
    draw = random.Random(7)
    time = lambda: T0 + dt.timedelta(minutes=draw.randrange(90))
    orders = {f"n{k}": (draw.choice("ab"), draw.randrange(1, 5), time(), draw.randrange(-1, 9)) for k in range(80)}
    payments = [(f"n{draw.randrange(90)}", time(), draw.randrange(-3, 9)) for _ in range(150)]
    deliveries = [(draw.choice("abc"), time(), draw.randrange(-6, 12)) for _ in range(60)]
    group = lambda found: {key: [(t, a) for k, t, a in found if k == key] for key, _, _ in found}
    order_rows = spark.createDataFrame([(n, *o) for n, o in orders.items()], "orderNumber string, itemName string, quantity int, ordered_at timestamp, owed long")
    paid = fulfilment.paid_times(order_rows, spark.createDataFrame(payments, "orderNumber string, record_ts timestamp, amount long"))
    stocked = spark.createDataFrame(deliveries, "itemName string, record_ts timestamp, quantity int")
    shipped = fulfilment.shipping_times(paid.where("paid_at is not null"), stocked)
    found = paid.join(shipped, "orderNumber", "left").select("orderNumber", "itemName", "quantity", "paid_at", "ships_at")
    want = replayed_fulfilment(orders, group(payments), group(deliveries))
    assert rows(found.collect()) == rows(want)
    assert sum(row[4] is not None for row in want) > 10


def test_payments_move_once_also_for_an_order_paid_in_very_many_parts(spark):
    orders = [("often", T0, 500), ("once", T0, 5), ("free", T0, 0), ("never", T0, 9)]
    payments = [("often", T0 + dt.timedelta(minutes=k), 1) for k in range(600)]
    payments += [("once", T0 - dt.timedelta(days=1), 5), ("free", T0 + dt.timedelta(days=1), 5)]
    order_rows = spark.createDataFrame(orders, "orderNumber string, ordered_at timestamp, owed long")
    payment_rows = spark.createDataFrame(payments, "orderNumber string, record_ts timestamp, amount long")
    want = {"often": T0 + dt.timedelta(minutes=499), "once": T0, "free": T0, "never": None}
    for most_rows in (50, 1000):
        found = fulfilment.paid_times(order_rows, payment_rows, most_rows)
        assert rows(found.select("orderNumber", "paid_at").collect()) == rows(want.items())
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(") <= 2


def replayed_periods(records):
    given = {}
    for r in sorted(records, key=arrival):
        if r["program"] is not None and r["username"] is not None:
            given.setdefault((r["program"], r["username"]), {})[r["record_ts"]] = r["level"]
    found = []
    for member, levels in given.items():
        starts = []
        for time, level in sorted(levels.items()):
            if not starts or starts[-1][1] != level:
                starts.append((time, level))
        ends = [time for time, _ in starts[1:]] + [None]
        found += [(*member, level, time, end) for (time, level), end in zip(starts, ends) if level is not None]
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_member_history_of_landed_table(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = jobs.member_history_job(spark, path)
    assert found.columns == ["program", "username", "level", "valid_from", "valid_to"]
    assert rows(found.collect()) == rows(replayed_periods(unique(path, "member_log")))


def test_late_member_records_correct_earlier_periods(spark, scratch):
    """Made-up records that arrive in random order over three runs."""
    draw = random.Random(5)
    records = [
        (None, T0 + dt.timedelta(hours=draw.randrange(40)), draw.randrange(2), k, "club", draw.choice("xy"), draw.choice(["gold", "silver", None]))
        for k in range(60)
    ]
    source, run = os.path.join(scratch, "members"), os.path.join(scratch, "run")
    os.mkdir(source)
    for part in range(3):
        pq.write_table(spark.createDataFrame(records[part * 20 :][:25], MEMBER_LOG).toArrow(), os.path.join(source, f"{part}.parquet"))
        for query in member_history.start_member_history(spark, source, run):
            run_to_end(query)
    levels = member_history.level_table(run).current(spark).select(*member_history.MEMBER, "record_ts", "given.level")
    want = replayed_periods([dict(zip(MEMBER_LOG.names, record)) for record in records])
    assert rows(member_history.periods(levels).collect()) == rows(want)
