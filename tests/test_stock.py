"""Stock levels and offer uptake, replayed record by record in plain Python."""

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest

from shopstream.operators.inventory import stock_depletion
from shopstream.operators.running import sized_buckets
from shopstream.plans import stock
from tests.helpers import duckdb_rows, rows

T0 = dt.datetime(2026, 3, 10, 9, 0, tzinfo=dt.timezone.utc)
ORDER = ["record_ts", "kind", "record_partition", "record_offset"]


def unique(folder, table):
    found = pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()
    return list({(r["record_partition"], r["record_offset"]): r for r in found}.values())


def replayed_stock(changes):
    """(item, change, time, kind, partition, offset) -> per item, last level, lowest level, first time below 0."""
    state = {}
    for item, change, time, *_ in sorted(changes, key=lambda c: c[2:]):
        level, lowest, since = state.get(item, (0, None, None))
        level += change
        lowest = level if lowest is None else min(lowest, level)
        state[item] = (level, lowest, time if since is None and level < 0 else since)
    return sorted((item, *values) for item, values in state.items())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stock_of_landed_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    last, changes = {}, []
    for r in unique(path, "order_log"):
        place = (r["record_ts"], r["record_partition"], r["record_offset"])
        number = r["orderNumber"] if r["orderNumber"] is not None else place
        if number not in last or last[number][0] < place:
            last[number] = (place, r)
    for kind, records, sign in ((0, unique(path, "inventory_log"), 1), (1, [r for _, r in last.values()], -1)):
        changes += [(r["itemName"], sign * r["quantity"], r["record_ts"], kind, r["record_partition"], r["record_offset"])
                    for r in records if r["itemName"] is not None]
    found = stock.stock_levels(spark, path)
    assert found.columns == ["itemName", "stock", "lowest_stock", "short_since"]
    assert rows(found.collect()) == rows(replayed_stock(changes))


@pytest.mark.parametrize("most_rows", [1, 7, 1000])
def test_stock_of_a_busy_item_in_small_buckets(spark, most_rows):
    draw = random.Random(2)
    changes = [("busy" if k % 5 else "calm", draw.randrange(-9, 9), T0 + dt.timedelta(seconds=draw.randrange(9000)), k % 2, 0, k) for k in range(600)]
    changes += [("even", 3, T0, 0, 0, 9000), ("even", -3, T0, 1, 0, 1), ("short", -1, T0, 1, 0, 2)]
    table = spark.createDataFrame(changes, "item string, change long, record_ts timestamp, kind int, record_partition int, record_offset long")
    assert rows(stock_depletion(table, "item", ORDER, most_rows).collect()) == rows(replayed_stock(changes))
    assert stock_depletion(table.limit(0), "item", ORDER).count() == 0


def test_full_hours_are_cut(spark):
    times = [("a", T0 + dt.timedelta(seconds=k)) for k in range(0, 3600, 2)] + [("b", T0)]
    cut = sized_buckets(spark.createDataFrame(times, "item string, record_ts timestamp"), ["item"], 100)
    sizes = {tuple(r["_slot"]) + (r["item"],): r["count"] for r in cut.groupBy("item", "_slot").count().collect()}
    assert sum(sizes.values()) == len(times) and max(sizes.values()) <= 130 and len(sizes) > 14


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_offer_uptake(spark, request, folder):
    path = request.getfixturevalue(folder)
    offers = {(r["program"], r["level"]): r["offer"] for r in pq.read_table(os.path.join(path, "offer_rule.parquet")).to_pylist()}
    history = {}
    for m in unique(path, "member_log"):
        history.setdefault((m["program"], m["username"]), []).append((m["record_ts"], m["record_partition"], m["record_offset"], m["level"]))
    days = {}
    for p in unique(path, "purchase_log"):
        if p["program"] is None or p["username"] is None:
            continue
        earlier = [m for m in history.get((p["program"], p["username"]), []) if m[0] <= p["record_ts"]]
        offer = offers.get((p["program"], max(earlier, key=lambda m: m[:3])[3])) if earlier else None
        if offer:
            entry = days.setdefault((p["record_ts"].date(), p["program"], offer), [0, set(), 0])
            entry[0] += 1
            entry[1].add(p["username"])
            entry[2] += p["amount"]
    want = [(*key, count, len(buyers), amount) for key, (count, buyers, amount) in days.items()]
    assert want and rows(stock.daily_offer_uptake(spark, path).collect()) == rows(want)


@pytest.mark.parametrize("query, sql", [(stock.stock_levels, stock.STOCK_LEVELS_SQL), (stock.daily_offer_uptake, stock.DAILY_OFFER_UPTAKE_SQL)])
def test_query_equals_its_sql(spark, odd, query, sql):
    columns, want = duckdb_rows(odd, sql)
    assert rows(query(spark, odd).select(*columns).collect()) == want
