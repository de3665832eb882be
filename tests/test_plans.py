"""Shapes of the physical plans: built-in expressions only, one exchange for
row-wise queries, filters and column pruning at the Parquet scan."""

import pytest

from shopstream.plans import catalog, feedback, orders, ratings, votes

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
BATCH_QUERIES = {n: f for n, f in catalog.QUERIES.items() if not n.endswith("_job") and n != "fraud_alerts"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
def test_no_python_in_batch_plans(spark, sf001, name):
    text = plan_text(BATCH_QUERIES[name](spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), name


@pytest.mark.parametrize(
    "query",
    [orders.masked_orders, orders.order_patterns, orders.large_quantity_orders, orders.fraud_amounts,
     orders.plastic_routes, orders.storage_keyed_orders],
)
def test_row_wise_queries_shuffle_once(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert text.count("Exchange hashpartitioning(") == 1
    assert "SortAggregate" not in text
    assert text.count("Exchange") == 1


def test_filters_reach_the_scan(spark, sf001):
    text = plan_text(orders.large_quantity_orders(spark, sf001))
    assert "PushedFilters: [IsNotNull(quantity), GreaterThan(quantity,200)]" in text
    gated = plan_text(votes.gated_vote_tally(spark, sf001))
    assert "GreaterThanOrEqual(record_ts,2026-03-10 09:00:00.0)" in gated
    located = plan_text(ratings.running_rating_average(spark, sf001))
    assert "PushedFilters: [IsNotNull(location)]" in located


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(orders.fraud_amounts(spark, sf001))
    assert "creditCardNumber" not in text.split("ReadSchema:")[1].split("\n")[0]
    counts = plan_text(feedback.good_counts(spark, sf001))
    assert "rating" not in counts.split("ReadSchema:")[1].split("\n")[0]


def test_tally_needs_no_copy_removal(spark, sf001):
    text = plan_text(votes.vote_tally(spark, sf001))
    assert "hashpartitioning(record_partition" not in text
    assert "partial_max_by" in text
