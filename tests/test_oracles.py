"""Each batch query against its SQL statement, on the sf0.01 tables and on
the small tables with nulls, copies and repeated keys."""

import pytest

from shopstream.plans import feedback, jobs, orders, ratings, votes
from tests.helpers import duckdb_rows, rows

CASES = [
    (orders.masked_orders, orders.MASKED_ORDERS_SQL),
    (orders.order_patterns, orders.ORDER_PATTERNS_SQL),
    (orders.order_patterns_wrapped, orders.ORDER_PATTERNS_WRAPPED_SQL),
    (orders.order_rewards, orders.ORDER_REWARDS_SQL),
    (orders.large_quantity_orders, orders.LARGE_QUANTITY_ORDERS_SQL),
    (orders.not_cheap_orders, orders.NOT_CHEAP_ORDERS_SQL),
    (orders.storage_keyed_orders, orders.STORAGE_KEYED_ORDERS_SQL),
    (orders.rewards_by_location, orders.REWARDS_BY_LOCATION_SQL),
    (orders.plastic_routes, orders.PLASTIC_ROUTES_SQL),
    (orders.suspected_fraud_orders, orders.SUSPECTED_FRAUD_ORDERS_SQL),
    (orders.fraud_alert_rows, orders.FRAUD_ALERT_ROWS_SQL),
    (orders.fraud_amounts, orders.FRAUD_AMOUNTS_SQL),
    (orders.fraud_amounts_wrapped, orders.FRAUD_AMOUNTS_WRAPPED_SQL),
    (feedback.good_words, feedback.GOOD_WORDS_SQL),
    (feedback.good_words_glued, feedback.GOOD_WORDS_GLUED_SQL),
    (feedback.good_words_by_location, feedback.GOOD_WORDS_BY_LOCATION_SQL),
    (feedback.split_words, feedback.SPLIT_WORDS_SQL),
    (feedback.split_words_glued, feedback.SPLIT_WORDS_GLUED_SQL),
    (feedback.sentiment_route, feedback.SENTIMENT_ROUTE_SQL),
    (feedback.good_counts, feedback.GOOD_COUNTS_SQL),
    (feedback.bad_counts, feedback.BAD_COUNTS_SQL),
    (feedback.bad_counts_as_wired, feedback.BAD_COUNTS_AS_WIRED_SQL),
    (feedback.word_message_counts, feedback.WORD_MESSAGE_COUNTS_SQL),
    (feedback.good_count_changelog, feedback.GOOD_COUNT_CHANGELOG_SQL),
    (feedback.word_ratings, feedback.WORD_RATINGS_SQL),
    (feedback.location_summary, feedback.LOCATION_SUMMARY_SQL),
    (ratings.rating_average, ratings.RATING_AVERAGE_SQL),
    (ratings.rating_histogram, ratings.RATING_HISTOGRAM_SQL),
    (ratings.rating_histogram_as_written, ratings.RATING_HISTOGRAM_AS_WRITTEN_SQL),
    (ratings.running_rating_average, ratings.RUNNING_RATING_AVERAGE_SQL),
    (ratings.running_rating_histogram, ratings.RUNNING_RATING_HISTOGRAM_SQL),
    (ratings.running_rating_histogram_as_written, ratings.RUNNING_RATING_HISTOGRAM_AS_WRITTEN_SQL),
    (orders.fraud_amount_messages, orders.FRAUD_AMOUNT_MESSAGES_SQL),
    (votes.votes_by_customer, votes.VOTES_BY_CUSTOMER_SQL),
    (votes.non_null_votes, votes.NON_NULL_VOTES_SQL),
    (votes.sale_hour_votes, votes.SALE_HOUR_VOTES_SQL),
    (votes.latest_vote_snapshot, votes.LATEST_VOTE_SNAPSHOT_SQL),
    (votes.vote_tally, votes.VOTE_TALLY_SQL),
    (votes.gated_vote_tally, votes.GATED_VOTE_TALLY_SQL),
    (votes.vote_retractions, votes.VOTE_RETRACTIONS_SQL),
    (votes.vote_tally_changelog, votes.VOTE_TALLY_CHANGELOG_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_query_matches_sql(spark, request, tables, query, sql):
    folder = request.getfixturevalue(tables)
    got = query(spark, folder)
    columns, want = duckdb_rows(folder, sql)
    assert got.columns == columns
    assert rows(got.collect()) == want


@pytest.mark.parametrize("shape", ["one", "location_reward", "fraud_amounts"])
def test_order_job_matches_sql(spark, odd, shape):
    run = {"one": jobs.order_one_job, "location_reward": jobs.order_location_reward_job,
           "fraud_amounts": jobs.order_fraud_amounts_job}[shape]
    sql = {"one": jobs.ORDER_ONE_JOB_SQL, "location_reward": jobs.ORDER_LOCATION_REWARD_JOB_SQL,
           "fraud_amounts": jobs.ORDER_FRAUD_AMOUNTS_JOB_SQL}[shape]
    got = run(spark, odd)
    columns, want = duckdb_rows(odd, sql)
    assert got.columns == columns
    assert rows(got.collect()) == want
