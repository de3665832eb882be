"""Every query of the package by name, for the command line."""

from shopstream.plans import feedback, jobs, orders, promotions, ratings, sales, stock, votes

QUERIES = {
    # orders
    "masked_orders": orders.masked_orders,
    "order_patterns": orders.order_patterns,
    "order_patterns_wrapped": orders.order_patterns_wrapped,
    "order_rewards": orders.order_rewards,
    "large_quantity_orders": orders.large_quantity_orders,
    "not_cheap_orders": orders.not_cheap_orders,
    "storage_keyed_orders": orders.storage_keyed_orders,
    "rewards_by_location": orders.rewards_by_location,
    "plastic_routes": orders.plastic_routes,
    "suspected_fraud_orders": orders.suspected_fraud_orders,
    "fraud_alerts": orders.fraud_alerts,
    "fraud_amounts": orders.fraud_amounts,
    "fraud_amounts_wrapped": orders.fraud_amounts_wrapped,
    "fraud_amount_messages": orders.fraud_amount_messages,
    "published_orders": orders.published_orders,
    "decoded_orders": orders.decoded_orders,
    "strict_order_rejects": orders.strict_order_rejects,
    "separated_masked_orders": sales.separated_masked_orders,
    "daily_sales": sales.daily_sales,
    "payment_reconciliation": sales.payment_reconciliation,
    "stock_levels": stock.stock_levels,
    "daily_offer_uptake": stock.daily_offer_uptake,
    "order_fulfilment": stock.order_fulfilment,
    # promotions
    "upper_raw_promotions": promotions.upper_raw_promotions,
    "upper_json_promotions": promotions.upper_json_promotions,
    "typed_promotions": promotions.typed_promotions,
    "strict_promotions": promotions.strict_promotions,
    "strict_promotion_rejects": promotions.strict_promotion_rejects,
    "promotion_audit": promotions.promotion_audit,
    # feedback
    "good_words": feedback.good_words,
    "good_words_glued": feedback.good_words_glued,
    "good_words_by_location": feedback.good_words_by_location,
    "split_words": feedback.split_words,
    "split_words_glued": feedback.split_words_glued,
    "sentiment_route": feedback.sentiment_route,
    "good_counts": feedback.good_counts,
    "bad_counts": feedback.bad_counts,
    "bad_counts_as_wired": feedback.bad_counts_as_wired,
    "word_message_counts": feedback.word_message_counts,
    "good_count_changelog": feedback.good_count_changelog,
    "word_ratings": feedback.word_ratings,
    "location_summary": feedback.location_summary,
    # ratings
    "rating_average": ratings.rating_average,
    "rating_histogram": ratings.rating_histogram,
    "rating_histogram_as_written": ratings.rating_histogram_as_written,
    "running_rating_average": ratings.running_rating_average,
    "running_rating_histogram": ratings.running_rating_histogram,
    "running_rating_histogram_as_written": ratings.running_rating_histogram_as_written,
    # votes
    "votes_by_customer": votes.votes_by_customer,
    "non_null_votes": votes.non_null_votes,
    "sale_hour_votes": votes.sale_hour_votes,
    "latest_vote_snapshot": votes.latest_vote_snapshot,
    "vote_tally": votes.vote_tally,
    "gated_vote_tally": votes.gated_vote_tally,
    "vote_retractions": votes.vote_retractions,
    "vote_tally_changelog": votes.vote_tally_changelog,
    # streaming jobs, run until the tables are consumed
    "order_mask_job": jobs.order_mask_job,
    "order_one_job": jobs.order_one_job,
    "order_branch_job": jobs.order_branch_job,
    "order_default_route_job": jobs.order_default_route_job,
    "order_location_reward_job": jobs.order_location_reward_job,
    "order_fraud_alerts_job": jobs.order_fraud_alerts_job,
    "order_fraud_amounts_job": jobs.order_fraud_amounts_job,
    "order_ingest_job": jobs.order_ingest_job,
    "order_ingest_strict_job": jobs.order_ingest_strict_job,
    "order_wire_fanout_job": jobs.order_wire_fanout_job,
    "order_topic_job": jobs.order_topic_job,
    "member_history_job": jobs.member_history_job,
    "promotion_raw_job": jobs.promotion_raw_job,
    "promotion_json_job": jobs.promotion_json_job,
    "promotion_typed_job": jobs.promotion_typed_job,
    "promotion_strict_job": jobs.promotion_strict_job,
    "promotion_fail_job": jobs.promotion_fail_job,
    "web_vote_tally_job": jobs.web_vote_tally_job,
    "feedback_good_words_job": jobs.feedback_good_words_job,
    "feedback_good_words_by_location_job": jobs.feedback_good_words_by_location_job,
    "feedback_sentiment_words_job": jobs.feedback_sentiment_words_job,
    "feedback_sentiment_counts_job": jobs.feedback_sentiment_counts_job,
    "feedback_staged_counts_job": jobs.feedback_staged_counts_job,
    "feedback_sentiment_word_counts_job": jobs.feedback_sentiment_word_counts_job,
    "rating_average_job": jobs.rating_average_job,
    "rating_histogram_job": jobs.rating_histogram_job,
    "vote_tally_job": jobs.vote_tally_job,
    "vote_tally_gated_job": jobs.vote_tally_gated_job,
    "vote_snapshot_merge_job": jobs.vote_snapshot_merge_job,
}
