"""Feedback text queries over the landed ``feedback_log`` table.

Copies of a record are identical, so every query first reduces each record to
small rows (its words, or its mention counts) and only then removes copies:
message texts, some thousands of words long, are never shuffled. Mention
counts come from per-record array sizes and aggregate map-side before their
single exchange on location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import feedback as ops
from shopstream.sources import read_landed, unique_records


def _feedback(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "feedback_log")


def good_words(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct good words of each message under the message key."""
    return unique_records(ops.good_words(_feedback(spark, folder)), "word")


def good_words_glued(spark: SparkSession, folder: str) -> DataFrame:
    """Good words under the glued tokenizer (one token per message)."""
    return unique_records(ops.good_words_literal(_feedback(spark, folder)), "word")


def good_words_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct good words of each message keyed by location."""
    return unique_records(ops.good_words(_feedback(spark, folder), key="location"), "word")


def split_words(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct words of each message keyed by location."""
    return unique_records(ops.split_words(_feedback(spark, folder)), "word")


def split_words_glued(spark: SparkSession, folder: str) -> DataFrame:
    """The single glued token of each message."""
    return unique_records(ops.split_words_literal(_feedback(spark, folder)), "word")


def sentiment_route(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lexicon words of each message with their sentiment."""
    return unique_records(ops.sentiment_words(_feedback(spark, folder)), "word")


def word_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Per word, how messages with it rate, against what is usual at their locations: words
    to add to the sentiment lists stand out by the difference."""
    columns = ["record_partition", "record_offset", "location", "rating", "feedback"]
    return ops.word_ratings(unique_records(_feedback(spark, folder).select(*columns)))


def _mentions(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """One small row per located record with the given columns of ``mention_rows``."""
    located = _feedback(spark, folder).filter(F.col("location").isNotNull())
    return unique_records(ops.mention_rows(located).select("record_partition", "record_offset", "location", *columns))


def good_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Good-word mentions per location."""
    return ops.count_mentions(_mentions(spark, folder, "good_mentions"), "good_mentions", "good_count")


def bad_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bad-word mentions per location."""
    return ops.count_mentions(_mentions(spark, folder, "bad_mentions"), "bad_mentions", "bad_count")


def bad_counts_as_wired(spark: SparkSession, folder: str) -> DataFrame:
    """The bad count in its compatibility form, which counts good-word mentions."""
    return ops.count_mentions(_mentions(spark, folder, "good_mentions"), "good_mentions", "bad_count")


def word_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per lexicon word, the number of messages containing it."""
    words = unique_records(ops.sentiment_words(_feedback(spark, folder)), "word")
    return ops.word_message_counts(words)


def good_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Running good-mention count per location, one row per mention."""
    mentions = unique_records(ops.good_mentions(_feedback(spark, folder)), "word")
    return ops.good_count_changelog(mentions)


def location_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, mean rating and mention counts per location."""
    return ops.summarize_locations(_mentions(spark, folder, "rating", "good_mentions", "bad_mentions"))


# --- the same results in SQL -------------------------------------------------

_UNIQUE_FEEDBACK = "(SELECT DISTINCT * FROM feedback_log)"
_TOKENS = (
    "list_distinct(list_filter(string_split_regex(lower(regexp_replace(feedback, "
    "'[^a-zA-Z \\t\\n\\x0B\\f\\r]', '', 'g')), '[ \\t\\n\\x0B\\f\\r]+'), lambda w: w <> ''))"
)
WORDS_RELATION = f"(SELECT record_partition, record_offset, record_key, record_ts, location, rating, unnest({_TOKENS}) AS word FROM {_UNIQUE_FEEDBACK})"
GOOD_SET = "('happy', 'good', 'helpful')"
BAD_SET = "('angry', 'sad', 'bad')"

GOOD_WORDS_SQL = f"SELECT record_partition, record_offset, record_key, word FROM {WORDS_RELATION} WHERE word IN {GOOD_SET}"

GOOD_WORDS_BY_LOCATION_SQL = (
    f"SELECT record_partition, record_offset, location, word FROM {WORDS_RELATION} WHERE word IN {GOOD_SET}"
)

SPLIT_WORDS_SQL = f"SELECT record_partition, record_offset, location, word FROM {WORDS_RELATION}"

_GLUED = "lower(regexp_replace(feedback, '[^a-zA-Z]', '', 'g'))"

SPLIT_WORDS_GLUED_SQL = f"""
SELECT record_partition, record_offset, location, {_GLUED} AS word
FROM {_UNIQUE_FEEDBACK} WHERE feedback IS NOT NULL
"""

GOOD_WORDS_GLUED_SQL = f"""
SELECT record_partition, record_offset, record_key, {_GLUED} AS word
FROM {_UNIQUE_FEEDBACK} WHERE {_GLUED} IN {GOOD_SET}
"""

SENTIMENT_ROUTE_SQL = f"""
SELECT record_partition, record_offset, location,
       CASE WHEN word IN {GOOD_SET} THEN 'good' ELSE 'bad' END AS sentiment, word
FROM {WORDS_RELATION} WHERE word IN {GOOD_SET} OR word IN {BAD_SET}
"""

GOOD_COUNTS_SQL = f"""
SELECT location, count(*) AS good_count FROM {WORDS_RELATION}
WHERE word IN {GOOD_SET} AND location IS NOT NULL GROUP BY location
"""

BAD_COUNTS_SQL = f"""
SELECT location, count(*) AS bad_count FROM {WORDS_RELATION}
WHERE word IN {BAD_SET} AND location IS NOT NULL GROUP BY location
"""

BAD_COUNTS_AS_WIRED_SQL = f"""
SELECT location, count(*) AS bad_count FROM {WORDS_RELATION}
WHERE word IN {GOOD_SET} AND location IS NOT NULL GROUP BY location
"""

WORD_MESSAGE_COUNTS_SQL = f"""
SELECT CASE WHEN word IN {GOOD_SET} THEN 'good' ELSE 'bad' END AS sentiment, word,
       count(*) AS message_count
FROM {WORDS_RELATION} WHERE word IN {GOOD_SET} OR word IN {BAD_SET} GROUP BY word
"""

GOOD_COUNT_CHANGELOG_SQL = f"""
SELECT record_partition, record_offset, location, word,
       count(*) OVER (PARTITION BY location ORDER BY record_ts, record_partition, record_offset, word
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS good_count
FROM {WORDS_RELATION} WHERE word IN {GOOD_SET} AND location IS NOT NULL
"""

LOCATION_SUMMARY_SQL = f"""
WITH per_record AS (
  SELECT location, rating,
         len(list_filter({_TOKENS}, lambda w: w IN {GOOD_SET})) AS g,
         len(list_filter({_TOKENS}, lambda w: w IN {BAD_SET})) AS b
  FROM {_UNIQUE_FEEDBACK} WHERE location IS NOT NULL
)
SELECT location, count(*) AS messages,
       floor(CAST(sum(rating) AS DOUBLE) / count(*) * 10 + 0.5) / 10 AS averageRating,
       CAST(coalesce(sum(g), 0) AS BIGINT) AS good_mentions,
       CAST(coalesce(sum(b), 0) AS BIGINT) AS bad_mentions
FROM per_record GROUP BY location
"""


WORD_RATINGS_SQL = f"""
WITH usual AS (SELECT location, avg(rating) AS usual FROM {_UNIQUE_FEEDBACK} GROUP BY location)
SELECT word, count(*) AS messages, avg(rating) AS mean_rating, avg(usual) AS expected_rating
FROM {WORDS_RELATION} w JOIN usual u ON w.location IS NOT DISTINCT FROM u.location
GROUP BY word
"""
