"""Feedback text operators: tokens, sentiment words and mention counts.

Tokens come from ``functions.word_tokens`` (distinct lower-case ASCII words);
the ``literal`` variants use ``functions.glued_token``, a compatibility
tokenizer that turns a whole message into one token. Counts are taken per
record from array sizes, so no explode is needed for them, and every step up
to the per-record rows is row-wise: message texts never need to be shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions import BAD_WORDS, GOOD_WORDS, glued_token, sentiment_of, word_tokens
from shopstream.operators.running import running_totals, sized_buckets

RECORD_COLS = ["record_partition", "record_offset"]

LEXICONS = {"good": GOOD_WORDS, "bad": BAD_WORDS}


def _in(words: Column, lexicon: tuple[str, ...]) -> Column:
    return F.filter(words, lambda w: w.isin(*lexicon))


def split_words(df: DataFrame) -> DataFrame:
    """One row per record and distinct word, with the location as stored."""
    return df.select(*RECORD_COLS, "location", F.explode(word_tokens(F.col("feedback"))).alias("word"))


def split_words_literal(df: DataFrame) -> DataFrame:
    """One row per non-null message holding its single glued token."""
    return df.filter(F.col("feedback").isNotNull()).select(
        *RECORD_COLS, "location", glued_token(F.col("feedback")).alias("word")
    )


def good_words(df: DataFrame, key: str = "record_key") -> DataFrame:
    """One row per record and distinct good word, under column ``key``."""
    words = _in(word_tokens(F.col("feedback")), GOOD_WORDS)
    return df.select(*RECORD_COLS, key, F.explode(words).alias("word"))


def good_words_literal(df: DataFrame, key: str = "record_key") -> DataFrame:
    """Records whose single glued token is a good word."""
    token = glued_token(F.col("feedback"))
    return df.filter(token.isin(*GOOD_WORDS)).select(*RECORD_COLS, key, token.alias("word"))


def sentiment_words(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per record and distinct lexicon word, with its sentiment;
    other words are dropped."""
    lexicon = GOOD_WORDS + BAD_WORDS
    words = F.explode(_in(word_tokens(F.col("feedback")), lexicon)).alias("word")
    picked = df.select(*RECORD_COLS, *extra, "location", words)
    return picked.select(
        *RECORD_COLS, *extra, "location", sentiment_of(F.col("word")).alias("sentiment"), "word"
    )


def mentions(sentiment: str, literal_bad: bool = False) -> Column:
    """Per record: how many distinct words of the lexicon it mentions.

    ``literal_bad`` gives the compatibility form of the bad count, which reads
    the good branch.
    """
    lexicon = LEXICONS["good" if literal_bad else sentiment]
    return F.size(_in(F.coalesce(word_tokens(F.col("feedback")), F.array().cast("array<string>")), lexicon))


def mention_rows(df: DataFrame) -> DataFrame:
    """Per record: location, rating and how many distinct good and bad words
    it mentions. Small rows, so copies can be removed after this step."""
    return df.select(
        *RECORD_COLS,
        "location",
        "rating",
        mentions("good").cast("long").alias("good_mentions"),
        mentions("bad").cast("long").alias("bad_mentions"),
    )


def count_mentions(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Per non-null location, the sum of a mention column of ``mention_rows``
    as ``name``, kept when at least 1."""
    counted = (
        rows.filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.sum(column).cast("long").alias(name))
    )
    return counted.filter(F.col(name) >= 1)


def mention_counts(df: DataFrame, sentiment: str, name: str, literal_bad: bool = False) -> DataFrame:
    """Per non-null location: (record, distinct lexicon word) pairs, kept
    when at least 1. Works on streams too (update mode)."""
    column = "good_mentions" if sentiment == "good" or literal_bad else "bad_mentions"
    return count_mentions(mention_rows(df), column, name)


def word_message_counts(words: DataFrame) -> DataFrame:
    """Per lexicon word: how many records contain it, any location, from the
    rows of ``sentiment_words``."""
    return words.groupBy("sentiment", "word").agg(F.count(F.lit(1)).alias("message_count"))


def summarize_locations(rows: DataFrame) -> DataFrame:
    """Per non-null location: messages, mean rating, good and bad mentions,
    in one aggregation over ``mention_rows``."""
    from shopstream.functions import round_tenth

    agg = (
        rows.filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum(F.col("rating").cast("long")).alias("_rating_sum"),
            F.sum("good_mentions").cast("long").alias("good_mentions"),
            F.sum("bad_mentions").cast("long").alias("bad_mentions"),
        )
    )
    return agg.select(
        "location",
        "messages",
        round_tenth(F.col("_rating_sum") / F.col("messages")).alias("averageRating"),
        "good_mentions",
        "bad_mentions",
    )


def location_summary(df: DataFrame) -> DataFrame:
    """Per non-null location: messages, mean rating, good and bad mentions."""
    return summarize_locations(mention_rows(df))


def good_mentions(df: DataFrame) -> DataFrame:
    """One row per located record and distinct good word, with its time."""
    words = _in(word_tokens(F.col("feedback")), GOOD_WORDS)
    return df.filter(F.col("location").isNotNull()).select(
        "record_ts", *RECORD_COLS, "location", F.explode(words).alias("word")
    )


def good_count_changelog(mentions_df: DataFrame) -> DataFrame:
    """The running good-mention count per location, one row per mention of
    ``good_mentions``, in the order (record_ts, record_partition,
    record_offset, word)."""
    counted = running_totals(
        sized_buckets(mentions_df, ["location"]),
        keys=["location"],
        order=["record_ts", *RECORD_COLS, "word"],
        values={"good_count": F.lit(1)},
        bucket=F.col("_slot"),
        unique_by=[*RECORD_COLS, "word"],
    )
    return counted.select(*RECORD_COLS, "location", "word", "good_count")


def word_ratings(df: DataFrame) -> DataFrame:
    """Per word: the records whose message holds it, their mean rating, and the mean rating
    that is usual at their locations. Records without a location share one."""
    words = df.select("location", "rating", F.explode(word_tokens(F.col("feedback"))).alias("word"))
    counted = words.groupBy("word", "location").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    usual = df.groupBy(F.col("location").alias("_at")).agg(F.avg("rating").alias("usual"))
    placed = counted.join(usual, F.col("location").eqNullSafe(F.col("_at")))
    return placed.groupBy("word").agg(
        F.sum("n").alias("messages"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
        (F.sum(F.col("n") * F.col("usual")) / F.sum("n")).alias("expected_rating"),
    )
