"""Streaming jobs run to completion over a folder of landed tables.

Each function starts a job from ``shopstream.streaming.jobs`` on the table's
file, in a new run folder under the shared checkpoint root, waits until the
whole table is processed, and returns what the job published: stateless
outputs and running ratings in full, count outputs as their last value per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.orders import FANOUT_COLUMNS, FANOUT_TYPES, as_fanout_rows
from shopstream.schemas import ORDER_FIELDS, RECORD_ID
from shopstream.sources.landed import table_path
from shopstream.streaming import jobs, member_history, strict_promotions, topics, web_votes
from shopstream.streaming.runner import decode_count_updates, last_per_key, read_output, run_to_end
from shopstream.streaming.workspace import new_run_dir

FANOUT_OUTPUTS = {
    "one": ["pattern", "reward", "storage"],
    "branch": ["pattern_plastic", "pattern_not_plastic", "reward", "storage"],
    "default_route": ["pattern_plastic", "pattern_not_plastic", "reward", "storage"],
    "location_reward": ["pattern_plastic", "pattern_not_plastic", "reward", "storage"],
    "fraud_alerts": ["pattern_plastic", "pattern_not_plastic", "reward", "storage", "fraud_alert"],
    "fraud_amounts": ["pattern_plastic", "pattern_not_plastic", "reward", "storage", "fraud"],
}


def run_job(queries) -> None:
    for query in queries:
        run_to_end(query)


_ENVELOPE = "record_partition INT, record_offset BIGINT, record_key STRING"
_ORDER = (
    "creditCardNumber STRING, itemName STRING, orderDateTime TIMESTAMP_NTZ, orderLocation STRING, "
    "orderNumber STRING, price INT, quantity INT"
)
_COUNT_UPDATES = "key BINARY, value BINARY"

#: What each published output holds; used when a job published no batch.
OUTPUT_SCHEMAS = {
    "masked": f"{_ENVELOPE}, {_ORDER}",
    "orders": f"{_ENVELOPE}, record_ts TIMESTAMP, {_ORDER}",
    "promotion_text": f"{_ENVELOPE}, value STRING",
    "promotion_code": f"{_ENVELOPE}, promotionCode STRING",
    "good_words": "record_partition INT, record_offset BIGINT, {key} STRING, word STRING",
    "sentiment_words": "record_partition INT, record_offset BIGINT, location STRING, sentiment STRING, word STRING",
    "rating": f"{_ENVELOPE}, location STRING, averageRating DOUBLE",
    "histogram": f"{_ENVELOPE}, location STRING, averageRating DOUBLE, ratingMap MAP<INT,BIGINT>",
}


def published(spark: SparkSession, run_dir: str, name: str, schema: str | None = None) -> DataFrame | None:
    """Everything one output of a job published; an empty frame of
    ``schema`` (or None without one) when the job published no batch."""
    out = read_output(spark, jobs.sink_dir(run_dir), name)
    if out is None:
        return None if schema is None else spark.createDataFrame([], schema)
    return out.drop("batch_id")


def count_output(spark: SparkSession, run_dir: str, name: str) -> DataFrame:
    """Published count updates of one output, or none."""
    out = read_output(spark, jobs.sink_dir(run_dir), name)
    if out is None:
        return spark.createDataFrame([], f"{_COUNT_UPDATES}, batch_id BIGINT")
    return out


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def fanout_result(spark: SparkSession, run_dir: str, shape: str) -> DataFrame:
    """The union of a fan-out job's published outputs, with ``output``."""
    frames = []
    for name in FANOUT_OUTPUTS[shape]:
        out = published(spark, run_dir, name)
        if out is not None:
            frames.append(as_fanout_rows(name, out))
    if not frames:
        fields = ", ".join(f"{c} {FANOUT_TYPES[c]}" for c in FANOUT_COLUMNS)
        return spark.createDataFrame([], fields)
    return _union(frames)


def _order_fanout(shape: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        run_dir = new_run_dir(spark, f"order_{shape}")
        run_job(jobs.start_order_fanout(spark, table_path(folder, "order_log"), run_dir, shape))
        return fanout_result(spark, run_dir, shape)

    run.__name__ = f"order_{shape}_job"
    run.__doc__ = f"The order job of shape '{shape}' over the whole order table."
    return run


order_one_job = _order_fanout("one")
order_branch_job = _order_fanout("branch")
order_default_route_job = _order_fanout("default_route")
order_location_reward_job = _order_fanout("location_reward")
order_fraud_alerts_job = _order_fanout("fraud_alerts")
order_fraud_amounts_job = _order_fanout("fraud_amounts")


def order_mask_job(spark: SparkSession, folder: str) -> DataFrame:
    """Masked orders published by the masking job."""
    run_dir = new_run_dir(spark, "order_mask")
    run_job(jobs.start_order_mask(spark, table_path(folder, "order_log"), run_dir))
    return published(spark, run_dir, "masked", OUTPUT_SCHEMAS["masked"])


def _ingest(spark: SparkSession, folder: str, strict: bool) -> DataFrame:
    run_dir = new_run_dir(spark, "order_ingest")
    run_job(jobs.start_order_ingest(spark, table_path(folder, "order_wire"), run_dir, strict=strict))
    return published(spark, run_dir, "orders", OUTPUT_SCHEMAS["orders"])


def order_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders decoded leniently from raw order text."""
    return _ingest(spark, folder, strict=False)


def order_ingest_strict_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders decoded strictly from raw order text."""
    return _ingest(spark, folder, strict=True)


def order_wire_fanout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order text decoded, masked and fanned out end to end."""
    run_dir = new_run_dir(spark, "order_wire_fanout")
    run_job(jobs.start_order_ingest(spark, table_path(folder, "order_wire"), run_dir, fan_out=True))
    return fanout_result(spark, run_dir, "fraud_amounts")


def order_topic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every message that raw order text gives, as the bytes published to each order topic."""
    run_dir = new_run_dir(spark, "order_topics")
    folders = topics.TopicFolders(jobs.sink_dir(run_dir), (*topics.ORDER_TOPICS, topics.QUARANTINE))
    run_job(topics.start_order_topics(spark, table_path(folder, "order_wire"), folders, run_dir))
    sent = [folders.read(spark, topic).select(F.lit(topic).alias("output"), *RECORD_ID, "key", "value") for topic in topics.ORDER_TOPICS]
    return _union(sent)


def member_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which each program member held a level, as of all member records."""
    run_dir = new_run_dir(spark, "member_history")
    run_job(member_history.start_member_history(spark, table_path(folder, "member_log"), run_dir))
    levels = member_history.level_table(run_dir).current(spark)
    return member_history.periods(levels.select(*member_history.MEMBER, "record_ts", "given.level"))


def _promotion(mode: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        run_dir = new_run_dir(spark, f"promotion_{mode}")
        run_job(jobs.start_promotion(spark, table_path(folder, "promotion_wire"), run_dir, mode))
        kind = "promotion_text" if mode in ("raw", "json") else "promotion_code"
        return published(spark, run_dir, "promotion", OUTPUT_SCHEMAS[kind])

    run.__name__ = f"promotion_{mode}_job"
    run.__doc__ = f"Promotions published by the '{mode}' upper-casing job."
    return run


promotion_raw_job = _promotion("raw")
promotion_json_job = _promotion("json")
promotion_typed_job = _promotion("typed")
promotion_strict_job = _promotion("strict")


def feedback_good_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """Good words per message under the message key, as published."""
    run_dir = new_run_dir(spark, "feedback_good_words")
    run_job(jobs.start_feedback_words(spark, table_path(folder, "feedback_log"), run_dir))
    return published(spark, run_dir, "good_words", OUTPUT_SCHEMAS["good_words"].format(key="record_key"))


def feedback_good_words_by_location_job(spark: SparkSession, folder: str) -> DataFrame:
    """Good words per message keyed by location, as published."""
    run_dir = new_run_dir(spark, "feedback_good_words_by_location")
    run_job(jobs.start_feedback_words(spark, table_path(folder, "feedback_log"), run_dir, keyed_by="location"))
    return published(spark, run_dir, "good_words", OUTPUT_SCHEMAS["good_words"].format(key="location"))


def _words(spark: SparkSession, run_dir: str, names: dict[str, str]) -> list[DataFrame]:
    frames = []
    for output, name in names.items():
        out = published(spark, run_dir, name, OUTPUT_SCHEMAS["sentiment_words"])
        frames.append(out.select(F.lit(output).alias("output"), "record_partition", "record_offset",
                                 "location", "word"))
    return frames


def _counts(spark: SparkSession, run_dir: str, names: list[str], key: str) -> list[DataFrame]:
    frames = []
    for name in names:
        updates = count_output(spark, run_dir, name)
        last = last_per_key(decode_count_updates(updates, key, "count"), [key])
        frames.append(
            last.select(
                F.lit(name).alias("output"),
                F.lit(None).cast("int").alias("record_partition"),
                F.lit(None).cast("long").alias("record_offset"),
                (F.col(key) if key == "location" else F.lit(None).cast("string")).alias("location"),
                (F.col(key) if key == "word" else F.lit(None).cast("string")).alias("word"),
                "count",
            )
        )
    return frames


def feedback_sentiment_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """Good and bad words of each message, as published to two outputs."""
    run_dir = new_run_dir(spark, "feedback_sentiment_words")
    run_job(jobs.start_feedback_sentiment_words(spark, table_path(folder, "feedback_log"), run_dir))
    return _union(_words(spark, run_dir, {"good": "good", "bad": "bad"}))


def feedback_sentiment_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment words plus the last mention count per location."""
    run_dir = new_run_dir(spark, "feedback_sentiment_counts")
    run_job(jobs.start_feedback_sentiment_counts(spark, table_path(folder, "feedback_log"), run_dir))
    words = [w.withColumn("count", F.lit(None).cast("long"))
             for w in _words(spark, run_dir, {"good_words": "good_words", "bad_words": "bad_words"})]
    return _union(words + _counts(spark, run_dir, ["good_count", "bad_count"], "location"))


def feedback_staged_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mention counts per location, counted from the staged word copy."""
    run_dir = new_run_dir(spark, "feedback_staged_counts")
    run_job(jobs.start_feedback_staged_counts(spark, table_path(folder, "feedback_log"), run_dir))
    return _union(_counts(spark, run_dir, ["good_count", "bad_count"], "location"))


def feedback_sentiment_word_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged mention counts per location plus messages per word."""
    run_dir = new_run_dir(spark, "feedback_word_counts")
    run_job(jobs.start_feedback_staged_counts(spark, table_path(folder, "feedback_log"), run_dir,
                                              word_counts=True))
    return _union(
        _counts(spark, run_dir, ["good_count", "bad_count"], "location")
        + _counts(spark, run_dir, ["good_word", "bad_word"], "word")
    )


def record_results(spark: SparkSession, run_dir: str, name: str) -> DataFrame:
    """The last published result of each record of a running-rating job."""
    out = read_output(spark, jobs.sink_dir(run_dir), name)
    return spark.createDataFrame([], OUTPUT_SCHEMAS[name]) if out is None else last_per_key(out, ["record_partition", "record_offset"])


def rating_average_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per record, the running mean rating published by the rating job."""
    run_dir = new_run_dir(spark, "rating_average")
    run_job(jobs.start_rating_average(spark, table_path(folder, "feedback_log"), run_dir))
    return record_results(spark, run_dir, "rating")


def rating_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per record, the running histogram published by the histogram job."""
    run_dir = new_run_dir(spark, "rating_histogram")
    run_job(jobs.start_rating_histogram(spark, table_path(folder, "feedback_log"), run_dir))
    return record_results(spark, run_dir, "histogram")


def tally_result(spark: SparkSession, run_dir: str) -> DataFrame:
    """The last published count of each item."""
    updates = count_output(spark, run_dir, "tally")
    return last_per_key(decode_count_updates(updates, "itemName", "votes"), ["itemName"])


def vote_tally_job(spark: SparkSession, folder: str) -> DataFrame:
    """The last published vote count per item."""
    run_dir = new_run_dir(spark, "vote_tally")
    run_job(jobs.start_vote_tally(spark, table_path(folder, "vote_log"), run_dir))
    return tally_result(spark, run_dir)


def vote_tally_gated_job(spark: SparkSession, folder: str) -> DataFrame:
    """The last published sale-hour vote count per item."""
    run_dir = new_run_dir(spark, "vote_tally_gated")
    run_job(jobs.start_vote_tally(spark, table_path(folder, "vote_log"), run_dir, gated=True))
    return tally_result(spark, run_dir)


def snapshot_result(spark: SparkSession, run_dir: str) -> DataFrame:
    """Current votes in the merged customer -> item table."""
    return jobs.current_votes_table(jobs.stage_path(run_dir, "snapshot")).current(spark).filter(F.col("itemName").isNotNull())


def vote_snapshot_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """The durable customer -> item vote table after the whole stream."""
    run_dir = new_run_dir(spark, "vote_snapshot")
    run_job(jobs.start_vote_snapshot_merge(spark, table_path(folder, "vote_log"), run_dir))
    return snapshot_result(spark, run_dir)


def web_vote_tally_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many users currently favour each combination of web site color and layout."""
    run_dir = new_run_dir(spark, "web_votes")
    sources = {"color": table_path(folder, "color_vote_log"), "layout": table_path(folder, "layout_vote_log")}
    run_job(web_votes.start_web_vote_tally(spark, sources, run_dir))
    return web_vote_result(spark, run_dir)


def web_vote_result(spark: SparkSession, run_dir: str) -> DataFrame:
    """The last published count of each combination that any user still holds."""
    updates = read_output(spark, jobs.sink_dir(run_dir), "tally")
    if updates is None:
        return spark.createDataFrame([], "color STRING, layout STRING, votes BIGINT")
    return last_per_key(updates, ["color", "layout"]).filter("votes > 0")


def promotion_fail_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where the promotion job that stops at malformed input stopped in each partition."""
    run_dir = new_run_dir(spark, "promotion_fail")
    try:
        strict_promotions.run_strict_promotions(spark, table_path(folder, "promotion_wire"), run_dir)
    except strict_promotions.MalformedInput:
        pass  # the report names the bad records
    return strict_promotions.stop_report(spark, run_dir)


def ingest_result(spark: SparkSession, run_dir: str) -> DataFrame:
    """Both outputs of the ingest job: 'typed' orders, and messages in 'quarantine' as they came."""
    typed = published(spark, run_dir, "orders", OUTPUT_SCHEMAS["orders"]).withColumn("value", F.lit(None).cast("string"))
    quarantine = published(spark, run_dir, "quarantine", f"{_ENVELOPE}, record_ts TIMESTAMP, value STRING")
    both = typed.withColumn("output", F.lit("typed")).unionByName(quarantine.withColumn("output", F.lit("quarantine")), allowMissingColumns=True)
    return both.select("output", "record_partition", "record_offset", "record_key", "record_ts", *ORDER_FIELDS, "value")


# --- the published results in SQL, where they equal a batch query ------------

def _fanout_sql(parts: dict[str, str]) -> str:
    """Union of per-output SELECTs padded to the common fan-out columns."""
    from shopstream.operators.orders import FANOUT_COLUMNS, FANOUT_TYPES

    sql_types = {"string": "VARCHAR", "int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE",
                 "timestamp_ntz": "TIMESTAMP"}
    selects = []
    for output, (source, cols) in parts.items():
        exprs = []
        for c in FANOUT_COLUMNS:
            if c == "output":
                exprs.append(f"'{output}' AS output")
            elif c in cols:
                exprs.append(f"CAST({cols[c]} AS {sql_types[FANOUT_TYPES[c]]}) AS {c}")
            else:
                exprs.append(f"CAST(NULL AS {sql_types[FANOUT_TYPES[c]]}) AS {c}")
        selects.append(f"SELECT {', '.join(exprs)} FROM {source}")
    return "\nUNION ALL\n".join(selects)


_MASKED = (
    "(SELECT DISTINCT record_partition, record_offset, record_key, "
    "regexp_replace(creditCardNumber, '[0-9]{12}', '************') AS creditCardNumber, itemName, "
    "orderDateTime, orderLocation, orderNumber, price, quantity FROM order_log)"
)
_ID = {c: c for c in ["record_partition", "record_offset", "record_key"]}
_PATTERN = {**_ID, "itemName": "itemName", "orderDateTime": "orderDateTime", "orderLocation": "orderLocation",
            "orderNumber": "orderNumber", "totalItemAmount": "CAST(price AS BIGINT) * quantity"}
_REWARD = {**_ID, **{c: c for c in ["itemName", "orderDateTime", "orderLocation", "orderNumber", "price",
                                     "quantity"]}}
_ALL = {**_REWARD, "creditCardNumber": "creditCardNumber"}
_PLASTIC = "regexp_matches(itemName, '^[Pp][Ll][Aa][Ss][Tt][Ii][Cc]')"
_SUSPECT = "left(orderLocation, 1) IN ('C', 'c')"


def _shape_sql(shape: str) -> str:
    if shape == "one":
        return _fanout_sql({
            "pattern": (_MASKED, _PATTERN),
            "reward": (f"{_MASKED} WHERE quantity > 200", _REWARD),
            "storage": (_MASKED, _ALL),
        })
    reward_key = "orderLocation" if shape not in ("branch", "default_route") else "record_key"
    parts = {
        "pattern_plastic": (f"{_MASKED} WHERE coalesce({_PLASTIC}, false)", _PATTERN),
        "pattern_not_plastic": (f"{_MASKED} WHERE NOT coalesce({_PLASTIC}, false)", _PATTERN),
        "reward": (f"{_MASKED} WHERE quantity > 200 AND price >= 100", {**_REWARD, "record_key": reward_key}),
        "storage": (_MASKED, {**_ALL, "record_key": "base64(encode(orderNumber))"}),
    }
    if shape == "fraud_alerts":
        parts["fraud_alert"] = (f"{_MASKED} WHERE {_SUSPECT}", _ALL)
    if shape == "fraud_amounts":
        parts["fraud"] = (f"{_MASKED} WHERE {_SUSPECT}", {
            "record_partition": "record_partition", "record_offset": "record_offset",
            "record_key": "'C***'", "amount": "CAST(price AS BIGINT) * quantity"})
    return _fanout_sql(parts)


ORDER_ONE_JOB_SQL = _shape_sql("one")
ORDER_BRANCH_JOB_SQL = _shape_sql("branch")
ORDER_DEFAULT_ROUTE_JOB_SQL = _shape_sql("default_route")
ORDER_LOCATION_REWARD_JOB_SQL = _shape_sql("location_reward")
ORDER_FRAUD_ALERTS_JOB_SQL = _shape_sql("fraud_alerts")
ORDER_FRAUD_AMOUNTS_JOB_SQL = _shape_sql("fraud_amounts")


def _feedback_sql(words: dict[str, str], location_counts: dict[str, str], word_counts: dict[str, str]) -> str:
    """Union of published feedback outputs: word rows, counts per location and
    messages per word, in the common (output, record, location, word, count)
    layout."""
    from shopstream.plans.feedback import BAD_SET, GOOD_SET, WORDS_RELATION

    sets = {"good": GOOD_SET, "bad": BAD_SET}
    parts = []
    for output, sentiment in words.items():
        parts.append(f"SELECT '{output}' AS output, record_partition, record_offset, location, word, "
                     f"CAST(NULL AS BIGINT) AS count FROM {WORDS_RELATION} WHERE word IN {sets[sentiment]}")
    for output, sentiment in location_counts.items():
        parts.append(f"SELECT '{output}' AS output, CAST(NULL AS INTEGER) AS record_partition, "
                     f"CAST(NULL AS BIGINT) AS record_offset, location, CAST(NULL AS VARCHAR) AS word, "
                     f"count(*) AS count FROM {WORDS_RELATION} "
                     f"WHERE word IN {sets[sentiment]} AND location IS NOT NULL GROUP BY location")
    for output, sentiment in word_counts.items():
        parts.append(f"SELECT '{output}' AS output, CAST(NULL AS INTEGER) AS record_partition, "
                     f"CAST(NULL AS BIGINT) AS record_offset, CAST(NULL AS VARCHAR) AS location, word, "
                     f"count(*) AS count FROM {WORDS_RELATION} "
                     f"WHERE word IN {sets[sentiment]} GROUP BY word")
    return "\nUNION ALL\n".join(parts)


FEEDBACK_SENTIMENT_WORDS_JOB_SQL = _feedback_sql({"good": "good", "bad": "bad"}, {}, {}).replace(
    ", CAST(NULL AS BIGINT) AS count", ""
)
FEEDBACK_SENTIMENT_COUNTS_JOB_SQL = _feedback_sql(
    {"good_words": "good", "bad_words": "bad"}, {"good_count": "good", "bad_count": "bad"}, {}
)
FEEDBACK_STAGED_COUNTS_JOB_SQL = _feedback_sql({}, {"good_count": "good", "bad_count": "bad"}, {})
FEEDBACK_SENTIMENT_WORD_COUNTS_JOB_SQL = _feedback_sql(
    {}, {"good_count": "good", "bad_count": "bad"}, {"good_word": "good", "bad_word": "bad"}
)

WEB_VOTE_TALLY_JOB_SQL = """
WITH last_color AS (SELECT username, arg_max({'v': color}, record_offset).v AS color FROM color_vote_log
                    WHERE username IS NOT NULL GROUP BY username),
last_layout AS (SELECT username, arg_max({'v': layout}, record_offset).v AS layout FROM layout_vote_log
                WHERE username IS NOT NULL GROUP BY username)
SELECT color, layout, count(*) AS votes FROM last_color FULL JOIN last_layout USING (username)
WHERE color IS NOT NULL OR layout IS NOT NULL GROUP BY ALL"""
