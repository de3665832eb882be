"""The shop's streaming jobs.

Each ``start_*`` function starts the queries of one job over a landed topic
(a Parquet file, a folder receiving files, or any stream in the
table's columns) and returns them; every job
writes under its own ``run_dir``:

* ``<run_dir>/out/output=<name>/batch_id=N``  published outputs
* ``<run_dir>/stage/<name>``             durable staging tables
* ``<run_dir>/checkpoints/<query>``      offsets, commits and state

Starting a job again with the same ``run_dir`` resumes from its checkpoints.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions import long_bytes_be, round_tenth
from shopstream.operators import feedback as fb
from shopstream.operators import orders as ord_ops
from shopstream.operators import promotions as promo
from shopstream.operators import ratings
from shopstream.operators import votes as vote_ops
from shopstream.operators.joins import join_small
from shopstream.operators.running import running_totals, sized_buckets
from shopstream.schemas import ORDER_FIELDS
from shopstream.sources import decode_orders, stream_landed, unique_records
from shopstream.streaming.keyed_table import KeyedTable
from shopstream.streaming.rating_history import RECORD, RatingHistory, first_changes
from shopstream.streaming.runner import adaptive_plans, batch_path, commit_batch, kept_frames, publish_batches, refuse_same_path, stage_files
from shopstream.streaming.seen_records import seen_ranges


def sink_dir(run_dir: str) -> str:
    return os.path.join(run_dir, "out")


def checkpoint_path(run_dir: str, query: str) -> str:
    return os.path.join(run_dir, "checkpoints", query)


def stage_path(run_dir: str, name: str) -> str:
    return os.path.join(run_dir, "stage", name)


def landed_stream(spark: SparkSession, source: str | DataFrame, table: str, max_files: int | None) -> DataFrame:
    """The topic as a stream: landed files at a path, or a stream already in the table's
    columns, such as one from ``sources.kafka``."""
    return source if isinstance(source, DataFrame) else stream_landed(spark, source, table, max_files)


def _publish(stream: DataFrame, outputs, run_dir: str, query: str, available_now: bool,
             output_mode: str = "append", combine=None, once: bool = False) -> StreamingQuery:
    """See ``publish_batches``; ``once`` drops copies of records that the stream still holds."""
    seen = seen_ranges(stage_path(run_dir, f"{query}_seen")) if once else None
    return publish_batches(
        stream, outputs, sink_dir(run_dir), checkpoint_path(run_dir, query), query,
        output_mode=output_mode, available_now=available_now, combine=combine, seen=seen,
    )


def count_updates(frame: DataFrame, key: str, count: str) -> DataFrame:
    """Count updates as topic records: UTF-8 key and 8-byte big-endian value."""
    return frame.select(
        F.encode(F.col(key), "UTF-8").alias("key"), long_bytes_be(F.col(count)).alias("value")
    )


# --- orders ------------------------------------------------------------------

def start_order_mask(spark, source, run_dir, max_files=None, available_now=True) -> list[StreamingQuery]:
    """Masked orders to 'masked', with a labelled audit copy of each."""
    masked = ord_ops.mask_orders(landed_stream(spark, source, "order_log", max_files))

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        rows = batch.select(*ord_ops.ENVELOPE_COLS, *ORDER_FIELDS)
        audit = ord_ops.order_json(batch).select(F.lit("masked").alias("label"), "*")
        return {"masked": rows, "audit": audit}

    return [_publish(masked, outputs, run_dir, "order_mask", available_now, once=True)]


def start_order_fanout(spark, source, run_dir, shape, max_files=None, available_now=True) -> list[StreamingQuery]:
    """One order job (see ``operators.orders.order_fanout`` for the shapes):
    cards are masked before any output, and each output gets its own folder."""
    masked = ord_ops.mask_orders(landed_stream(spark, source, "order_log", max_files))

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        outs = ord_ops.order_fanout(batch, shape)
        if shape == "fraud_amounts":
            # The passing report of suspicious orders, masked; the flow is unchanged.
            outs["fraud_report"] = ord_ops.fraud_filter(batch).select(*ord_ops.ENVELOPE_COLS, *ORDER_FIELDS)
        return outs

    return [_publish(masked, outputs, run_dir, f"order_{shape}", available_now, combine=ord_ops.as_fanout_rows, once=True)]


def start_order_ingest(spark, source, run_dir, strict=False, fan_out=False, max_files=None,
                       available_now=True) -> list[StreamingQuery]:
    """Decode raw order text into typed orders ('orders') and quarantine what
    fails ('quarantine'); ``fan_out`` also runs the full order job (shape
    ``fraud_amounts``) on the decoded, masked orders."""
    decoded = decode_orders(landed_stream(spark, source, "order_wire", max_files), strict=strict)

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        good = batch.filter(F.col("decoded")).select(
            "record_partition", "record_offset", "record_key", "record_ts", *ORDER_FIELDS
        )
        outs = {
            "quarantine": batch.filter(~F.col("decoded")).select(
                "record_partition", "record_offset", "record_key", "record_ts", "value"
            )
        }
        if fan_out:
            outs.update(ord_ops.order_fanout(ord_ops.mask_orders(good), "fraud_amounts"))
        else:
            outs["orders"] = good
        return outs

    return [_publish(decoded, outputs, run_dir, "order_ingest", available_now, once=True)]


# --- promotions --------------------------------------------------------------

def _promotion_text(frame: DataFrame) -> DataFrame:
    if "value" in frame.columns:
        return frame.select(*promo.ENVELOPE_COLS, "value")
    return frame.select(*promo.ENVELOPE_COLS, F.to_json(F.struct("promotionCode")).alias("value"))


def start_promotion(spark, source, run_dir, mode, max_files=None, available_now=True) -> list[StreamingQuery]:
    """Upper-case promotion codes: ``mode`` is 'raw', 'json', 'typed' or
    'strict'. Publishes 'promotion', 'audit' (before and after) and, for the
    decoding modes, 'quarantine'. The output may never be the input."""
    if not isinstance(source, DataFrame):
        refuse_same_path(source, sink_dir(run_dir))
    records = landed_stream(spark, source, "promotion_wire", max_files)
    change = {
        "raw": promo.upper_raw,
        "json": promo.upper_json,
        "typed": lambda df: promo.upper_typed(df, strict=False),
        "strict": lambda df: promo.upper_typed(df, strict=True),
    }[mode]

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        changed = change(batch)
        before = batch.select(F.lit("before").alias("stage"), *promo.ENVELOPE_COLS, "value")
        after = _promotion_text(changed).select(F.lit("after").alias("stage"), "*")
        outs = {"promotion": changed, "audit": before.unionByName(after)}
        if mode in ("typed", "strict"):
            outs["quarantine"] = promo.rejects(batch, strict=(mode == "strict"))
        return outs

    return [_publish(records, outputs, run_dir, f"promotion_{mode}", available_now, once=True)]


# --- feedback ----------------------------------------------------------------
#
# Copies of a record are identical, so the feedback jobs reduce each record to
# its lexicon-word rows or its mention counts first and de-duplicate those:
# message texts are never shuffled, and the de-duplication state holds only
# the ids of records (or record words) that matter.

def _feedback(spark, source, max_files) -> DataFrame:
    return landed_stream(spark, source, "feedback_log", max_files)


def _sentiment_word_rows(spark, source, max_files) -> DataFrame:
    return unique_records(fb.sentiment_words(_feedback(spark, source, max_files)), "word")


def start_feedback_words(spark, source, run_dir, keyed_by="record_key", max_files=None,
                         available_now=True) -> list[StreamingQuery]:
    """Each message's distinct good words under ``keyed_by`` ('record_key' or
    'location') to output 'good_words'."""
    words = unique_records(fb.good_words(_feedback(spark, source, max_files), key=keyed_by), "word")
    return [_publish(words, lambda b: {"good_words": b}, run_dir, "feedback_words", available_now)]


def _routed_outputs(words: DataFrame, suffix: str = "") -> dict[str, DataFrame]:
    return {
        f"good{suffix}": words.filter(F.col("sentiment") == "good"),
        f"bad{suffix}": words.filter(F.col("sentiment") == "bad"),
    }


def start_feedback_sentiment_words(spark, source, run_dir, max_files=None, available_now=True):
    """Good and bad words of each message to outputs 'good' and 'bad'."""
    words = _sentiment_word_rows(spark, source, max_files)
    return [_publish(words, _routed_outputs, run_dir, "feedback_sentiment_words", available_now)]


def start_feedback_sentiment_counts(spark, source, run_dir, max_files=None, available_now=True):
    """Words to 'good_words' / 'bad_words', and running mention counts per
    location to 'good_count' / 'bad_count' (one stateful aggregation)."""
    words = _publish(
        _sentiment_word_rows(spark, source, max_files),
        lambda b: _routed_outputs(b, "_words"), run_dir, "feedback_words", available_now,
    )
    located = _feedback(spark, source, max_files).filter(F.col("location").isNotNull())
    counts = (
        unique_records(fb.mention_rows(located))
        .groupBy("location")
        .agg(F.sum("good_mentions").alias("good"), F.sum("bad_mentions").alias("bad"))
    )

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        return {
            "good_count": count_updates(batch.filter(F.col("good") >= 1), "location", "good"),
            "bad_count": count_updates(batch.filter(F.col("bad") >= 1), "location", "bad"),
        }

    counter = _publish(counts, outputs, run_dir, "feedback_counts", available_now, output_mode="update")
    return [words, counter]


def start_feedback_staged_counts(spark, source, run_dir, word_counts=False, max_files=None,
                                 available_now=True) -> list[StreamingQuery]:
    """Routed words go to a durable staging table; mention counts per
    location ('good_count', 'bad_count') and, with ``word_counts``, messages
    per word ('good_word', 'bad_word') are counted from that copy only.

    The queries run one after the other when ``available_now``.
    """
    staging = stage_path(run_dir, "feedback_words")
    stager = stage_files(_sentiment_word_rows(spark, source, max_files), staging,
                         checkpoint_path(run_dir, "stage_words"), "stage_words", available_now)
    if available_now:
        stager.awaitTermination()
    staged = spark.readStream.schema(
        "record_partition INT, record_offset BIGINT, location STRING, sentiment STRING, word STRING"
    ).parquet(staging)
    per_location = (
        staged.filter(F.col("location").isNotNull())
        .groupBy("sentiment", "location")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def location_outputs(batch: DataFrame) -> dict[str, DataFrame]:
        return {
            f"{s}_count": count_updates(batch.filter(F.col("sentiment") == s), "location", "n")
            for s in ("good", "bad")
        }

    queries = [stager, _publish(per_location, location_outputs, run_dir, "location_counts",
                                available_now, output_mode="update")]
    if word_counts:
        per_word = staged.groupBy("sentiment", "word").agg(F.count(F.lit(1)).alias("n"))

        def word_outputs(batch: DataFrame) -> dict[str, DataFrame]:
            return {
                f"{s}_word": count_updates(batch.filter(F.col("sentiment") == s), "word", "n")
                for s in ("good", "bad")
            }

        queries.append(_publish(per_word, word_outputs, run_dir, "word_counts", available_now,
                                output_mode="update"))
    return queries


# --- ratings -----------------------------------------------------------------
#
# A late record changes the running ratings of all later records at its location. Each
# micro-batch publishes the results that it changes (see ``rating_history``): for records
# that arrive in order these are just its own. A record's last published result counts.


#: Locations whose earlier ratings are sent to all tasks, at most. So the records of a busy
#: location stay spread when they are joined with them.
_MOST_LOCATIONS = 100_000


def _rating_records(spark, source, max_files) -> DataFrame:
    """Located feedback records without their text, one per landed record."""
    located = landed_stream(spark, source, "feedback_log", max_files).filter(F.col("location").isNotNull())
    return unique_records(located.select(*RECORD))


def _start_running_ratings(records: DataFrame, run_dir: str, query: str, output: str, running, available_now: bool):
    """Publish what ``running`` makes of the records that a batch affects and the counts of
    earlier ones. It also gets a function that persists frames until the batch ends."""
    out, history = sink_dir(run_dir), RatingHistory(stage_path(run_dir, "ratings"))

    def step(batch: DataFrame, batch_id: int) -> None:
        with adaptive_plans(batch.sparkSession), kept_frames() as keep:
            batch = keep(batch)
            records, earlier = history.affected(batch, batch_id)
            results = running(keep(records), earlier, keep)
            changed = join_small(results, first_changes(batch), "location", _MOST_LOCATIONS, "inner").where(F.struct(*ratings.ORDER_COLS) >= F.col("_since"))
            changed.select(*results.columns).drop("record_ts").write.mode("overwrite").parquet(batch_path(out, output, batch_id))
            history.add(batch, batch_id)
            commit_batch(batch.sparkSession, out, query, batch_id, [output])

    return [start_batches(records, step, run_dir, query, available_now)]


def start_rating_average(spark, source, run_dir, max_files=None, available_now=True):
    """Per record, the running mean rating at its location ('rating'), in
    (record_ts, record_partition, record_offset) order; see the note above on
    late records. It runs the bucketed running-total plan of the batch query."""

    def running(records: DataFrame, earlier: DataFrame, keep) -> DataFrame:
        totals = running_totals(
            sized_buckets(records, ["location"]), keys=["location"], order=ratings.ORDER_COLS,
            values={"_s": F.col("rating"), "_n": F.lit(1)}, bucket=F.col("_slot"),
            unique_by=ratings.RECORD_ID,
        )
        base = earlier.groupBy("location").agg(
            F.sum(F.col("rating").cast("long") * F.col("n")).alias("_base_s"), F.sum("n").alias("_base_n")
        )
        total = F.coalesce("_base_s", F.lit(0)) + F.col("_s")
        count = F.coalesce("_base_n", F.lit(0)) + F.col("_n")
        return join_small(totals, base, "location", _MOST_LOCATIONS).select(
            *ratings.ORDER_COLS, "record_key", "location", round_tenth(total / count).alias("averageRating")
        )

    records = _rating_records(spark, source, max_files)
    return _start_running_ratings(records, run_dir, "rating_average", "rating", running, available_now)


def start_rating_histogram(spark, source, run_dir, literal=False, max_files=None, available_now=True):
    """Per record, the running rating histogram and mean ('histogram'), as
    ``start_rating_average`` with the histogram of earlier records as base."""

    def running(records: DataFrame, earlier: DataFrame, keep) -> DataFrame:
        base = earlier.where("rating is not null").groupBy("location").agg(
            F.map_from_entries(F.collect_list(F.struct("rating", "n"))).alias("_base")
        )
        seen = join_small(ratings.running_rating_entries(records, keep=keep), base, "location", _MOST_LOCATIONS)
        seen = seen.withColumn("_entries", ratings.add_histograms(F.col("_base"), F.col("_seen")))
        return seen.select(*ratings.ORDER_COLS, "record_key", "location", *ratings.histogram_view(F.col("_entries"), literal))

    records = _rating_records(spark, source, max_files)
    return _start_running_ratings(records, run_dir, "rating_histogram", "histogram", running, available_now)


def start_batches(stream: DataFrame, step, run_dir: str, query: str, available_now: bool) -> StreamingQuery:
    writer = (
        stream.writeStream.queryName(query)
        .option("checkpointLocation", checkpoint_path(run_dir, query))
        .foreachBatch(step)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="3 seconds")
    return writer.start()


# --- votes -------------------------------------------------------------------

_CURRENT_VOTES = "customerId STRING, itemName STRING, record_partition INT, record_offset BIGINT"


def current_votes_table(path: str) -> KeyedTable:
    """The durable table of each customer's current vote; null after a withdrawal."""
    return KeyedTable(path, _CURRENT_VOTES, ("customerId",))


def _vote_records(spark, source, max_files, gated):
    """Considered votes of the topic. Repeated landed copies need no state:
    the latest vote per customer and the set of named items ignore them."""
    records = landed_stream(spark, source, "vote_log", max_files)
    if gated:
        records = vote_ops.time_gate(records)
    return vote_ops.considered(records).select(
        "customerId", "itemName", "record_partition", "record_offset", "record_ts"
    )


def merge_current_votes(batch: DataFrame, batch_id: int, table: KeyedTable, keep) -> tuple[DataFrame, DataFrame]:
    """Merge the last record of each of the batch's customers into the table of current
    votes; return those customers' rows before and after it. ``keep`` persists frames.

    A newer record replaces the row, a withdrawal leaves it with a null item, and an older
    record (a replay) never overwrites a newer one. Rows of other customers are not written.
    """
    incoming = keep(vote_ops.latest_votes(batch))
    before = keep(table.before(batch.sparkSession, batch_id, incoming))
    after = keep(vote_ops.latest_votes(before.unionByName(incoming)))
    table.put(after, batch_id)
    return before, after


def batch_retractions(batch: DataFrame, previous: DataFrame) -> DataFrame:
    """Signed item deltas of a micro-batch of votes.

    Each customer of the batch is seeded with its vote before it (``previous``), so a vote in this batch retracts one cast in an
    earlier batch; records not newer than the seed (replays) are skipped and
    the seed rows themselves yield nothing.
    """
    rows = unique_records(
        batch.select("customerId", "itemName", "record_partition", "record_offset", "record_ts")
    )
    seeds = previous.join(rows.select("customerId").distinct(), on="customerId", how="left_semi")
    newer = rows.join(
        seeds.select("customerId", F.struct("record_offset", "record_partition").alias("_seed")),
        on="customerId",
        how="left",
    ).filter(
        F.col("_seed").isNull() | (F.struct("record_offset", "record_partition") > F.col("_seed"))
    ).drop("_seed")
    seeded = newer.unionByName(seeds.withColumn("record_ts", F.lit(None).cast("timestamp")))
    deltas = vote_ops.retractions(seeded)
    return deltas.join(
        seeds.select("customerId", "record_partition", "record_offset"),
        on=["customerId", "record_partition", "record_offset"],
        how="left_anti",
    )


def start_vote_tally(spark, source, run_dir, gated=False, max_files=None, available_now=True):
    """Keep each customer's current vote in a durable table and publish, per
    micro-batch, the count of every item it names or takes votes from ('tally'), as
    8-byte big-endian values keyed by item, and the signed per-record deltas
    behind those counts ('deltas').

    Each micro-batch merges into the customer table (see ``merge_current_votes``) and adds
    what that changes to the counts of those items, so the last published count of an item
    is its tally, 0 once every vote left it. Neither table is read or written as a whole.
    ``gated`` keeps only votes cast in the sale hour, before anything else;
    its ``run_dir`` (and so its tables) must differ from the ungated job's.
    """
    votes = current_votes_table(stage_path(run_dir, "current_votes"))
    counts = KeyedTable(stage_path(run_dir, "item_counts"), "itemName STRING, votes BIGINT", ("itemName",))
    out = sink_dir(run_dir)

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        with kept_frames() as keep:
            batch = keep(batch)
            before, after = merge_current_votes(batch, batch_id, votes, keep)
            signed = [(before, -1), (after, 1), (batch, 0)]
            changes = reduce(DataFrame.unionByName, [df.select("itemName", F.lit(sign).alias("votes")) for df, sign in signed])
            changes = keep(changes.filter(F.col("itemName").isNotNull()).groupBy("itemName").agg(F.sum("votes").alias("votes")))
            tally = counts.before(session, batch_id, changes).unionByName(changes).groupBy("itemName").agg(F.sum("votes").alias("votes"))
            counts.put(keep(tally), batch_id)
            count_updates(tally, "itemName", "votes").write.mode("overwrite").parquet(batch_path(out, "tally", batch_id))
            batch_retractions(batch, before).select(
                "record_partition", "record_offset", "customerId", "itemName", "delta"
            ).write.mode("overwrite").parquet(batch_path(out, "deltas", batch_id))
            commit_batch(session, out, "vote_tally", batch_id, ["tally", "deltas"])

    return [start_batches(_vote_records(spark, source, max_files, gated), step, run_dir, "vote_tally", available_now)]


def start_vote_snapshot_merge(spark, source, run_dir, max_files=None, available_now=True):
    """Upsert each micro-batch into the durable customer -> item table ``stage/snapshot``."""
    table = current_votes_table(stage_path(run_dir, "snapshot"))

    def step(batch: DataFrame, batch_id: int) -> None:
        with kept_frames() as keep:
            merge_current_votes(keep(batch), batch_id, table, keep)

    return [start_batches(_vote_records(spark, source, max_files, gated=False), step, run_dir, "vote_snapshot", available_now)]
