"""Votes on the web site's look: two topics feed one state for each user."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.streaming.jobs import landed_stream, sink_dir, stage_path, start_batches
from shopstream.streaming.keyed_table import KeyedTable
from shopstream.streaming.runner import batch_path, commit_batch, kept_frames

_TOPICS = {"color": "color_vote_log", "layout": "layout_vote_log"}
_CHOICE = "STRUCT<record_offset: BIGINT, choice: STRING>"


def user_votes_table(run_dir: str) -> KeyedTable:
    """Each user's last color and last layout, with the offsets of their records."""
    return KeyedTable(stage_path(run_dir, "web_votes"), f"username STRING, color {_CHOICE}, layout {_CHOICE}", ("username",))


def combination_table(run_dir: str) -> KeyedTable:
    """Number of users for each combination of color and layout."""
    return KeyedTable(stage_path(run_dir, "combinations"), "color STRING, layout STRING, votes BIGINT", ("color", "layout"))


def _last_choices(rows: DataFrame) -> DataFrame:
    """One row for each user: of each topic the record of the highest offset, or null."""
    return rows.groupBy("username").agg(*[F.max(topic).alias(topic) for topic in _TOPICS])


def _held(users: DataFrame, sign: int) -> DataFrame:
    """The combination that each user with any current vote holds, counted ``sign`` times."""
    held = users.select(*[F.col(f"{topic}.choice").alias(topic) for topic in _TOPICS], F.lit(sign).cast("long").alias("votes"))
    return held.filter(F.coalesce(*_TOPICS).isNotNull())


def start_web_vote_tally(
    spark: SparkSession, sources: dict[str, str | DataFrame], run_dir: str, max_files: int | None = None, available_now: bool = True
) -> list[StreamingQuery]:
    """Count the users behind each combination of color and layout, from both topics at once.

    ``sources`` names the landed records of 'color' and 'layout'. Each micro-batch merges
    the votes it brings, of either topic, into the state of their users; what that changes
    is taken off the combination a user held and added to the new one, and the counts it
    changes are published as 'tally' (0 when nobody is left). A null choice withdraws a
    vote, and a user with one of the two votes counts under null for the other. Copies of
    a record change nothing, nor does the order in which the topics arrive.
    """
    streams = []
    for topic, table in _TOPICS.items():
        choice = F.struct("record_offset", F.col(topic).alias("choice"))
        columns = [(choice if other == topic else F.lit(None)).cast(_CHOICE).alias(other) for other in _TOPICS]
        streams.append(landed_stream(spark, sources[topic], table, max_files).filter("username is not null").select("username", *columns))
    users, counts, out = user_votes_table(run_dir), combination_table(run_dir), sink_dir(run_dir)

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        with kept_frames() as keep:
            incoming = keep(_last_choices(batch))
            before = keep(users.before(session, batch_id, incoming))
            after = keep(_last_choices(before.unionByName(incoming)))
            users.put(after, batch_id)
            moved = _held(before, -1).unionByName(_held(after, 1)).groupBy(*_TOPICS).agg(F.sum("votes").alias("votes"))
            moved = keep(moved.filter("votes <> 0"))
            tally = counts.before(session, batch_id, moved).unionByName(moved).groupBy(*_TOPICS).agg(F.sum("votes").alias("votes"))
            counts.put(keep(tally), batch_id)
            tally.write.mode("overwrite").parquet(batch_path(out, "tally", batch_id))
            commit_batch(session, out, "web_votes", batch_id, ["tally"])

    return [start_batches(reduce(DataFrame.unionByName, streams), step, run_dir, "web_votes", available_now)]
