"""Rating operators: mean rating and rating histogram per location, over all
history or running record by record.

Ratings count as given (0, negative and above 5 included). Means are rounded
with ``functions.round_tenth``. The ``literal`` histogram gives the
compatibility bookkeeping, where each bucket starts at 1 before its first
increment and the weighted sum starts at 1.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import round_tenth
from shopstream.operators.running import MOST_ROWS, running_totals, sized_buckets
from shopstream.sources import unique_records

ORDER_COLS = ["record_ts", "record_partition", "record_offset"]
RECORD_ID = ["record_partition", "record_offset"]
ENTRIES = "array<struct<rating:int,n:bigint>>"

#: Records whose ratings are listed for each other, at most.
_CHUNK = 64


def located(df: DataFrame) -> DataFrame:
    """Feedback records that have a location."""
    return df.filter(F.col("location").isNotNull())


def rating_average(df: DataFrame) -> DataFrame:
    """Mean rating per location over all history."""
    agg = located(df).groupBy("location").agg(
        F.sum(F.col("rating").cast("long")).alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    return agg.select("location", round_tenth(F.col("_s") / F.col("_n")).alias("averageRating"))


def _histogram_mean(entries: Column, literal: bool) -> Column:
    """Mean rating from an array of (rating, n) structs."""
    if literal:
        weighted = F.aggregate(
            entries, F.lit(1).cast("long"), lambda acc, e: acc + e["rating"].cast("long") * (e["n"] + 1)
        )
        count = F.aggregate(entries, F.lit(0).cast("long"), lambda acc, e: acc + e["n"] + 1)
    else:
        weighted = F.aggregate(
            entries, F.lit(0).cast("long"), lambda acc, e: acc + e["rating"].cast("long") * e["n"]
        )
        count = F.aggregate(entries, F.lit(0).cast("long"), lambda acc, e: acc + e["n"])
    return round_tenth(weighted / count)


def rating_histogram(df: DataFrame, literal: bool = False) -> DataFrame:
    """Per location: count of each rating value (keys ascending) and mean."""
    per_value = located(df).groupBy("location", "rating").agg(F.count(F.lit(1)).alias("n"))
    per_location = per_value.groupBy("location").agg(
        F.sort_array(F.collect_list(F.struct("rating", "n"))).alias("_entries")
    )
    shown = F.transform(
        F.col("_entries"),
        lambda e: F.struct(e["rating"].alias("rating"), (e["n"] + (1 if literal else 0)).alias("n")),
    )
    return per_location.select(
        "location",
        _histogram_mean(F.col("_entries"), literal).alias("averageRating"),
        F.map_from_entries(shown).alias("ratingMap"),
    )


def running_rating_average(df: DataFrame) -> DataFrame:
    """Per record: mean rating at its location over it and all earlier
    records, ordered by (record_ts, record_partition, record_offset).

    Landed copies of a record are dropped inside the running window, so the
    input needs no separate de-duplication."""
    totals = running_totals(
        sized_buckets(located(df), ["location"]),
        keys=["location"],
        order=ORDER_COLS,
        values={"_s": F.col("rating"), "_n": F.lit(1)},
        bucket=F.col("_slot"),
        unique_by=RECORD_ID,
    )
    return totals.select(
        "record_partition",
        "record_offset",
        "record_key",
        "location",
        round_tenth(F.col("_s") / F.col("_n")).alias("averageRating"),
    )


def running_rating_entries(
    df: DataFrame, most_rows: int = MOST_ROWS, keep: Callable[[DataFrame], DataFrame] = lambda frame: frame
) -> DataFrame:
    """Per record: ``_seen``, the running count of every rating value seen at
    its location so far, as an array of (rating, n) sorted by rating.

    Ratings may take any number of values. The records of a location are cut into time
    buckets, and those into chunks of ``_CHUNK``. Running totals per rating value give the
    histogram with which each chunk starts; a record adds the few ratings of its own chunk.
    ``keep`` may persist the frames that several steps read.
    """
    rows = unique_records(located(df).select(*ORDER_COLS, "record_key", "location", "rating"))
    in_bucket = Window.partitionBy("location", "_slot").orderBy(*ORDER_COLS)
    rows = keep(sized_buckets(keep(rows), ["location"], most_rows).withColumn("_chunk", F.floor((F.row_number().over(in_bucket) - 1) / _CHUNK)))
    chunk, at = ["location", "_slot", "_chunk"], F.struct("_slot", "_chunk")
    counts = keep(rows.where("rating is not null").groupBy(*chunk, "rating").agg(F.count(F.lit(1)).alias("n")))
    first = counts.groupBy("location", "rating").agg(F.min(at).alias("_first"))
    known = counts.select(*chunk).distinct().join(first, "location").where(at >= F.col("_first")).drop("_first")
    known = keep(known.join(counts, [*chunk, "rating"], "left").fillna(0, ["n"]))
    totals = running_totals(known, ["location", "rating"], ["_slot", "_chunk"], {"so_far": F.col("n")}, F.col("_slot"))
    before = F.struct("rating", (F.col("so_far") - F.col("n")).alias("n"))
    starts = totals.where("so_far > n").groupBy(*chunk).agg(F.map_from_entries(F.collect_list(before)).alias("_start"))

    so_far = Window.partitionBy(*chunk).orderBy(*ORDER_COLS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = rows.withColumn("_own", F.collect_list("rating").over(so_far)).join(starts, chunk, "left")
    own = F.transform(
        F.array_distinct("_own"),
        lambda value: F.struct(value.alias("rating"), F.size(F.filter("_own", lambda r: r == value)).cast("long").alias("n")),
    )
    return counted.select(
        "record_partition", "record_offset", "record_key", "record_ts", "location",
        add_histograms(F.col("_start"), own).alias("_seen"),
    )


def histogram_view(entries: Column, literal: bool = False) -> tuple[Column, Column]:
    """(averageRating, ratingMap) from true counts as sorted (rating, n)
    entries; ``literal`` shows the off-by-one compatibility bookkeeping."""
    shown = F.transform(
        entries, lambda e: F.struct(e["rating"].alias("rating"), (e["n"] + (1 if literal else 0)).alias("n"))
    )
    return _histogram_mean(entries, literal).alias("averageRating"), F.map_from_entries(shown).alias("ratingMap")


def add_histograms(base: Column, entries: Column) -> Column:
    """Counts of a base histogram map plus running entries, as sorted entries."""
    empty = F.create_map().cast("map<int,bigint>")
    merged = F.map_zip_with(
        F.coalesce(base, empty),
        F.map_from_entries(F.coalesce(entries, F.array().cast(ENTRIES))),
        lambda k, a, b: F.coalesce(a, F.lit(0).cast("long")) + F.coalesce(b, F.lit(0).cast("long")),
    )
    return F.transform(
        F.array_sort(F.map_entries(merged)),
        lambda e: F.struct(e["key"].alias("rating"), e["value"].alias("n")),
    ).cast(ENTRIES)


def running_rating_histogram(df: DataFrame, literal: bool = False) -> DataFrame:
    """Per record: the histogram and mean of ratings at its location so far;
    values not yet seen are left out of the map."""
    running = running_rating_entries(df)
    mean, hist = histogram_view(F.col("_seen"), literal)
    return running.select("record_partition", "record_offset", "record_key", "location", mean, hist)


def histogram_table(df: DataFrame) -> DataFrame:
    """Per location, the true count of each rating value as a map."""
    per_value = located(df).groupBy("location", "rating").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("location").agg(
        F.map_from_entries(F.collect_list(F.struct("rating", "n"))).alias("ratingMap")
    )
