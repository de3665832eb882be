"""Running rating histograms with very many rating values, and busy locations."""

import datetime as dt
import random
from collections import Counter

import pytest

from shopstream.operators import ratings

T0 = dt.datetime(2026, 3, 10, 9, 0, tzinfo=dt.timezone.utc)
SCHEMA = "record_partition INT, record_offset BIGINT, record_key STRING, record_ts TIMESTAMP, location STRING, rating INT"


def replayed(records):
    seen, found = {}, {}
    for part, offset, _, time, location, rating in sorted(set(records), key=lambda r: (r[3], r[0], r[1])):
        counts = seen.setdefault(location, Counter())
        counts[rating] += 1
        found[part, offset] = sorted(counts.items())
    return found


@pytest.mark.parametrize("most_rows", [1, 50, 1_000_000])
def test_counts_equal_a_replay_for_any_bucket_size(spark, most_rows):
    draw = random.Random(3)
    records = [
        (k % 3, k, f"k{k}", T0 + dt.timedelta(seconds=draw.randrange(9000)), "busy" if k % 4 else " calm", draw.randrange(-3, 9))
        for k in range(700)
    ]
    records += records[:40]  # copies
    found = ratings.running_rating_entries(spark.createDataFrame(records, SCHEMA), most_rows).collect()
    assert {(r.record_partition, r.record_offset): [(e.rating, e.n) for e in r._seen] for r in found} == replayed(records)
    assert len(found) == 700


def test_ten_thousand_rating_values(spark):
    records = [(0, k, None, T0 + dt.timedelta(seconds=k), f"shop {k % 10}", k) for k in range(10_000)]
    counted = ratings.running_rating_histogram(spark.createDataFrame(records, SCHEMA))
    found = counted.selectExpr("record_offset", "size(ratingMap) AS n", "averageRating").orderBy("record_offset").collect()
    assert [row.n for row in found] == [k // 10 + 1 for k in range(10_000)]
    assert found[-1].averageRating == 5004.0


def test_kept_frames_are_read_again_not_made_again(spark):
    records = spark.range(300).selectExpr(
        "0 AS record_partition", "id AS record_offset", "'k' AS record_key", "timestamp_seconds(id * 60) AS record_ts",
        "concat('l', id % 2) AS location", "int(id % 7) AS rating",
    )
    kept = []

    def keep(frame):
        kept.append(frame.persist())
        return frame

    found = ratings.running_rating_entries(records, 40, keep)
    assert sorted(map(str, found.collect())) == sorted(map(str, ratings.running_rating_entries(records, 40).collect()))
    assert found._jdf.queryExecution().executedPlan().toString().count("InMemoryTableScan") > 2
    for frame in kept:
        frame.unpersist()
