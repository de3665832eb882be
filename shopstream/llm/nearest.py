"""Nearest neighbours through learned partitions.

The neighbour graph of a sample is cut into parts of equal size that split as few
neighbours as possible, and a linear classifier learns which parts hold the
neighbours of a vector. It gives every vector its part, and each query the parts in
which its neighbours most likely lie; these are compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.scratch import checkpointed
from shopstream.llm.vectors import directions, matrix, sampled, usable_vectors
from shopstream.sources.landed import table_path

#: Vectors in one block of an index part, and queries compared with it at once.
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Router:
    """Weights of the classifier, one column for each part, and the parts that a query looks into."""

    weights: np.ndarray
    probes: int

    def parts(self, rows: np.ndarray, count: int) -> np.ndarray:
        """The `count` most probable parts of each row, best first."""
        chances = np.hstack([directions(rows), np.ones((len(rows), 1))]) @ self.weights
        return np.argsort(-chances, axis=1, kind="stable")[:, :count]


def fit_router(sample: np.ndarray, parts: int, neighbours: int = 10, recall: float = 0.97) -> Router:
    """Learn `parts` partitions of a sample; a query looks into as many of them as hold
    the share `recall` of the sample's neighbours."""
    parts = max(1, min(parts, len(sample) // 32))
    units = directions(sample) if len(sample) else np.zeros((0, sample.shape[1] if sample.ndim == 2 else 1))
    near = neighbour_lists(units, min(neighbours, max(0, len(units) - 1)))
    part = balanced_parts(units, near, parts)
    inputs = np.hstack([units, np.ones((len(units), 1))])
    held = np.zeros((len(units), parts))  # share of each vector's neighbours, itself included, in each part
    for column in range(near.shape[1]):
        np.add.at(held, (np.arange(len(units)), part[near[:, column]]), 1.0)
    np.add.at(held, (np.arange(len(units)), part), 1.0)
    held /= np.maximum(held.sum(axis=1, keepdims=True), 1)
    weights, speed = np.zeros((inputs.shape[1], parts)), np.zeros((inputs.shape[1], parts))
    for _ in range(300):
        scores = inputs @ weights
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + inputs.T @ (held - chances) / max(len(units), 1) * 20
        weights += speed
    router = Router(weights, parts)
    if not near.size:
        return router
    ranked = router.parts(sample, parts)
    rank = np.argsort(ranked, axis=1)  # place of each part in a row's ranking
    needed = rank[np.arange(len(units))[:, None], ranked[near, 0]]
    return Router(weights, int(np.quantile(needed, recall, method="higher")) + 1)


def neighbour_lists(units: np.ndarray, count: int) -> np.ndarray:
    """The `count` nearest others of each unit vector."""
    found = np.zeros((len(units), count), dtype=np.int64)
    for start in range(0, len(units) if count else 0, 1024):
        near = units[start : start + 1024] @ units.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
        found[start : start + 1024] = np.argpartition(-near, count - 1, axis=1)[:, :count]
    return found


def balanced_parts(units: np.ndarray, near: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """Cut a neighbour graph into parts of nearly equal size.

    Starts from a halving by principal direction and then moves vectors to the part that
    holds most of their neighbours, the largest gains first, while it has room.
    """
    order = [np.arange(len(units))]
    while len(order) < parts:
        largest = max(range(len(order)), key=lambda k: len(order[k]))
        rows = order.pop(largest)
        centred = units[rows] - units[rows].mean(axis=0)
        axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        rows = rows[np.argsort(centred @ axis, kind="stable")]
        order += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    part = np.zeros(len(units), dtype=np.int64)
    for number, rows in enumerate(order):
        part[rows] = number
    room = int(np.ceil(1.1 * len(units) / parts)) + 1
    for _ in range(rounds if near.size else 0):
        held = np.zeros((len(units), parts))
        for column in range(near.shape[1]):
            np.add.at(held, (np.arange(len(units)), part[near[:, column]]), 1)
        target = held.argmax(axis=1)
        gain = held[np.arange(len(units)), target] - held[np.arange(len(units)), part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for k in np.argsort(-gain, kind="stable"):
            if gain[k] <= 0:
                break
            if sizes[target[k]] < room:
                sizes[part[k]] -= 1
                sizes[target[k]] += 1
                part[k] = target[k]
                moved += 1
        if not moved:
            break
    return part


def nearest(
    embeddings: DataFrame, queries: DataFrame, count: int = 5, sample_rows: int = 10_000, part_rows: int = 4096, recall: float = 0.97
) -> DataFrame:
    """The `count` nearest vectors of `embeddings` for each of `queries`, both (vec_id, embedding).

    Nearness is the cosine in double precision; a query's own vec_id is no candidate, and
    ties go to the smaller vec_id. The partitions are learnt from a sample of up to
    `sample_rows` vectors; every vector is indexed. Vectors without a direction take no
    part; repeated vec_ids are separate candidates.

    Returns query_id, rank (from 1), vec_id and score.
    """
    vectors = checkpointed(usable_vectors(embeddings))
    sample = sampled(vectors, sample_rows)
    if not len(sample):
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    parts = int(np.clip(vectors.count() // part_rows, 1, 256))
    shared = embeddings.sparkSession.sparkContext.broadcast(fit_router(matrix(sample["embedding"]), parts, recall=recall))

    def route(count_of):
        def run(batches):
            for frame in batches:
                router = shared.value
                rows = matrix(frame["embedding"]) if len(frame) else np.zeros((0, 1))
                if len(rows):
                    yield frame.assign(parts=list(router.parts(rows, count_of(router)).astype(np.int32)))

        return run

    schema = "vec_id long, embedding array<double>, parts array<int>"
    indexed = checkpointed(vectors.mapInPandas(route(lambda router: 1), schema).select("vec_id", "embedding", F.col("parts")[0].alias("part")))
    width = len(sample["embedding"].iloc[0])
    asked = usable_vectors(queries).where(F.size("embedding") == width)
    asked = asked.mapInPandas(route(lambda router: router.probes), schema).select("vec_id", "embedding", F.explode("parts").alias("part"))
    asked = checkpointed(asked)

    # Each block of a part's vectors meets each block of the part's queries.
    blocks = indexed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    rounds = asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("rounds"))
    sides = blocks.join(rounds, "part")
    key = ["part", "block", "round"]
    left = indexed.join(sides, "part").select(
        "vec_id", "embedding", "part", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block"),
        F.explode(F.expr("sequence(0, rounds - 1)")).alias("round"),
    )
    right = asked.join(sides, "part").select(
        "vec_id", "embedding", "part", F.pmod(F.xxhash64("vec_id"), "rounds").cast("int").alias("round"),
        F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"),
    )

    def compare(candidates: pd.DataFrame, query: pd.DataFrame) -> pd.DataFrame:
        if not len(candidates) or not len(query):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_matches(candidates, query, count)

    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def best_matches(candidates: pd.DataFrame, queries: pd.DataFrame, count: int) -> pd.DataFrame:
    """The best `count` candidates of each query by cosine, ties to the smaller vec_id."""
    ids, rows = candidates["vec_id"].to_numpy(), directions(matrix(candidates["embedding"]))
    out = []
    asked = directions(matrix(queries["embedding"]))
    near = asked @ rows.T
    near[queries["vec_id"].to_numpy()[:, None] == ids[None, :]] = -np.inf
    kept = min(count, len(ids))
    least = -np.partition(-near, kept - 1, axis=1)[:, kept - 1]
    for k, query in enumerate(queries["vec_id"]):
        # rows that rounding might order differently are measured again, one by one
        close = np.flatnonzero((near[k] >= least[k] - 1e-9) & (near[k] > -np.inf))
        scores = (rows[close] * asked[k]).sum(axis=1)
        best = np.lexsort((ids[close], -scores))[:kept]
        out.append(pd.DataFrame({"query_id": query, "vec_id": ids[close][best], "score": scores[best]}))
    return pd.concat(out)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all of the embedding table."""
    embeddings = spark.read.parquet(table_path(folder, "embeddings")).select("vec_id", "embedding")
    return nearest(embeddings, embeddings.where("vec_id % 50 = 0"))
