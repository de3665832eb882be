"""Near-duplicate vectors as a graph of links within overlapping clusters.

Vectors are dealt to clusters that overlap, and each is compared with every vector of
its nearest cluster, so that no link within a cluster is missed. A sample is compared
with every vector to measure the links lost between clusters.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.graph import components
from shopstream.llm.scratch import checkpointed
from shopstream.llm.vectors import directions, matrix, sampled, usable_vectors
from shopstream.sources.landed import table_path

#: Vectors in one block of a cluster.
BLOCK_ROWS = 4096


def vector_links(
    embeddings: DataFrame, least: float = 0.9, cluster_rows: int = 1024, overlap: int = 3, recall: float = 0.95, audit_rows: int = 1024
) -> DataFrame:
    """Every row of `embeddings` (vec_id, embedding) with its links of cosine >= `least`.

    overlap: clusters that a vector belongs to. It is doubled while the share of links
    found for `audit_rows` sampled vectors, against all others, falls short of `recall`.
    The share is a mean over groups: each vector's own share weighs as one part of its
    group, so that a large group of copies does not hide losses in small ones. When
    vectors belong to all clusters, every pair is compared.

    Returns vec_id, n_links (other vectors linked directly), component_id (smallest
    vec_id reachable, itself included) and kept. Vectors without a direction have no
    links. Repeated rows of a vec_id count as one vector and return once each.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    vectors = checkpointed(usable_vectors(rows).dropDuplicates(["vec_id"]))
    total = vectors.count()
    centres = _centres(vectors, min(4096, -(-total // cluster_rows)), least)
    expected = _audit_counts(vectors, sampled(vectors, audit_rows), least)
    while True:
        found = checkpointed(_search(vectors, centres, min(overlap, len(centres)), least))
        counts = found.where("b is null").select(F.col("a").alias("vec_id"), "n_links")
        counts = counts.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
        if overlap >= len(centres) or _recall(expected, counts) >= recall:
            break
        overlap *= 2
    groups = components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "vec_id")
    return (
        rows.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors of the embedding table with a cosine of at least 0.9."""
    return vector_links(spark.read.parquet(table_path(folder, "embeddings")))


def _centres(vectors: DataFrame, count: int, least: float) -> np.ndarray:
    """Up to `count` sampled directions, none within linking range of another."""
    sample = sampled(vectors, 2 * count)
    if not len(sample):
        return np.zeros((0, 1))
    units, chosen = directions(matrix(sample["embedding"])), []
    for row in units:
        if len(chosen) < count and (not chosen or (np.array(chosen) @ row).max() < least):
            chosen.append(row)
    return np.array(chosen)


def _audit_counts(vectors: DataFrame, sample: pd.DataFrame, least: float) -> DataFrame:
    """Number of links of each sampled vector, counted against every vector."""
    shared = vectors.sparkSession.sparkContext.broadcast(sample)

    def count(batches):
        ids = shared.value["vec_id"].to_numpy()
        units = directions(matrix(shared.value["embedding"])) if len(ids) else None
        for frame in batches:
            if len(frame) and units is not None:
                near = units @ directions(matrix(frame["embedding"])).T >= least
                near &= ids[:, None] != frame["vec_id"].to_numpy()[None, :]
                yield pd.DataFrame({"vec_id": ids, "expected": near.sum(axis=1)})

    return vectors.mapInPandas(count, "vec_id long, expected long").groupBy("vec_id").agg(F.sum("expected").alias("expected"))


def _recall(expected: DataFrame, counts: DataFrame) -> float:
    """Mean share of the expected links that `counts` has, each group of linked vectors weighing the same."""
    share, weight = F.least(F.coalesce("n_links", F.lit(0)), "expected") / F.col("expected"), 1 / (F.col("expected") + 1)
    found = expected.where("expected > 0").join(counts, "vec_id", "left").agg(F.sum(share * weight) / F.sum(weight)).first()[0]
    return 1.0 if found is None else found


def _search(vectors: DataFrame, centres: np.ndarray, overlap: int, least: float) -> DataFrame:
    """Rows (a, null, number of links found) and edges (a, b) that join the linked vectors."""
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def deal(batches):
        for frame in batches:
            if len(frame):
                near = directions(matrix(frame["embedding"])) @ shared.value.T
                yield frame.assign(clusters=list(np.argsort(-near, axis=1, kind="stable")[:, :overlap].astype(np.int32)))

    dealt = vectors.mapInPandas(deal, "vec_id long, embedding array<double>, clusters array<int>")
    members = dealt.select("vec_id", "embedding", F.posexplode("clusters").alias("place", "cluster"))
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    members = checkpointed(members.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")))

    # A vector is compared with every block of its nearest cluster; queries come in blocks too.
    rounds = F.explode(F.expr("sequence(0, blocks - 1)"))
    nodes = members.select("vec_id", "embedding", "cluster", "block", rounds.alias("round"))
    queries = members.where("place = 0").select(
        F.col("vec_id").alias("query_id"), F.col("embedding").alias("asked"), F.col("cluster").alias("home"),
        F.col("block").alias("query_block"), rounds.alias("other_block"),
    )

    def look(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(asked):
            return pd.DataFrame({"a": [], "b": [], "n_links": []})
        return linked(block, asked, least)

    units = queries.groupBy("home", "other_block", "query_block")
    return nodes.groupBy("cluster", "block", "round").cogroup(units).applyInPandas(look, "a long, b long, n_links long")


def linked(block: pd.DataFrame, asked: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of each query to a block's vectors, as counts and connecting edges."""
    ids, units = block["vec_id"].to_numpy(), directions(matrix(block["embedding"]))
    asked_ids, queries = asked["query_id"].to_numpy(), directions(matrix(asked["asked"]))
    # links within one linked group need one edge for each member: joined labels say which
    label, a, b, counts = np.arange(len(ids)), [], [], np.zeros(len(asked_ids), dtype=np.int64)
    for start in range(0, len(queries), 512):
        near = queries[start : start + 512] @ units.T >= least
        near &= asked_ids[start : start + 512, None] != ids
        counts[start : start + 512] = near.sum(axis=1)
        for k in np.flatnonzero(near.any(axis=1)):
            members = np.flatnonzero(near[k])
            first = members[0]
            a.append(asked_ids[start + k])
            b.append(ids[first])
            for other in np.unique(label[members]):
                if other != label[first]:
                    a.append(ids[first])
                    b.append(ids[members[label[members] == other][0]])
                    label[label == other] = label[first]
    links = pd.DataFrame({"a": np.array(a, dtype=np.int64), "b": pd.array(b, dtype="Int64"), "n_links": 0})
    numbers = pd.DataFrame({"a": asked_ids, "b": pd.array([None] * len(asked_ids), dtype="Int64"), "n_links": counts})
    return pd.concat([links, numbers])
