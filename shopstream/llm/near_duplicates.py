"""Near-duplicate documents by bottom-k sketches of their word shingles.

Each text becomes the set of its word shingles' hashes, and its sketch the
smallest of them, all from one hash function. Inverted lists of the retained
values name the documents that may overlap; an estimate from the sketch of two
sets' union filters them, and the Jaccard similarity of the full sets decides.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.graph import components
from shopstream.llm.scratch import checkpointed
from shopstream.llm.wordhash import blocks, shingle_hashes
from shopstream.sources.landed import table_path

#: Standard deviations by which an estimate from sketches may miss a linked pair.
SPREAD = 5.0


def near_duplicates(
    documents: DataFrame,
    words: int = 5,
    percent: int = 80,
    retained: int = 64,
    block_values: int = 500_000,
) -> DataFrame:
    """Every row of `documents` with its group of near duplicates.

    documents: needs `doc_id` (long) and `text`; other columns are ignored.
    words: words in a shingle; a shorter text is one shingle.
    percent: two documents are linked when 100 * |A & B| >= percent * |A | B|.
    retained: size of a sketch.
    block_values: shingles that one task compares at once; larger candidate groups
        are compared block by block.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable by links)
    and kept (doc_id = component_id), one row for each input row. A null, empty or
    blank text has no shingles and stands alone. Repeated rows give repeated
    results; texts that share a doc_id count as one document. A row without a
    doc_id joins the component of equal texts, or has a null one and is kept.
    """
    sketches = checkpointed(_sketches(documents.select(F.col("doc_id").cast("long"), "text"), words, retained))
    classes = checkpointed(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.min_by("n_shingles", "doc_id").alias("n_shingles"), F.min_by("sketch", "doc_id").alias("sketch"))
    )
    candidates = components(_list_edges(classes, percent, retained))
    sizes = sketches.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size")).join(candidates, "node")
    # dealt before the sets are made, so that each text is hashed and each set sent once
    dealt = _dealt(candidates, sizes, "block", block_values)
    links = _verified_links(documents, dealt, words, percent, retained, block_values)
    found = components(links).withColumnRenamed("component", "found")
    labelled = classes.select("digest", "node").join(found, "node", "left").select("digest", F.coalesce("found", "node").alias("component_id"))
    return (
        sketches.select("doc_id", "n_shingles", "digest")
        .join(labelled, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole document table, on shingles of four words."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")), words=4)


def _sketches(documents: DataFrame, words: int, retained: int) -> DataFrame:
    """doc_id, n_shingles, digest of the set and its smallest hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches = [], [], []
            for first, end, hashes, offsets in blocks(batch.column("text")):
                for k in range(end - first):
                    values = shingle_hashes(hashes[offsets[k] : offsets[k + 1]], words)
                    sizes.append(len(values))
                    digests.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
                    sketches.append(values[:retained].view(np.int64).copy())  # a view would keep the whole set in memory
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "sketch"],
            )

    return documents.mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, sketch array<long>")


def _least_shared(size: int, percent: int, retained: int) -> int:
    """Retained values that the sketches of two linked documents share, for a sketch of `size` values."""
    share = percent / 100
    if size < share * retained:
        return math.ceil(share * size)  # both sets are retained whole
    return max(1, math.floor(share * retained - SPREAD * math.sqrt(share * (1 - share) * retained)))


def _list_edges(classes: DataFrame, percent: int, retained: int) -> DataFrame:
    """Edges that connect all documents that share an inverted list.

    Sketches of linked documents share at least `_least_shared` values, so one of
    their shared values is among the rarest `size - _least_shared + 1` of either.
    Only those are indexed: a value that very many documents retain has a list of
    just the documents that hold little else.
    """
    indexed = F.element_at(F.array(*[F.lit(size - _least_shared(size, percent, retained) + 1) for size in range(1, retained + 1)]), F.size("sketch"))
    values = classes.select("node", indexed.alias("indexed"), F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("uses")).where("uses > 1")
    postings = (
        values.join(shared, "value")
        .groupBy("node", "indexed", "size")
        .agg(F.sort_array(F.collect_list(F.struct("uses", "value"))).alias("shared"))
        # values of one document only come first in the order of rarity
        .select("node", F.explode(F.expr("slice(shared, 1, greatest(0, indexed - (size - size(shared))))")).alias("entry"))
        .select("node", "entry.value")
    )
    postings = checkpointed(postings)
    heads = postings.groupBy("value").agg(F.min("node").alias("head"))
    return postings.join(heads, "value").where("node <> head").select(F.col("node").alias("a"), F.col("head").alias("b")).distinct()


def _verified_links(
    documents: DataFrame, candidates: DataFrame, words: int, percent: int, retained: int, block_values: int
) -> DataFrame:
    """Links (a, b) that join the linked documents of each candidate group.

    candidates: node, component and block, the part of its group that it is compared in.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text")
    sets = checkpointed(_full_sets(texts.join(candidates, "node"), words))
    plain = "a long, b long"

    def inside(frame: pd.DataFrame) -> pd.DataFrame:
        return links_among(frame["node"].to_numpy(), _arrays(frame), None, percent, retained)

    # Each block on its own and with the group's first block.
    others = sets.groupBy("component").agg(F.max("block").alias("last"))
    spread = sets.join(others, "component").withColumn(
        "unit", F.explode(F.when(F.col("block") == 0, F.sequence(F.lit(0), "last")).otherwise(F.array("block")))
    )
    links = checkpointed(spread.groupBy("component", "unit").applyInPandas(inside, plain))
    split = others.where("last > 0").select("component")
    if split.isEmpty():
        return links

    # Documents of split groups outside the group's largest part meet every block.
    parts = components(links).withColumnRenamed("component", "part")
    members = sets.join(split, "component").join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    counted = members.groupBy("component", "part").agg(F.count("*").alias("members"))
    largest = counted.groupBy("component").agg(F.max_by("part", F.struct("members", "part")).alias("main"))
    members = checkpointed(members.join(largest, "component"))
    outside = members.where("part <> main")
    outside = _dealt(outside, outside, "row", block_values)
    rows = outside.groupBy("component").agg(F.max("row").alias("rows"))
    queries = outside.join(others, "component").withColumn("unit", F.explode(F.sequence(F.lit(0), "last")))
    answers = members.join(rows, "component").withColumn("row", F.explode(F.sequence(F.lit(0), "rows"))).withColumn("unit", F.col("block"))
    columns = ["component", "unit", "row", "node", "values"]

    def between(frame: pd.DataFrame) -> pd.DataFrame:
        return links_among(frame["node"].to_numpy(), _arrays(frame), frame["query"].to_numpy(), percent, retained)

    units = queries.select(*columns, F.lit(True).alias("query")).unionByName(answers.select(*columns, F.lit(False).alias("query")))
    return links.unionByName(units.groupBy("component", "unit", "row").applyInPandas(between, plain))


def _dealt(nodes: DataFrame, sizes: DataFrame, name: str, block_values: int) -> DataFrame:
    """Deal each component's nodes, by their hash, over blocks of about `block_values` shingles.
    sizes: component and size of all its sets."""
    totals = sizes.groupBy("component").agg(F.ceil(F.sum("size") / block_values).alias("dealt"))
    return nodes.join(totals, "component").withColumn(name, F.pmod(F.xxhash64("node"), "dealt").cast("int")).drop("dealt")


def _full_sets(texts: DataFrame, words: int) -> DataFrame:
    """node, component, block, size and the full shingle set, as bytes, of each text."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, hashes, offsets in blocks(batch.column("text")):
                sets = [shingle_hashes(hashes[offsets[k] : offsets[k + 1]], words) for k in range(end - first)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("node").slice(first, end - first),
                        batch.column("component").slice(first, end - first),
                        batch.column("block").slice(first, end - first),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([s.tobytes() for s in sets], pa.binary()),
                    ],
                    names=["node", "component", "block", "size", "values"],
                )

    return texts.mapInArrow(full, "node long, component long, block int, size long, values binary")


def _arrays(frame: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(v, dtype=np.uint64) for v in frame["values"]]


def links_among(
    nodes: np.ndarray, sets: list[np.ndarray], query: np.ndarray | None, percent: int, retained: int
) -> pd.DataFrame:
    """Links that connect all sets which the similarity connects.

    Sets already connected are not compared again, so a group of like documents
    takes one pass. With `query`, only pairs of a marked and an unmarked set count.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    kept = np.minimum(sizes, retained)
    # sketches side by side; -1 fills up short ones (codes keep the order of the hashes)
    sketches = np.full((count, int(kept.max(initial=1))), -1, dtype=np.int64)
    for k in range(count):
        sketches[k, : kept[k]] = codes[starts[k] : starts[k] + kept[k]]
    marked = np.zeros(int(codes.max(initial=0)) + 2, dtype=bool)
    label, floor = np.arange(count), percent / 100 - SPREAD * math.sqrt(0.16 / retained)
    a, b = [], []
    for k in range(count):
        if query is not None and not query[k]:
            continue
        other = label != label[k]
        other &= (100 * np.minimum(sizes, sizes[k]) >= percent * np.maximum(sizes, sizes[k]))
        if query is None:
            other[:k] = False
        else:
            other &= ~query
        rest = np.flatnonzero(other)
        if not len(rest):
            continue
        rest = rest[union_estimate(sketches[k, : kept[k]], sketches[rest], retained) >= floor]
        own = codes[starts[k] : starts[k + 1]]
        marked[own] = True
        for j in rest:
            if label[j] == label[k]:
                continue
            both = int(marked[codes[starts[j] : starts[j + 1]]].sum())
            if 100 * both >= percent * (sizes[k] + sizes[j] - both):
                a.append(nodes[k])
                b.append(nodes[j])
                label[label == label[j]] = label[k]
        marked[own] = False
    return pd.DataFrame({"a": np.array(a, dtype=np.int64), "b": np.array(b, dtype=np.int64)})


def union_estimate(one: np.ndarray, many: np.ndarray, retained: int) -> np.ndarray:
    """Estimated Jaccard similarity of a sketch with each row of `many`: the share of
    the union's smallest values that both hold. Rows are ascending, -1 fills them up."""
    place = np.searchsorted(one, many)
    shared = (one[np.minimum(place, len(one) - 1)] == many) & (many >= 0)
    before = np.cumsum(shared, axis=1) - shared
    rank = np.arange(many.shape[1])[None, :] + place - before
    union = len(one) + (many >= 0).sum(axis=1) - shared.sum(axis=1)
    return (shared & (rank < retained)).sum(axis=1) / np.minimum(retained, union)
