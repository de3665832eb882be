"""Log-probabilities of texts under a smoothed n-gram model of the corpus.

The model is a weighted automaton: a state for each word that training text holds,
arcs for the words seen after it, and a failure arc to the root, which knows every
word. It is never held whole. Texts are dealt into blocks; each block asks for the
corpus counts of the n-grams that it holds, and scores its texts with the part of
the automaton that they can reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.quality import held_out
from shopstream.llm.scratch import checkpointed
from shopstream.llm.wordhash import byte_runs, mix, word_hashes
from shopstream.sources.landed import table_path

#: Bytes of text in a block, and keys, about, that one task counts.
BLOCK_BYTES = 1 << 22
BUCKET_KEYS = 2_000_000

#: Stands for the end of a text, which also goes before its first word.
END = np.uint64(0x5851F42D4C957F2D)

SCORES = "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double"


class BackoffAutomaton:
    """Arcs and failure weights over words numbered from 0.

    root: log10 probability of each word by itself.
    failure: log10 weight of leaving a word's state for the root.
    arcs: log10 probability of a word right after another, by `before * len(root) + word`.
    """

    def __init__(self, root: list[float], failure: list[float], arcs: dict[int, float]):
        self._root, self._failure, self._arcs, self._words = root, failure, arcs, len(root)

    def score(self, words: list[int], state: int) -> float:
        """Sum over `words`, read once from left to right, from `state` on."""
        total, root, failure, find, size = 0.0, self._root, self._failure, self._arcs.get, self._words
        for word in words:
            weight = find(state * size + word)
            total += failure[state] + root[word] if weight is None else weight
            state = word
        return total


def score_texts(documents: DataFrame, novelty: float = 0.95) -> DataFrame:
    """Score every whole text under the model that its training rows give.

    documents: needs `doc_id`, `text` and `training` (true: the model learns from the
    row; null counts as false). Words are lower-cased runs of non-space bytes; each text
    ends with one more token, and a null or empty text is that token alone.

    A word of count c in N training tokens with V distinct ones has the probability
    (c + 1) / (N + V + 1) at the root. A word seen c times is taken to be followed by a
    new word in one of 1 + c ** (1 - novelty) cases, which is the failure arc's weight.

    Returns doc_id, training, n_tokens, n_known, train_tokens, base_score (the root's
    sum alone) and score, one row for each input row.
    """
    blocks = checkpointed(_blocks(documents.select(F.col("doc_id").cast("long"), "text", F.coalesce("training", F.lit(False)).alias("training"))))
    size = blocks.agg(F.sum("size")).first()[0] or 0
    buckets = max(1, math.ceil(size / 5 / BUCKET_KEYS))
    replies = checkpointed(_requests(blocks, buckets).groupBy("bucket").applyInPandas(_count, REPLIES))
    tokens, distinct = replies.where("block is null").agg(F.sum("tokens"), F.sum("words")).first()
    score = _scorer(int(tokens or 0), int(distinct or 0), novelty)
    answered = replies.where("block is not null").select("block", "part", "counts")
    scored = blocks.groupBy("block").cogroup(answered.groupBy("block")).applyInPandas(score, SCORES)
    return scored.withColumn("train_tokens", F.lit(int(tokens or 0)).cast("long"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole document table, learnt from six sevenths of it."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text", (~held_out(7, 2)).alias("training"))
    return score_texts(documents).select(
        "doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def _blocks(texts: DataFrame) -> DataFrame:
    """Texts dealt, in the order in which they are read, into blocks of compressed text."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, squeeze = TaskContext.get().partitionId() << 32, zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            ids, training = batch.column("doc_id"), batch.column("training").to_numpy(zero_copy_only=False)
            for first, last, raw, offsets in byte_runs(batch.column("text"), BLOCK_BYTES):
                rows = {
                    "block": number, "size": len(raw), "doc_ids": ids.slice(first, last - first).to_pylist(),
                    "training": training[first:last].astype(np.uint8).tobytes(), "offsets": offsets.tobytes(), "text": squeeze(raw.tobytes()),
                }
                yield pa.RecordBatch.from_pylist([rows], schema=_BLOCK)
                number += 1

    return texts.mapInArrow(gather, "block long, size long, doc_ids array<long>, training binary, offsets binary, text binary")


_BLOCK = pa.schema([
    ("block", pa.int64()), ("size", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("training", pa.binary()), ("offsets", pa.binary()), ("text", pa.binary()),
])


def _tokens(offsets: bytes, text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a block's tokens, ends included, and the n + 1 offsets of its texts' tokens."""
    hashes, places = word_hashes(np.frombuffer(zstandard.decompress(text), dtype=np.uint8), np.frombuffer(offsets, dtype=np.int64))
    return np.insert(hashes, places[1:], END), places + np.arange(len(places))


def _keys(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of the words and of the pairs of neighbours, ascending, each with
    the places of all tokens among them. The first token follows an end."""
    before = np.concatenate(([END], tokens[:-1]))
    pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)
    return *np.unique(tokens, return_inverse=True), *np.unique(pairs, return_inverse=True)


def _packed(keys: np.ndarray) -> bytes:
    """Ascending keys as compressed steps: their high bytes, put side by side, are mostly zero."""
    steps = np.diff(keys, prepend=np.uint64(0)).astype("<u8")
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


REPLIES = "block long, part int, counts binary, tokens long, words long"


def _requests(blocks: DataFrame, buckets: int) -> DataFrame:
    """Each block's keys and their counts in its own training texts, cut by key range
    over the buckets; part is 2 * bucket for words and 2 * bucket + 1 for pairs."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(k << 64) // buckets for k in range(1, buckets)], dtype=np.uint64)
        for batch in batches:
            for row in batch.to_pylist():
                tokens, places = _tokens(row["offsets"], row["text"])
                learnt = np.repeat(np.frombuffer(row["training"], dtype=np.uint8), np.diff(places))
                words, word_of, pairs, pair_of = _keys(tokens)
                out: list[tuple] = []
                for kind, (keys, of) in enumerate(((words, word_of), (pairs, pair_of))):
                    counts = np.bincount(of, weights=learnt, minlength=len(keys)).astype("<u4")
                    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
                    out += [
                        (bucket, row["block"], 2 * bucket + kind, _packed(keys[a:b]), counts[a:b].tobytes())
                        for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a
                    ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                    names=["bucket", "block", "part", "keys", "counts"],
                )

    return blocks.select("block", "offsets", "training", "text").mapInArrow(ask, "bucket int, block long, part int, keys binary, counts binary")


def _count(frame: pd.DataFrame) -> pd.DataFrame:
    """Corpus counts for each request of a bucket, in the order of its keys, and one row
    of the bucket's training tokens and distinct words."""
    squeeze, answers, totals = zstandard.ZstdCompressor(level=1).compress, [], (0, 0)
    for kind in (0, 1):
        own = frame[frame["part"] % 2 == kind]
        if not len(own):
            continue
        keys = [_unpacked(data) for data in own["keys"]]
        sizes = np.array([len(k) for k in keys])
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(place, weights=np.frombuffer(b"".join(own["counts"]), dtype="<u4"))
        if kind == 0:
            totals = (int(counts.sum()), int((counts > 0).sum()))
        found, end = counts[place].astype("<i8"), np.cumsum(sizes)
        answers += [
            (block, part, squeeze(found[b - n : b].tobytes()), None, None) for block, part, n, b in zip(own["block"], own["part"], sizes, end)
        ]
    answers.append((None, None, None, *totals))
    result = pd.DataFrame(answers, columns=["block", "part", "counts", "tokens", "words"])
    return result.astype({"block": "Int64", "part": "Int32", "tokens": "Int64", "words": "Int64"})


def _scorer(total: int, distinct: int, novelty: float):
    def score(blocks: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        expand = zstandard.ZstdDecompressor().decompress
        row = blocks.iloc[0]
        tokens, places = _tokens(row["offsets"], row["text"])
        _, word_of, pairs, pair_of = _keys(tokens)
        replies = replies.sort_values("part")
        words, both = (
            np.frombuffer(b"".join(expand(c) for c in replies["counts"][replies["part"] % 2 == kind]), dtype="<i8").astype(float) for kind in (0, 1)
        )
        end = int(word_of[-1])
        root = (words + 1) / (total + distinct + 1)
        new = np.where(words > 0, 1 / (1 + np.maximum(words, 1) ** (1 - novelty)), 1.0)
        # one place of each pair names its words
        place = np.zeros(len(pairs), dtype=np.int64)
        place[pair_of] = np.arange(len(tokens))
        before = np.where(place > 0, word_of[place - 1], end)
        seen = np.flatnonzero((both > 0) & (words[before] > 0))
        left, right = before[seen], word_of[place[seen]]
        weights = np.log10((1 - new[left]) * both[seen] / words[left] + new[left] * root[right])
        logs = np.log10(root)
        automaton = BackoffAutomaton(logs.tolist(), np.log10(new).tolist(), dict(zip((left * len(root) + right).tolist(), weights.tolist())))
        numbers = word_of.tolist()
        sums = np.concatenate(([0], np.cumsum(words[word_of] > 0)))
        starts, ends = places[:-1].tolist(), places[1:].tolist()
        return pd.DataFrame({
            "doc_id": pd.array(row["doc_ids"], dtype="Int64"),
            "training": np.frombuffer(row["training"], dtype=np.uint8).astype(bool),
            "n_tokens": np.diff(places),
            "n_known": sums[places[1:]] - sums[places[:-1]],
            "base_score": np.add.reduceat(logs[word_of], places[:-1]),
            "score": [automaton.score(numbers[a:b], end) for a, b in zip(starts, ends)],
        })

    return score
