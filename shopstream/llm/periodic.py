"""Periodic runs of words: stretches that repeat themselves at least twice in a row.

A run with period q is two overlapping occurrences of one word sequence, q words apart,
that cannot both be extended by the same word to either side: a maximal pair. All such
pairs come from one walk, from the deepest up, over the intervals of common prefixes in a
text's sorted suffixes. Each interval keeps its occurrences in order, each in the class of
the word to its left; occurrences of different classes that meet in an interval, no further
apart than the interval's prefix is long, are exactly the runs.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.wordhash import byte_runs, exact_word_hashes, mix

#: Fewest words of a run.
FEWEST_WORDS = 12

_RUNS = "runs array<struct<start: long, length: long, period: long>>"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]


def _repeating(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts that may hold a run, found without sorting their suffixes.

    In a run, the words from each place but the last q on recur q words later. So half as
    many words as the shortest run must recur, and the distance to the next recurrence is
    at most the length of the stretch of recurring places, plus the words of one.
    """
    size = FEWEST_WORDS // 2
    count = len(words) - size + 1
    if count < 2:
        return np.zeros(0, dtype=np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    grams = text[:count].astype(np.uint64)
    for k in range(size):
        grams = grams * _FACTOR + words[k : k + count]
    grams = mix(grams)
    order = np.argsort(grams, kind="stable")
    recurs = grams[order[:-1]] == grams[order[1:]]
    distance = np.zeros(count + 1, dtype=np.int64)
    distance[order[:-1][recurs]] = (order[1:] - order[:-1])[recurs]
    distance[:count][text[:count] != text[size - 1 :]] = 0
    edges = np.flatnonzero(np.diff(np.concatenate(([False], distance > 0))))
    firsts, ends = edges[::2], edges[1::2]
    stretch = np.repeat(ends - firsts, ends - firsts)
    places = np.flatnonzero(distance)
    return np.unique(text[places[distance[places] < stretch + size]])


def _sorted_suffixes(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of several texts in order, and the words that each shares with the one before it.

    ends: for each word, where its text ends. Suffixes are ranked by their first word, then
    by twice as many words each time; the ranks of all steps then give the shared words.
    """
    count = len(words)
    ranks = np.append(np.unique(mix(words) + ends.astype(np.uint64) * _FACTOR, return_inverse=True)[1], -1)
    steps, size = [], 1
    places = np.arange(count)
    while True:
        steps.append((size, ranks))
        if ranks[:-1].max() == count - 1:
            break
        beyond = places + size
        after = np.where(beyond < ends, ranks[np.minimum(beyond, count)], -1)
        ranks = np.append(np.unique(ranks[:-1] * np.int64(count + 1) + after + 1, return_inverse=True)[1], -1)
        size *= 2
    suffixes = np.argsort(ranks[:-1])
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    shared = np.zeros(count - 1, dtype=np.int64)
    for size, ranks in reversed(steps):
        same = ranks[left] == ranks[right]
        same &= (left < count) & (right < count)
        shared[same] += size
        left[same] += size
        right[same] += size
        np.minimum(left, count, out=left)
        np.minimum(right, count, out=right)
    return suffixes, np.append(0, shared)


def _maximal_runs(suffixes: list[int], shared: list[int], classes: list[int]) -> list[Run]:
    """(start, length, smallest period) of all runs among the sorted suffixes of some texts.

    shared: words in common with the suffix before; classes: the word to the left of each place.
    """
    least = FEWEST_WORDS // 2
    periods: dict[tuple[int, int], int] = {}
    waiting: list[tuple[int, list[int]]] = []
    last = len(suffixes) - 1
    for k, place in enumerate(suffixes):
        depth = shared[k + 1] if k < last else 0
        if depth < least and not waiting:
            continue
        interval = [place]
        while waiting and waiting[-1][0] >= depth:
            prefix, others = waiting.pop()
            if len(others) < len(interval):
                others, interval = interval, others
            # next to each other in the smaller part and the larger: nearer pairs come first
            for one in interval:
                at = bisect_left(others, one)
                for other in others[max(at - 1, 0) : at + 1]:
                    period = abs(one - other)
                    if period <= prefix and period + prefix >= FEWEST_WORDS and classes[one] != classes[other]:
                        run = (min(one, other), period + prefix)
                        periods[run] = min(period, periods.get(run, period))
            for one in interval:
                insort(others, one)
            interval = others
        if depth >= least:
            waiting.append((depth, interval))
    return sorted((start, length, period) for (start, length), period in periods.items())


def _runs_of_texts(words: np.ndarray, offsets: np.ndarray) -> dict[int, list[Run]]:
    """Runs, by number of text, of those texts that have any; starts count from the text's first word."""
    texts = _repeating(words, offsets)
    if not len(texts):
        return {}
    sizes = (offsets[1:] - offsets[:-1])[texts]
    ends = np.cumsum(sizes)
    firsts = ends - sizes
    chosen = np.concatenate([words[offsets[t] : offsets[t + 1]] for t in texts])
    suffixes, shared = _sorted_suffixes(chosen, np.repeat(ends, sizes))
    # a text's first word has no left neighbour, so it is in a class of its own
    classes = np.append(-1, np.unique(chosen, return_inverse=True)[1][:-1])
    classes[firsts] = -1 - np.arange(len(firsts))
    # most suffixes share fewer words with their neighbours than any run needs
    useful = np.maximum(shared, np.append(shared[1:], 0)) >= FEWEST_WORDS // 2
    found: dict[int, list[Run]] = {}
    for start, length, period in _maximal_runs(suffixes[useful].tolist(), shared[useful].tolist(), classes.tolist()):
        owner = int(np.searchsorted(ends, start, side="right"))
        found.setdefault(int(texts[owner]), []).append((start - int(firsts[owner]), length, period))
    return found


def _collapsed(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, word_offsets: np.ndarray, kept: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The kept words of each text joined by one space, one text after another, and the texts' offsets."""
    starts, ends = starts[kept], ends[kept]
    counts = np.concatenate(([0], np.cumsum(kept)))[word_offsets]
    # the byte after a word is white space, or the next text's, and becomes the space; a text's last word has none
    spaced = np.ones(len(starts), dtype=np.int64)
    spaced[counts[1:][np.diff(counts) > 0] - 1] = 0
    lengths = ends - starts + spaced
    after = np.cumsum(lengths)
    places = np.repeat(starts - (after - lengths), lengths) + np.arange(after[-1] if len(after) else 0)
    text = raw[places]
    text[(after - 1)[spaced == 1]] = 0x20
    return text.tobytes(), np.concatenate(([0], after))[counts]


def _collapse_texts(texts: pa.Array) -> pa.RecordBatch:
    runs: list[list[dict]] = []
    pieces, sizes = [], []
    for _, _, raw, offsets in byte_runs(texts):
        words, starts, ends, word_offsets = exact_word_hashes(raw, offsets)
        found = _runs_of_texts(words, word_offsets)
        kept = np.ones(len(words), dtype=bool)
        for text, its_runs in found.items():
            for start, length, period in its_runs:
                first = word_offsets[text] + start
                kept[first + period : first + length] = False
        for text in range(len(offsets) - 1):
            runs.append([dict(zip(("start", "length", "period"), run)) for run in found.get(text, ())])
        text, text_offsets = _collapsed(raw, starts, ends, word_offsets, kept)
        pieces.append(text)
        sizes.append(np.diff(text_offsets))
    offsets = np.concatenate(([0], np.cumsum(np.concatenate(sizes)))).astype(np.int64)
    joined = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(b"".join(pieces)))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    return pa.RecordBatch.from_arrays([pa.array(runs, kind), joined.cast(pa.string())], ["runs", "text"])


def collapse_periodic_runs(documents: DataFrame) -> DataFrame:
    """Each row of `documents` (doc_id, text) with its periodic runs, and its text without their repeats.

    Words are separated by white space and compared as they are written. A run is a stretch
    of consecutive words with smallest period q (words q apart are the same), at least 12
    words and 2 * q long, that no neighbouring word extends. Returns doc_id, runs (start,
    counted in words from 0, length and period, in order) and text: the words that no run
    holds after its first q words, joined by one space.

    A null or empty text has no runs and becomes empty. Rows are taken one by one, so
    repeated rows are answered alike and an empty table gives none. Other columns are not
    looked at. Texts are whole, however long.
    """

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = _collapse_texts(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *result.columns], ["doc_id", "runs", "text"])

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {_RUNS}, text string"
    return documents.select("doc_id", "text").mapInArrow(collapsed, schema)


def run_digests(documents: DataFrame) -> DataFrame:
    """Number of periodic runs of each document (doc_id, text), the longest of them, and
    digests of all runs and of the text without their repeats.

    The longest run is the one with most words, then the smallest start, then the smallest
    period; its start, length, period and exponent_milli (1,000 times length by period,
    rounded down) are null without a run.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return collapse_periodic_runs(documents).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
