"""64-bit hashes of the words of many texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z in lower case. Hashes are computed with
array operations over the texts' joined UTF-8 bytes, so the cost is a few
nanoseconds a byte and no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Most bytes hashed at once; a longer text is hashed alone.
BLOCK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _byte_values() -> np.ndarray:
    """A random 64-bit value for each byte, the same for A-Z as for a-z and 0 for white space."""
    values = np.random.default_rng(20260302).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    values[[0x20, *range(0x09, 0x0E)]] = 0
    return values


def _cased_byte_values() -> np.ndarray:
    """A random 64-bit value for each byte, and 0 for white space."""
    values = np.random.default_rng(20260316).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[[0x20, *range(0x09, 0x0E)]] = 0
    return values


_VALUES = _byte_values()
_CASED_VALUES = _cased_byte_values()
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, kept between calls up to a block's size."""
    wanted = max(size, BLOCK_BYTES)
    if wanted not in _powers:
        pair = []
        for base in (_BASE, _INVERSE):
            steps = np.full(wanted, base, dtype=np.uint64)
            steps[0] = 1
            pair.append(np.multiply.accumulate(steps))
        if wanted > BLOCK_BYTES:
            return pair[0], pair[1]
        _powers[wanted] = (pair[0], pair[1])
    return _powers[wanted]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, one after another, and the n + 1 offsets of the n texts; null counts as empty."""
    texts = pa.array(texts).fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=len(texts) + 1 + texts.offset)[texts.offset :]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the n + 1 offsets of each text's words among them."""
    if not len(raw):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    values = _VALUES[raw]
    word = np.empty(len(raw) + 2, dtype=bool)
    word[0] = word[-1] = False
    np.not_equal(values, 0, out=word[1:-1])
    first, last = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(raw))]
    first[edges] = word[1:-1][edges]
    last[edges - 1] = word[1:-1][edges - 1]
    starts = np.flatnonzero(first)
    return span_hashes(values, starts, np.flatnonzero(last) + 1), np.searchsorted(starts, offsets)


def exact_word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As `word_hashes`, but A-Z differ from a-z; also gives the first byte and the end of each word:
    hashes, first bytes, ends, and the n + 1 offsets of each text's words."""
    visible = np.zeros(len(raw) + 1, dtype=bool)
    np.not_equal(_CASED_VALUES[raw], 0, out=visible[:-1])
    first, end = visible.copy(), np.zeros(len(raw) + 1, dtype=bool)
    first[1:] &= ~visible[:-1]
    end[1:] = visible[:-1] & ~visible[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(raw))]
    first[edges] = visible[edges]
    end[edges] = visible[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(end)
    hashes = span_hashes(_CASED_VALUES[raw], starts, ends) if len(starts) else np.zeros(0, dtype=np.uint64)
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end) of a block, from its bytes' values, which are used up."""
    powers, inverses = _powers_to(len(values))
    values *= powers[: len(values)]
    sums = np.cumsum(values, dtype=np.uint64)
    total = sums[ends - 1] - np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mix(total * inverses[starts] + (ends - starts).astype(np.uint64))


def byte_runs(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut texts into runs of up to `most` bytes, a longer text alone: yields first
    index, end index, joined bytes and text offsets of each run."""
    raw, offsets = joined(texts)
    first, count = 0, len(offsets) - 1
    while first < count:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        yield first, end, raw[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """As `byte_runs`, with word hashes and word offsets in place of bytes."""
    for first, end, raw, offsets in byte_runs(texts, most):
        yield first, end, *word_hashes(raw, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes, in ascending order, of a text's runs of `size` words; all of a
    shorter text as one run; none without words."""
    if not len(words):
        return words
    runs = max(1, len(words) - size + 1)
    total = np.zeros(runs, dtype=np.uint64)
    for k in range(min(size, len(words))):
        total = total * _BASE + words[k : k + runs]
    return np.unique(mix(total + np.uint64(min(size, len(words)))))
