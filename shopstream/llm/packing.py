"""Packing of tokenized documents into training sequences of fixed length.

Pieces are placed best-fit first, longest ones leading; then a local search over
the underfull sequences moves documents, exchanges one for one and two for one,
each time raising the sum of squared fills, so that the emptiest sequences run dry. It
ends when a lower bound of the number of sequences is reached or no step is left.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.scratch import checkpointed
from shopstream.llm.subwords import encoder, read_vocabulary
from shopstream.llm.wordhash import byte_runs
from shopstream.sources.landed import table_path

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(
    documents: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
    group_pieces: int = 50_000,
) -> DataFrame:
    """Place every document in sequences of at most `capacity` tokens.

    documents: needs `doc_id` and `text`; other columns are ignored. A document is
    its token ids, then `end_id`; a null or empty text is the end id alone. Only
    documents longer than `capacity` are cut: the first piece takes the remainder,
    all others are full. Repeated rows are packed again; a null doc_id stays null.

    Pieces are dealt at random into groups of about `group_pieces`, each packed by
    one task; a group leaves at most about one sequence underfull.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    """
    pieces = checkpointed(_pieces(documents.select(F.col("doc_id").cast("long"), "text"), read_vocabulary(tokenizer_dir), capacity, end_id))
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    part = pieces.where(F.col("length") < capacity)
    groups = max(1, -(-part.count() // group_pieces))

    def pack(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = packed(frame["length"].to_numpy(), capacity)
        return frame.drop(columns="group").assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)

    dealt = part.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return full.unionByName(dealt.groupBy("group").applyInPandas(pack, f"{PIECES}, sequence_id long, offset long"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The whole document table packed into sequences of 1,024 tokens."""
    return pack_documents(spark.read.parquet(table_path(folder, "documents")))


def _pieces(documents: DataFrame, vocabulary: bytes, capacity: int, end_id: int) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], dtype="<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        for batch in batches:
            keys = batch.column("doc_id").to_pylist()
            for first, last, raw, offsets in byte_runs(batch.column("text")):
                ids, places = encode(raw, offsets)
                rows = []
                for k in range(last - first):
                    own = np.concatenate((ids[places[k] : places[k + 1]], end))
                    start = 0
                    for piece in range(-(-len(own) // capacity)):
                        length = (len(own) - 1) % capacity + 1 if piece == 0 else capacity
                        rows.append((keys[first + k], piece, start, length, zlib.crc32(own[start : start + length])))
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return documents.mapInArrow(cut, PIECES)


def packed(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    bins: list[list[int]] = []
    free: list[int] = []
    open_bins: dict[int, list[int]] = {}
    rooms = 0  # bit r is set when a bin has r places free
    sizes = lengths.tolist()
    for k in np.argsort(-lengths, kind="stable").tolist():
        size = sizes[k]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = open_bins[room].pop()
            if not open_bins[room]:
                rooms &= ~(1 << room)
        else:
            room, target = capacity, len(bins)
            bins.append([])
            free.append(capacity)
        bins[target].append(k)
        free[target] = left = room - size
        if left:
            open_bins.setdefault(left, []).append(target)
            rooms |= 1 << left
    _search(bins, free, sizes, capacity)
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for number, members in enumerate(b for b in bins if b):
        place = 0
        for k in members:
            sequence[k], offset[k] = number, place
            place += sizes[k]
    return sequence, offset


def _fewest(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing goes below.

    For each size t up to half a bin: pieces longer than half a bin lie in different
    bins, and pieces from t to half a bin only fit beside those of at most capacity - t.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    half = capacity // 2
    t = np.arange(1, half + 1)
    middle = total[half] - total[t - 1]
    beside = (number[capacity - t] - number[half]) * capacity - (total[capacity - t] - total[half])
    return int(number[-1] - number[half] + np.maximum(0, -(-(middle - beside) // capacity)).max(initial=0))


class _Underfull:
    """Bins with room left, by that room and by what they can give back: bit n is set
    when no, one or two of a bin's pieces hold n tokens. Like bins are looked at once."""

    def __init__(self, bins: list[list[int]], free: list[int], sizes: list[int]):
        self._bins, self._free, self._sizes = bins, free, sizes
        self._rooms: dict[int, dict[int, dict[int, None]]] = {}
        self._places: dict[int, tuple[int, int]] = {}
        for b in range(len(bins)):
            self.update(b)

    def update(self, b: int) -> None:
        """Enter bin `b` as it is now; full and empty bins leave."""
        if b in self._places:
            room, given = self._places.pop(b)
            alike = self._rooms[room]
            del alike[given][b]
            if not alike[given]:
                del alike[given]
            if not alike:
                del self._rooms[room]
        if self._free[b] and self._bins[b]:
            one, two = 0, 0
            for size in (self._sizes[k] for k in self._bins[b]):
                two |= one << size
                one |= 1 << size
            self._places[b] = self._free[b], 1 | one | two
            self._rooms.setdefault(self._free[b], {}).setdefault(1 | one | two, {})[b] = None

    def target(self, source: int, size: int) -> int | None:
        """A bin, at least as full as `source`, that takes a piece of `size` tokens for fewer tokens."""
        for room in sorted((r for r in self._rooms if r <= self._free[source]), reverse=True):
            least = max(0, size - room)
            wanted = ((1 << (size - least)) - 1) << least
            for given, alike in self._rooms[room].items():
                if given & wanted:
                    for b in alike:
                        if b != source:
                            return b
        return None


def _search(bins: list[list[int]], free: list[int], sizes: list[int], capacity: int) -> None:
    """Empty the emptiest bins into the other underfull ones, as long as a step raises the squared fill."""
    least, used = _fewest(np.array(sizes, dtype=np.int64), capacity), len(bins)
    if used <= least:
        return
    underfull = _Underfull(bins, free, sizes)
    sources = [(-room, b) for b, room in enumerate(free) if room]
    heapq.heapify(sources)
    while sources and used > least:
        room, source = heapq.heappop(sources)
        if free[source] != -room:  # filled since it was entered
            if free[source]:
                heapq.heappush(sources, (-free[source], source))
        elif _step(source, underfull, bins, free, sizes):
            if bins[source]:
                heapq.heappush(sources, (-free[source], source))
            else:
                used -= 1


def _step(source: int, underfull: _Underfull, bins: list[list[int]], free: list[int], sizes: list[int]) -> bool:
    """One improving move or exchange from `source` to a fuller bin."""
    for size, a in sorted({sizes[k]: k for k in bins[source]}.items(), reverse=True):
        target = underfull.target(source, size)
        if target is not None:
            back = _given_back(size, free[target], bins[target], sizes)
            gain = size - sum(sizes[b] for b in back)
            bins[source].remove(a)
            bins[source].extend(back)
            bins[target] = [b for b in bins[target] if b not in back] + [a]
            free[source] += gain
            free[target] -= gain
            underfull.update(source)
            underfull.update(target)
            return True
    return False


def _given_back(size: int, room: int, members: list[int], sizes: list[int]) -> list[int] | None:
    """No, one or two members, shorter in all than `size`, whose places and `room` hold it."""
    if size <= room:
        return []
    ordered = sorted(members, key=sizes.__getitem__)
    for b in ordered:
        if size - room <= sizes[b] < size:
            return [b]
    low, high = 0, len(ordered) - 1
    while low < high:
        both = sizes[ordered[low]] + sizes[ordered[high]]
        if both >= size:
            high -= 1
        elif both < size - room:
            low += 1
        else:
            return [ordered[low], ordered[high]]
    return None
