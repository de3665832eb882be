"""Token ids in compressed shards that answer queries without being unpacked.

A shard's ids form a wavelet matrix: one plane of bits for each bit of an id, the
highest first, each plane ordered by the planes above it. With counts of ones at
regular steps, the id at a place, the occurrences of an id before a place and the
place of its k-th occurrence each take one look at every plane.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.subwords import encoder, read_vocabulary
from shopstream.llm.wordhash import byte_runs
from shopstream.sources.landed import table_path
from shopstream.streaming.workspace import new_run_dir

#: Places between two stored counts of ones.
STEP = 512

SHARD = "shard int, block int, doc_ids binary, lengths binary, n_tokens long, planes array<binary>, zeros array<long>"


class WaveletMatrix:
    """A sequence of unsigned integers as bit planes with rank and select."""

    def __init__(self, size: int, planes: list[bytes], zeros: list[int]):
        self.size, self.planes, self.zeros = size, planes, zeros
        self._bits = [np.frombuffer(p, dtype=np.uint8) for p in planes]
        self._ones: list[np.ndarray | None] = [None] * len(planes)

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        values, planes, zeros = values.astype(np.uint32), [], []
        if len(values) and values.max() < 1 << 16:
            values = values.astype(np.uint16)
        for level in reversed(range(int(values.max(initial=1)).bit_length())):
            bits = (values >> level) & 1 != 0
            low = values[~bits]
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            zeros.append(len(low))
            values = np.concatenate((low, values[bits]))
        return cls(len(values), planes, zeros)

    def values(self) -> np.ndarray:
        """The whole sequence, from the lowest plane up."""
        kind = np.uint16 if len(self._bits) <= 16 else np.uint32
        found = np.zeros(self.size, dtype=kind)
        for level, (plane, zeros) in enumerate(zip(reversed(self._bits), reversed(self.zeros))):
            bits = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            above = np.empty_like(found)
            above[~bits] = found[:zeros]
            above[bits] = found[zeros:] | kind(1 << level)
            found = above
        return found.astype(np.uint32)

    def _rank(self, level: int, place: int) -> int:
        """Ones of a plane before `place`."""
        if self._ones[level] is None:
            steps = np.add.reduceat(np.bitwise_count(self._bits[level]).astype(np.int64), np.arange(0, len(self._bits[level]), STEP // 8))
            self._ones[level] = np.concatenate(([0], np.cumsum(steps)))
        step = place // STEP
        bits = np.unpackbits(self._bits[level][step * STEP // 8 : place // 8 + 1], count=place - step * STEP, bitorder="little")
        return int(self._ones[level][step]) + int(bits.sum())

    def access(self, place: int) -> int:
        """The value at `place`."""
        value = 0
        for level, bits in enumerate(self._bits):
            one = bits[place // 8] >> (place % 8) & 1
            ones = self._rank(level, place)
            place = self.zeros[level] + ones if one else place - ones
            value = value << 1 | int(one)
        return value

    def _range(self, value: int, place: int) -> tuple[int, int]:
        """Where the occurrences of `value` before `place` lie below the last plane."""
        start, end = 0, place
        for level in range(len(self._bits)):
            one = value >> (len(self._bits) - 1 - level) & 1
            a, b = self._rank(level, start), self._rank(level, end)
            start, end = (self.zeros[level] + a, self.zeros[level] + b) if one else (start - a, end - b)
        return start, end

    def rank(self, value: int, place: int) -> int:
        """Occurrences of `value` before `place`."""
        if value >> len(self._bits):
            return 0
        start, end = self._range(value, place)
        return end - start

    def select(self, value: int, number: int) -> int:
        """Place of the occurrence of `value` with `number` others before it; -1 if there is none."""
        if number < 0 or number >= self.rank(value, self.size):
            return -1
        low, high = 0, self.size - 1
        while low < high:
            middle = (low + high) // 2
            if self.rank(value, middle + 1) > number:
                high = middle
            else:
                low = middle + 1
        return low


def write_token_shards(
    documents: DataFrame, path: str, tokenizer_dir: str | None = None, end_id: int = 0, block_bytes: int = 1 << 21
) -> None:
    """Encode every whole text and write the ids, in ascending order of doc_id, to `path`.

    Each document's ids are followed by `end_id`; a null or empty text has that
    alone. Rows without a doc_id come first and repeated rows stay. A file holds one
    shard: blocks of about `block_bytes` of text, each a wavelet matrix with its
    documents' ids and lengths.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, block = encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            keys = batch.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            for first, last, raw, offsets in byte_runs(batch.column("text"), block_bytes):
                ids, places = encode(raw, offsets)
                ids = np.insert(ids, places[1:], end_id)
                matrix = WaveletMatrix.build(ids)
                row = {
                    "shard": shard, "block": block, "doc_ids": keys[first:last].astype("<i8").tobytes(),
                    "lengths": (np.diff(places) + 1).astype("<i8").tobytes(), "n_tokens": len(ids),
                    "planes": matrix.planes, "zeros": matrix.zeros,
                }
                yield pa.RecordBatch.from_pylist([row], schema=_SCHEMA)
                block += 1

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(build, SHARD).write.option("compression", "zstd").parquet(path)


#: Stands for a missing doc_id inside a shard.
_NO_ID = -(1 << 63)

_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.binary()), ("lengths", pa.binary()),
    ("n_tokens", pa.int64()), ("planes", pa.list_(pa.binary())), ("zeros", pa.list_(pa.int64())),
])


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ids from the shards at `path`: doc_id, start (ids of all
    documents before it), n_tokens and ids (little-endian unsigned 32-bit integers)."""
    shards = spark.read.schema(SHARD).parquet(path)
    sizes = shards.select("shard", "block", "n_tokens")
    before = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = before.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("shard_start"))
    inside = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_tokens")
    starts = sizes.withColumn("inside", inside).join(before, "shard").select("shard", "block", (F.col("shard_start") + F.col("inside")).alias("start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = WaveletMatrix(row["n_tokens"], row["planes"], row["zeros"]).values()
                lengths = np.frombuffer(row["lengths"], dtype="<i8")
                ends = np.cumsum(lengths)
                keys = np.frombuffer(row["doc_ids"], dtype="<i8")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys, mask=keys == _NO_ID), pa.array(np.full(len(keys), row["shard"], dtype=np.int32)),
                        pa.array(np.full(len(keys), row["block"], dtype=np.int32)), pa.array(ends - lengths), pa.array(lengths),
                        pa.array([ids[a:b].tobytes() for a, b in zip(ends - lengths, ends)], pa.binary()),
                    ],
                    names=["doc_id", "shard", "block", "place", "n_tokens", "ids"],
                )

    unpacked = shards.mapInArrow(unpack, "doc_id long, shard int, block int, place long, n_tokens long, ids binary")
    return unpacked.join(F.broadcast(starts) if _few(shards) else starts, ["shard", "block"]).select(
        "doc_id", (F.col("start") + F.col("place")).alias("start"), "n_tokens", "ids"
    )


def _few(shards: DataFrame, most: int = 1_000_000) -> bool:
    """True if the table of block starts, 16 bytes a block, is small enough to broadcast."""
    return shards.count() <= most


def document_token_places(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole document table as token shards, read them back, and return each
    document's place, length and checksum."""
    path = new_run_dir(spark, "token_shards")
    write_token_shards(spark.read.parquet(table_path(folder, "documents")), path)
    return read_token_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
