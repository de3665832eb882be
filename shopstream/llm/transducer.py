"""Byte-level BPE as a finite-state transducer, and streaming decoding.

The last token of a prefix's encoding is the one token that ends there and that
merging would leave beside the last token before it. So a piece can be encoded
from left to right: a state holds the last emitted token and the bytes since, and a
token is emitted as soon as every way to go on agrees on it. States and their
transitions are determined when a text first needs them.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.subwords import WordwiseEncoder, read_vocabulary
from shopstream.llm.wordhash import byte_runs
from shopstream.sources.landed import table_path

RANKS = "byte_bpe_50k.tiktoken"

#: The vocabulary's split pattern: pieces are encoded one by one.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: Most states that a transducer keeps; beyond it, states are determined anew.
MOST_STATES = 400_000


class Transducer:
    """Encodes pieces of text by merge ranks, a byte at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._prefixes = {token[:k] for token in ranks for k in range(len(token))}
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._beside: dict[tuple[int, int], bool] = {}
        self._reset()

    def _reset(self) -> None:
        self._ids: dict[tuple[int, bytes], int] = {}
        self._states: list[tuple[bytes, tuple[int, ...], tuple[int, ...]]] = []
        self._arcs: dict[int, tuple[int, bytes]] = {}  # by state * 256 + byte
        self._ends: list[bytes | None] = []
        self._start = self._state(-1, b"", (-1,), (0,))

    def encode(self, piece: bytes) -> bytes:
        """Ids of one piece as little-endian unsigned 32-bit integers."""
        if len(self._states) > MOST_STATES:
            self._reset()
        state, arcs, emitted = self._start, self._arcs, b""
        for byte in piece:
            arc = arcs.get(state << 8 | byte) or self._determine(state, byte)
            state = arc[0]
            emitted += arc[1]
        rest = self._ends[state]
        if rest is None:
            rest = self._ends[state] = self._flush(state)
        return emitted + rest

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Text of a stream of ids, as soon as its characters are complete."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for token in ids:
            text = machine.decode(self._bytes[token])
            if text:
                yield text
        rest = machine.decode(b"", final=True)
        if rest:
            yield rest

    def token_bytes(self) -> dict[int, bytes]:
        return self._bytes

    def _state(self, context: int, tail: bytes, last: tuple[int, ...], live: tuple[int, ...]) -> int:
        """last: the last token of the encoding up to each place in `tail`.
        live: the places where a later token may begin."""
        number = self._ids.setdefault((context, tail), len(self._states))
        if number == len(self._states):
            self._states.append((tail, last, live))
            self._ends.append(None)
        return number

    def _determine(self, state: int, byte: int) -> tuple[int, bytes]:
        """The arc from `state` on `byte`: next state and the tokens that are now certain."""
        tail, last, live = self._states[state]
        tail += bytes((byte,))
        beside = self._beside
        for place in live:
            token = self._ranks.get(tail[place:])
            if token is not None:
                apart = beside.get((last[place], token))
                if apart or apart is None and self._stay_apart(last[place], token):
                    break
        else:
            raise ValueError(f"the vocabulary has no token for byte {byte}")
        last += (token,)
        live = (*[p for p in live if tail[p:] in self._prefixes], len(tail))
        certain = self._shared_place(last, live)
        if certain:
            tokens = self._tokens(last, certain)
            following = self._state(last[certain], tail[certain:], last[certain:], tuple([p - certain for p in live]))
        else:
            tokens, following = b"", self._state(last[0], tail, last, live)
        arc = self._arcs[state << 8 | byte] = (following, tokens)
        return arc

    def _shared_place(self, last: tuple[int, ...], live: tuple[int, ...]) -> int:
        """The last place that the encodings up to all live places share: tokens before it are certain."""
        shared = live[0]
        for place in live[1:]:
            while place != shared:
                if place > shared:
                    place -= self._sizes[last[place]]
                else:
                    shared -= self._sizes[last[shared]]
        return shared

    def _stay_apart(self, left: int, right: int) -> bool:
        """True if merging leaves the two tokens, or at a piece's start the one, as they are."""
        tokens = [right] if left < 0 else [left, right]
        apart = self._beside[left, right] = self._merged(b"".join([self._bytes[t] for t in tokens])) == tokens
        return apart

    def _merged(self, text: bytes) -> list[int]:
        """Join the neighbours of lowest rank, leftmost first, until none can be joined."""
        rank, never = self._ranks.get, len(self._ranks) + 1
        parts = [text[k : k + 1] for k in range(len(text))]
        joins = [rank(a + b, never) for a, b in zip(parts, parts[1:])]
        while joins and (lowest := min(joins)) < never:
            k = joins.index(lowest)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del joins[k]
            if k:
                joins[k - 1] = rank(parts[k - 1] + parts[k], never)
            if k < len(joins):
                joins[k] = rank(parts[k] + parts[k + 1], never)
        return [self._ranks[p] for p in parts]

    def _tokens(self, last: tuple[int, ...], place: int) -> bytes:
        tokens = []
        while place:
            tokens.append(last[place])
            place -= len(self._bytes[last[place]])
        return array("I", reversed(tokens)).tobytes()

    def _flush(self, state: int) -> bytes:
        tail, last, _ = self._states[state]
        return self._tokens(last, len(tail))


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Merge ranks from lines of a Base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


@lru_cache(maxsize=1)
def _machine(ranks: bytes) -> tuple[Transducer, WordwiseEncoder]:
    """The transducer of a Python worker, and the encoder of whole texts over it."""
    transducer = Transducer(read_ranks(ranks))

    def encode_words(words: list[str]) -> list[bytes]:
        return [b"".join([transducer.encode(p.encode()) for p in PIECES.findall(w)]) for w in words]

    return transducer, WordwiseEncoder(encode_words)


def encode_and_decode(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every whole text and decode its ids again.

    documents: needs `doc_id` and `text`; a null text counts as empty, which has no
    ids. Returns doc_id, ids (little-endian unsigned 32-bit integers), n_tokens and
    the decoded text, one row for each input row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir, RANKS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer, encode = _machine(shared.value)
        token_bytes = transducer.token_bytes()
        for batch in batches:
            for first, last, raw, offsets in byte_runs(batch.column("text")):
                ids, places = encode(raw, offsets)
                own = [ids[a:b] for a, b in zip(places, places[1:])]
                machine = codecs.getincrementaldecoder("utf-8")("replace")
                texts = []
                for tokens in own:
                    machine.reset()
                    texts.append(machine.decode(b"".join(map(token_bytes.__getitem__, tokens.tolist())), final=True))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first),
                        pa.array([t.tobytes() for t in own], pa.binary()),
                        pa.array([len(t) for t in own], pa.int64()),
                        pa.array(texts, pa.string()),
                    ],
                    names=["doc_id", "ids", "n_tokens", "decoded"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary, n_tokens long, decoded string")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    encoded = encode_and_decode(spark.read.parquet(table_path(folder, "documents")))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
