"""Token ids of whole texts by a byte-level BPE vocabulary.

The vocabulary's split pattern starts a new piece at each space that a non-space
follows, and wherever letters, digits and marks meet, so the ids of a text are those
of its words, each with the space before it, and of the marks between them. Words are
found and hashed with array operations, and each distinct word is encoded once and
remembered.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np

from shopstream.llm.wordhash import span_hashes

VOCABULARY = "byte_bpe_50k.json"

#: Words whose ids a Python worker remembers before it forgets those not seen lately; it
#: holds at most twice as many.
REMEMBERED = 100_000

#: Bytes after a space that may be, or start, more white space: no cut is made there.
_MAYBE_SPACE = np.isin(np.arange(256), [*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3])


def _kinds_that_part() -> tuple[np.ndarray, np.ndarray]:
    """The kind of each byte, and by 8 * kind + next kind whether a piece ends between the two.

    Kinds: 1 ASCII letters, 2 digits, 3 marks, 4 the apostrophe, which may start a
    piece with the letters after it, 5 the line feed, 0 all else, where nothing is known.
    """
    kinds = np.zeros(256, dtype=np.uint8)
    for byte in range(0x21, 0x7F):
        kinds[byte] = 1 if chr(byte).isalpha() else 2 if chr(byte).isdigit() else 3
    kinds[ord("'")], kinds[ord("\n")] = 4, 5
    parts = np.zeros(64, dtype=bool)
    for before, after in ((1, 2), (1, 3), (1, 4), (1, 5), (2, 1), (2, 3), (2, 4), (2, 5), (3, 1), (3, 2), (3, 5), (4, 2), (4, 5)):
        parts[8 * before + after] = True
    return kinds, parts


_KINDS, _PARTS = _kinds_that_part()
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def read_vocabulary(folder: str | None, name: str = VOCABULARY) -> bytes:
    """A vocabulary file in `folder`, or in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _letters_of_bytes() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters stand for themselves, other bytes for those from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(0x100 + k) for k, b in enumerate(others)}


class WordwiseEncoder:
    """Ids of whole texts from the ids of their words.

    encode_words: ids, as little-endian unsigned 32-bit integers, of each of many words.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]]):
        self._encode_words = encode_words
        self._known: dict[int, bytes] = {}
        self._older: dict[int, bytes] = {}

    def __call__(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts joined in `raw`, and the n + 1 offsets of each text's ids."""
        if not len(raw):
            return np.zeros(0, dtype="<u4"), np.zeros(len(offsets), dtype=np.int64)
        cut = np.zeros(len(raw) + 1, dtype=bool)
        np.logical_and(raw[:-1] == 0x20, ~_MAYBE_SPACE[raw[1:]], out=cut[: len(raw) - 1])
        kinds = _KINDS[raw]
        cut[1:-1] |= _PARTS[kinds[:-1] << 3 | kinds[1:]]
        # a line feed between two visible characters is a piece of its own
        cut[2:-1] |= (kinds[1:-1] == 5) & cut[1:-2] & (kinds[2:] > 0) & (kinds[2:] < 5)
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        hashes, places, inverse = np.unique(span_hashes(_VALUES[raw], starts, ends), return_index=True, return_inverse=True)
        words = self._ids(hashes.tolist(), raw, starts[places].tolist(), ends[places].tolist())
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) // 4
        pool = np.frombuffer(b"".join(words), dtype="<u4")
        firsts = np.cumsum(sizes) - sizes
        lengths = sizes[inverse]
        after = np.cumsum(lengths)
        ids = pool[np.repeat(firsts[inverse] - (after - lengths), lengths) + np.arange(after[-1])]
        return ids, np.concatenate(([0], after))[np.searchsorted(starts, offsets)]

    def _ids(self, hashes: list[int], raw: np.ndarray, starts: list[int], ends: list[int]) -> list[bytes]:
        if len(self._known) > REMEMBERED:
            self._older, self._known = self._known, {}
        known, older = self._known, self._older
        new = []
        for k, h in enumerate(hashes):
            if h not in known:
                if h in older:
                    known[h] = older[h]
                else:
                    new.append(k)
        if new:
            data = raw.tobytes()
            known.update(zip((hashes[k] for k in new), self._encode_words([data[starts[k] : ends[k]].decode() for k in new])))
        return [known[h] for h in hashes]


@lru_cache(maxsize=1)
def encoder(vocabulary: bytes) -> WordwiseEncoder:
    """The encoder of a Python worker, by the tokenizers library without special tokens."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    library = Tokenizer.from_str(vocabulary.decode())
    library.encode_special_tokens = True

    letters = str.maketrans(_letters_of_bytes())
    space = letters[ord(" ")]
    merge = library.model.tokenize

    def encode_word(word: str) -> bytes:
        if not word.removeprefix(" ").isalpha():
            return array("I", library.encode(word, add_special_tokens=False).ids).tobytes()
        # letters with or without a space before them are one piece
        text = word.replace(" ", space) if word.isascii() else word.encode().decode("latin-1").translate(letters)
        return array("I", [t.id for t in merge(text)]).tobytes()

    return WordwiseEncoder(lambda words: [encode_word(w) for w in words])
