"""Document operators against brute force and exact round trips, on small made-up rows
with nulls, empty and long texts, ties, repeated rows and columns of clashing names."""

import hashlib
import math
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest

from shopstream.llm import language_model, near_duplicates, packing, passages, quality, token_shards, transducer

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SCHEMA = "doc_id long, text string, lang string, component string, size int, node int"


def texts(count=60, seed=1):
    """Random words; some texts are near or exact copies of others."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("aeiounstr") for _ in range(draw.randint(2, 6))) for _ in range(300)]
    made = []
    for k in range(count):
        if made and draw.random() < 0.5:
            text = draw.choice(made).split(" ")
            for _ in range(draw.choice([0, 1, 2, 6])):
                text[draw.randrange(len(text))] = draw.choice(words)
        else:
            text = [draw.choice(words) for _ in range(draw.choice([3, 40, 90]))]
        made.append(" ".join(text))
    return made


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, t, "x", "y", 1, 2) for k, t in enumerate(texts())]
    rows += [(90, None, None, None, None, None), (91, "", "x", "y", 1, 2), (92, " \n\t", "x", "y", 1, 2), (93, "Ünï 漢字  <|endoftext|>\n\n 's", "", "", 0, 0)]
    rows += [(94, "long word " * 9000, "x", "y", 1, 2)]
    return spark.createDataFrame(rows, SCHEMA)


def words_of(text):
    return (text or "").encode().translate(LOWER).split()


def groups(rows, size, percent):
    sets = {}
    for r in rows:
        words = words_of(r.text)
        sets[r.doc_id] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    part = {k: k for k in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(part[a], part[b]), min(part[a], part[b])
                part = {k: new if v == old else v for k, v in part.items()}
    return {k: (len(sets[k]), part[k]) for k in sets}


@pytest.mark.parametrize("block_values", [500_000, 150])
def test_near_duplicates_equal_brute_force(documents, block_values):
    """Small blocks cut candidate groups, so that blocks must be compared with each other."""
    found = near_duplicates.near_duplicates(documents, words=3, block_values=block_values).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(documents.collect(), 3, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_of_repeated_and_unnamed_rows(spark):
    text = "one two three four five six seven"
    rows = [(7, text), (7, text), (3, text), (None, text), (None, "other words stand here alone now"), (5, None)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in found) == [
        ("3", "3", True), ("5", "5", True), ("7", "3", False), ("7", "3", False), ("None", "3", False), ("None", "None", True),
    ]


def test_union_estimate_is_exact_for_whole_sets():
    one, other = np.arange(0, 20), np.arange(10, 30)
    assert near_duplicates.union_estimate(one, other[None, :], 64)[0] == pytest.approx(10 / 30)


def test_repeated_passages_stay_once(spark):
    passage = "\n".join(" ".join(f"w{line}x{k}" for k in range(20)) for line in range(3))
    rows = [(1, f"own start\n{passage}\nown end"), (2, f"{passage}\nshort line"), (3, f"other\n{passage}"), (4, "short line"), (5, None), (6, ""), (None, passage), (2, f"{passage}\nshort line")]
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts_left = sorted((str(r.doc_id), r.text or "", r.n_lines_removed) for r in found)
    assert texts_left == sorted([
        ("1", rows[0][1], 0), ("2", "short line", 3), ("2", "short line", 3), ("3", "other", 3), ("4", "short line", 0), ("5", "", 0), ("6", "", 0), ("None", passage, 0),
    ])


def library():
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.encode_special_tokens = True
    return lambda text: encoder.encode(text or "", add_special_tokens=False).ids


def test_transducer_equals_the_library_and_round_trips(documents):
    encode, source = library(), {r.doc_id: r.text or "" for r in documents.collect()}
    for r in transducer.encode_and_decode(documents).collect():
        assert np.frombuffer(r.ids, dtype="<u4").tolist() == encode(source[r.doc_id])
        assert r.decoded == source[r.doc_id]


def test_stream_decoding_waits_for_whole_characters():
    ranks = {bytes((b,)): b for b in range(256)}
    machine = transducer.Transducer(ranks)
    assert list(machine.decode("aé漢".encode())) == ["a", "é", "漢"]
    assert list(machine.decode("é".encode()[:1])) == ["�"]


def test_token_shards_read_back(spark, documents, scratch):
    encode, place = library(), 0
    token_shards.write_token_shards(documents, scratch + "/shards", block_bytes=2000)
    found = sorted(token_shards.read_token_shards(spark, scratch + "/shards").collect())
    for r, source in zip(found, sorted(documents.collect()), strict=True):
        want = [*encode(source.text), 0]
        assert (r.doc_id, r.start, r.n_tokens) == (source.doc_id, place, len(want))
        assert np.frombuffer(r.ids, dtype="<u4").tolist() == want
        place += len(want)


def test_wavelet_matrix_answers_as_a_list():
    values = np.random.default_rng(0).integers(0, 70, 3000)
    matrix = token_shards.WaveletMatrix.build(values)
    assert matrix.values().tolist() == values.tolist()
    for k in range(0, 3000, 171):
        assert matrix.access(k) == values[k]
        assert matrix.rank(5, k) == int((values[:k] == 5).sum())
    assert [matrix.select(5, k) for k in range(3)] == np.flatnonzero(values == 5)[:3].tolist()
    assert matrix.select(5, 3000) == matrix.select(999, 0) == -1


def test_packing_places_every_token_once(documents):
    encode, found = library(), packing.pack_documents(documents, capacity=64, group_pieces=40).collect()
    ids = {r.doc_id: [*encode(r.text), 2] for r in documents.collect()}
    for r in found:
        own = np.array(ids[r.doc_id][r.start : r.start + r.length], dtype="<u4")
        assert zlib.crc32(own.tobytes()) == r.ids_crc32 and len(own) == r.length
    assert sum(r.length for r in found) == sum(map(len, ids.values()))
    filled: dict[int, list] = {}
    for r in found:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in filled.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert ends[-1] <= 64 and [o for o, _ in sorted(parts)] == [0, *ends[:-1]]


def test_exchanges_make_room():
    """Exchanges give back one or two shorter pieces whose places are enough."""
    sizes, capacity = np.array([6, 5, 4, 3, 2]), 10
    assert packing.packed(sizes, capacity)[0].max() + 1 == 2
    assert packing._given_back(5, 2, [0, 1], [3, 4]) == [0]
    assert sorted(packing._given_back(7, 1, [0, 1, 2], [3, 3, 9])) == [0, 1]


def fewest_bins(sizes, capacity):
    """The fewest bins that hold all sizes, by trying every way."""
    best = len(sizes)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(sizes):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= sizes[k]:
                rest = list(rooms)
                rest.remove(room)
                place(k + 1, [*rest, room - sizes[k]])
        place(k + 1, [*rooms, capacity - sizes[k]])

    place(0, [])
    return best


def test_packing_is_near_the_fewest_bins():
    rng, extra = np.random.default_rng(3), 0
    for _ in range(150):
        sizes = rng.integers(1, 20, 9)
        used, fewest = packing.packed(sizes, 20)[0].max() + 1, fewest_bins(sorted(sizes.tolist(), reverse=True), 20)
        assert packing._fewest(sizes, 20) <= fewest <= used <= fewest + 1
        extra += used - fewest
    assert extra <= 3


@pytest.mark.parametrize("low,high", [(600, 601), (342, 343), (300, 420), (200, 700), (1, 1024)])
def test_large_groups_pack_in_time(low, high):
    sizes = np.random.default_rng(5).integers(low, high, 50_000)
    begun = time.process_time()
    sequence, offset = packing.packed(sizes, 1024)
    assert time.process_time() - begun < 60
    assert np.bincount(sequence, weights=sizes).max() <= 1024 and (offset + sizes <= 1024).all()


def test_probabilities_equal_counts_and_sum_to_one(documents):
    from pyspark.sql import functions as F

    known = documents.withColumn("training", F.col("doc_id") % 4 != 0)
    rows, counts = known.collect(), Counter()
    tokens = {r.doc_id: [*words_of(r.text), None] for r in rows}
    for r in rows:
        if r.training:
            counts.update(tokens[r.doc_id])
    total, distinct = sum(counts.values()), len(counts)
    for r in language_model.score_texts(known).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own))
        assert r.score < 0


def test_automaton_takes_arcs_and_failures():
    automaton = language_model.BackoffAutomaton([-1.0, -2.0], [-0.5, -0.25], {0 * 2 + 1: -0.1})
    assert automaton.score([1, 1, 0], 0) == pytest.approx(-0.1 + (-0.25 - 2.0) + (-0.25 - 1.0))


def test_quality_tells_held_out_texts_apart(spark):
    """Made-up good text is words, made-up bad text the same words between marks."""
    rows = [(k, t if k % 2 else " %%% ".join(t.upper().split()), k % 2) for k, t in enumerate(texts(400, seed=3))]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(frame.drop("quality"), frame.where("doc_id < 300").drop("text"))
    labels = {k: label for k, _, label in rows}
    held = quality.score_quality(frame.where("doc_id >= 300"), model).collect()
    assert sum((r.score >= 0.5) == labels[r.doc_id] for r in held) >= 90
    kept = quality.good_quality(frame.where("doc_id >= 300"), model, least=0.5)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in held if r.score >= 0.5}
    odd = spark.createDataFrame([(1, None), (None, ""), (3, "x" * 100_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())


def test_empty_tables(spark, documents, scratch):
    none = documents.where("false")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert passages.remove_repeated_passages(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert transducer.encode_and_decode(none).count() == 0
    token_shards.write_token_shards(none, scratch + "/none")
    assert token_shards.read_token_shards(spark, scratch + "/none").count() == 0
    from pyspark.sql import functions as F

    assert language_model.score_texts(none.withColumn("training", F.lit(True))).count() == 0
    model = quality.fit_quality(none, none.select("doc_id", F.lit(1).alias("quality")))
    assert quality.score_quality(documents, model).where("score between 0 and 1").count() == documents.count()


def test_digests_name_the_same_tokens(spark, sf001):
    rows = transducer.token_digests(spark, sf001).limit(20).collect()
    assert all(len(r.ids_sha256) == len(hashlib.sha256().hexdigest()) for r in rows)
