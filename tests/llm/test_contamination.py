"""Benchmark passages in documents, against a search of every window in every text."""

import random
import re

from shopstream.llm.contamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def searched(documents, items, window):
    windows = {}
    for item_id, text in items:
        words = WORD.findall((text or "").translate(LOWER))
        for k in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[k : k + window]), set()).add(item_id)
    rows = []
    for doc_id, text in documents:
        words, hit, found = WORD.findall((text or "").translate(LOWER)), set(), set()
        for length in {len(w) for w in windows}:
            for k in range(len(words) - length + 1):
                owners = windows.get(tuple(words[k : k + length]))
                if owners:
                    hit.update(range(k, k + length))
                    found |= owners
        rows.append((doc_id, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(rows, key=repr)


def compare(spark, documents, items, window=10):
    docs = spark.createDataFrame([(d, t, "x") for d, t in documents], "doc_id long, text string, n_words string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = find_contamination(docs, benchmark, window)
    assert found.columns == ["doc_id", "n_words", "n_hit", "item_ids"]
    assert sorted((tuple(row) for row in found.collect()), key=repr) == searched(documents, items, window)


def test_random_texts_over_few_words(spark):
    draw = random.Random(4)

    def text(most):
        return " ".join(draw.choice(["a", "B", "é", "d9", "É", "the"]) for _ in range(draw.randrange(most)))

    items = [(k, text(14)) for k in range(12)]
    documents = [(k, text(80)) for k in range(150)]
    documents += [(500 + k, "start " + items[k][1] + ", " + items[-k][1]) for k in range(10)]
    compare(spark, documents, items, window=4)


def test_odd_rows(spark):
    passage = "One two, three four five six SEVEN eight nine ten eleven"
    items = [(1, passage), (1, passage), (2, passage + " twelve"), (None, "lonely words of an item without any id, ten of them"), (3, None), (4, ""), (5, "Hello!"), (6, "good bye")]
    documents = [
        (1, "x " + passage.lower() + " y " + passage),
        (1, "same id, other text: hello"),
        (2, passage),
        (2, passage),
        (None, "hello hello good-bye"),
        (None, None),
        (4, None),
        (5, ""),
        (6, "?!"),
        (7, "lonely words of an item without any id, ten of them"),
        (8, ("filler " * 3000) + passage + (" filler" * 3000)),
        (9, "one two three four five six seven eight nine"),
    ]
    compare(spark, documents, items)


def test_empty_tables(spark):
    compare(spark, [], [(1, "a b c")])
    compare(spark, [(1, "a b c")], [])
    compare(spark, [(1, "a b c")], [(1, None)])
