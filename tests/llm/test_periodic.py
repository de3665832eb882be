"""Periodic runs, against a comparison of every word with those q words later for every q."""

import random
import re

from shopstream.llm.periodic import collapse_periodic_runs, run_digests


def compared(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(12, 2 * period):
                runs.setdefault((start, length), period)
            start = end + 1
    repeats = {k for (start, length), period in runs.items() for k in range(start + period, start + length)}
    return sorted((*run, period) for run, period in runs.items()), " ".join(w for k, w in enumerate(words) if k not in repeats)


def check(spark, texts):
    rows = [(k, text, "x") for k, text in enumerate(texts)]
    found = collapse_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert sorted(row["doc_id"] for row in found) == list(range(len(texts)))
    for row in found:
        assert ([tuple(run) for run in row["runs"]], row["text"]) == compared(texts[row["doc_id"]])


def test_random_texts(spark):
    draw = random.Random(8)
    texts = []
    for _ in range(800):
        words = [draw.choice("abcdefABé"[: draw.choice([1, 2, 3, 9])]) for _ in range(draw.choice([1, 11, 12, 13, 40, 90]))]
        if draw.random() < 0.5:
            start, period = draw.randrange(len(words)), draw.randrange(1, 9)
            words = [words[i] if i < start else words[min(start + (i - start) % period, len(words) - 1)] for i in range(len(words))]
        texts.append("".join(draw.choice(["", " ", "\n"]) + word + draw.choice([" ", "\t", "  "]) for word in words))
    check(spark, texts)


def test_odd_texts(spark):
    line = "one line that comes again and again in this text\n"
    check(spark, [None, "", " \n", "a", line * 5, line * 2, "a b " * 6, "A b a b " * 3, line + "x " + line + "y " + line, "b " + "a " * 13 + "b"])


def test_long_text(spark):
    draw = random.Random(5)
    words = [str(draw.randrange(5000)) for _ in range(60_000)]
    text = " ".join([*words, *words[-20_000:] * 2, "end"])
    row = collapse_periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(run) for run in row["runs"]] == [(40_000, 60_000, 20_000)]
    assert row["text"] == " ".join([*words, "end"])


def test_digests(spark):
    table = spark.createDataFrame([(1, "x " + "a b " * 7), (2, "plain"), (None, None)], "doc_id long, text string")
    rows = {row["doc_id"]: row for row in run_digests(table).collect()}
    assert tuple(rows[1])[1:6] == (1, 1, 14, 2, 7000)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None)
    assert rows[None]["runs_sha256"] == rows[None]["collapsed_sha256"] == rows[2]["runs_sha256"]
    assert run_digests(table.limit(0)).count() == 0
