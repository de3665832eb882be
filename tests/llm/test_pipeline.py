"""The corpus pipeline on made-up documents with missing and repeated ids, and without any."""

import os

import corpus_pipeline
import pytest
from shopstream.llm import near_duplicates

SCHEMA = "doc_id long, text string, n_chars int, component_id string"
WORDS = "the quick brown fox jumps over a lazy dog while many other animals watch it from behind tall green trees".split()


def text(k, words=60):
    return " ".join(WORDS[(i * i + k * (i + 3)) % len(WORDS)] + str((i * k) % 7) for i in range(words))


def good_and_bad():
    """Odd ids hold prose and even ones junk, as the labels say."""
    return [(k, text(k) if k % 2 else "%$ 0x" * 40 + str(k), 1, "x") for k in range(1, 9)]


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame([(k, k % 2) for k in range(1, 9)], "doc_id long, quality int").write.parquet(os.path.join(scratch, "labels.parquet"))
    return scratch


def test_near_duplicate_stage_keeps_one_row_of_each_group(spark, folder):
    rows = [(k, text(k), 1, "x") for k in (1, 2, 3)] + [(1, text(1), 1, "x"), (9, text(1) + " end", 1, "x"), (8, text(2), 1, "x")]
    rows += [(None, text(7), 1, None), (None, None, None, None), (5, None, None, None), (6, "", 0, "x")]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), folder)
    assert kept.columns == ["doc_id", "text", "n_chars", "component_id"]
    assert sorted((row["doc_id"] or 0) for row in kept.collect()) == [0, 0, 1, 2, 3, 5, 6]


def test_repeated_passages_are_cut_in_one_python_step(spark, folder, capsys):
    rows = [(1, text(1), 1, "x"), (2, text(1) + "\n" + text(2), 1, "x"), (3, text(1), 1, "x")]
    left = corpus_pipeline.drop_repeated_passages(spark, spark.createDataFrame(rows, SCHEMA), folder)
    capsys.readouterr()
    left.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert {row["doc_id"]: row["text"] for row in left.collect()} == {1: text(1), 2: text(2)}


def test_near_duplicates_hash_each_text_once_a_step(spark, capsys, monkeypatch):
    steps, keep = [], near_duplicates.checkpointed

    def noted(df):
        capsys.readouterr()
        df.explain()
        steps.append(capsys.readouterr().out.count("MapInArrow"))
        return keep(df)

    monkeypatch.setattr(near_duplicates, "checkpointed", noted)
    rows = [(1, text(1)), (2, text(1) + " end"), (3, text(3))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [row["component_id"] for row in found.orderBy("doc_id").collect()] == [1, 1, 3]
    assert max(steps) == 1 and sum(steps) == 2  # the sketches, then the full sets


def test_quality_stage_judges_rows_without_an_id(spark, folder):
    rows = good_and_bad() + [(None, text(5), 1, "x"), (20, text(3), 1, "x"), (20, text(3), 1, "x")]
    kept = corpus_pipeline.keep_good_quality(spark, spark.createDataFrame(rows, SCHEMA), folder).collect()
    assert [row["doc_id"] for row in kept].count(20) == 2 and None in [row["doc_id"] for row in kept]


def test_all_stages(spark, folder):
    rows = good_and_bad() + [(3, text(3), 1, "x"), (43, text(3) + " end", 1, "x"), (50, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    placed = [row["doc_id"] for row in corpus_pipeline.run(spark, folder).collect()]
    assert sorted(set(placed) - {50}) == [1, 3, 5, 7] and placed.count(3) == 1


def test_empty_table(spark, folder):
    spark.createDataFrame([], SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    assert corpus_pipeline.run(spark, folder).count() == 0
