"""Removal of passages that repeat across documents, line by line.

Rolling over a text's lines, each line starts a run, and each ends one, of the
fewest lines that hold a set number of words. Runs depend on their own lines alone,
so a repeated passage gives the same runs wherever it stands. Every run but its
first occurrence is removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.scratch import checkpointed
from shopstream.sources.landed import table_path

RUNS = "doc_id long, first int, last int, digest binary"


def remove_repeated_passages(documents: DataFrame, words: int = 50) -> DataFrame:
    """`documents` with repeated passages of at least `words` words taken out of `text`.

    documents: needs `doc_id` and `text`; other columns stay, but for columns named
    n_lines_removed and n_words_removed, which are replaced. Of a passage's
    occurrences the one in the smallest doc_id, and there the earliest, stays. Lines
    are compared byte for byte by 128-bit digests. A passage of fewer words stays
    everywhere, and so do null and empty texts. Repeated rows count as one document;
    a row without a doc_id is left as it is.
    """
    keyed = documents.withColumn("doc_id", F.col("doc_id").cast("long"))
    runs = checkpointed(_runs(keyed.where("doc_id is not null").select("doc_id", "text"), words))
    firsts = runs.groupBy("digest").agg(F.min(F.struct("doc_id", "first")).alias("kept"), F.count("*").alias("uses")).where("uses > 1")
    repeats = runs.join(firsts, "digest").where("struct(doc_id, first) <> kept")
    cuts = repeats.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("cuts"))
    return _without(keyed.drop("n_lines_removed", "n_words_removed"), cuts)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages of 50 words or more that stand in an earlier one."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    return remove_repeated_passages(documents.select("doc_id", "text"))


def line_runs(counts: np.ndarray, words: int) -> set[tuple[int, int]]:
    """First and last line of the shortest runs of `words` words from each line, forwards and backwards."""
    sums = np.concatenate(([0], np.cumsum(counts)))
    lines = np.arange(len(counts))
    lasts = np.searchsorted(sums, sums[:-1] + words, side="left") - 1
    firsts = np.searchsorted(sums, sums[1:] - words, side="right") - 1
    found = {(a, b) for a, b in zip(lines.tolist(), lasts.tolist()) if b < len(counts) and counts[a]}
    found.update((a, b) for a, b in zip(firsts.tolist(), lines.tolist()) if a >= 0 and counts[b])
    return found


def _runs(texts: DataFrame, words: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("doc_id").to_pylist()
            rows: list[tuple] = []
            for key, text in zip(keys, batch.column("text")):
                lines = (text.as_py() or "").encode().split(b"\n")
                for first, last in line_runs(np.array([len(x.split()) for x in lines]), words):
                    digest = hashlib.blake2b(b"\n".join(lines[first : last + 1]), digest_size=16).digest()
                    rows.append((key, first, last, digest))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                    names=["doc_id", "first", "last", "digest"],
                )

    return texts.mapInArrow(find, RUNS).distinct()


def _without(documents: DataFrame, cuts: DataFrame) -> DataFrame:
    """Texts without the lines of their cuts, with the numbers of lines and words removed."""
    cuts = cuts.withColumnRenamed("doc_id", "_cut_id").withColumnRenamed("cuts", "_cuts")
    joined = documents.join(cuts, F.col("doc_id") == F.col("_cut_id"), "left")

    @F.pandas_udf("text string, lines int, words int")
    def cut(texts, found):
        import pandas as pd

        rows = []
        for text, spans in zip(texts, found):
            if spans is None or text is None:
                rows.append((text, 0, 0))
                continue
            lines = text.split("\n")
            gone = np.zeros(len(lines) + 1, dtype=np.int64)
            for span in spans:
                gone[span["first"]] += 1
                gone[span["last"] + 1] -= 1
            gone = np.cumsum(gone)[:-1] > 0
            removed = [line for line, out in zip(lines, gone) if out]
            left = [line for line, out in zip(lines, gone) if not out]
            rows.append(("\n".join(left), len(removed), sum(len(line.encode().split()) for line in removed)))
        return pd.DataFrame(rows, columns=["text", "lines", "words"])

    # Declared non-deterministic so that a later filter on the result isn't moved below it:
    # texts would be cut twice, by two Python workers for each task.
    cut = cut.asNondeterministic()
    columns = [c for c in documents.columns if c != "text"]
    # one pass over the joined texts: taking the two kinds of rows apart would shuffle them twice
    changed = joined.withColumn("_new", cut("text", "_cuts")).select(
        *columns, F.col("_new.text").alias("text"), F.col("_new.lines").alias("n_lines_removed"), F.col("_new.words").alias("n_words_removed")
    )
    return changed.select(*documents.columns, "n_lines_removed", "n_words_removed")
