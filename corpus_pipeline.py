"""Preparation of a document table for language-model training, stage by stage.

Low-quality documents go, then passages that an earlier document already has,
then all but one document of each group of near duplicates; what is left is packed
into training sequences. Each stage's result is written as Parquet to a new folder
in the cluster's shared folder and read again by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.near_duplicates import near_duplicates
from shopstream.llm.packing import pack_documents
from shopstream.llm.passages import remove_repeated_passages
from shopstream.llm.quality import fit_quality, good_quality
from shopstream.sources.landed import table_path
from shopstream.streaming.workspace import new_run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is at least 0.3, learnt from all labels of the
    labels table. Rows without a doc_id are judged too; repeated rows stay."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "quality")
    return good_quality(docs, fit_quality(docs, labels))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one has; a
    document of which nothing but white space is left goes."""
    cleaned = remove_repeated_passages(docs).where("n_lines_removed = 0 or trim(BOTH ' \\t\\n\\r' FROM text) <> ''")
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_lines_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast(kind))
    return cleaned.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest doc_id, of each group of near duplicates; of
    repeated rows of that doc_id one stays. Rows without a doc_id can't be told apart and stay."""
    kept = near_duplicates(docs).where("kept and doc_id is not null").groupBy("doc_id").count()
    once = docs.join(kept.where("count = 1"), "doc_id", "left_semi").select(*docs.columns)
    repeated = docs.join(kept.where("count > 1"), "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return once.unionByName(repeated).unionByName(docs.where("doc_id is null"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' places in training sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("repeated passages", drop_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table of `sf_dir`."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
