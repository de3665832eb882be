"""Materialised intermediate results in the cluster's shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from shopstream.streaming.workspace import new_run_dir, shared_root


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared folder of ``spark.checkpoint.dir``.

    Later steps read these files, so they survive the loss of any executor. Spark
    removes them when the result is no longer referenced, given
    ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet to a new folder of the shared folder, and read from there: column
    by column and compressed, for results that are wide or read more than once in parts."""
    path = os.path.join(new_run_dir(df.sparkSession, name), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
