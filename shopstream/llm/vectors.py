"""Vectors as Spark arrays and as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and embedding (array<double>) of the vectors that have a direction.

    Left out are vectors that are null or zero, hold null or non-finite components, have
    no vec_id, or have another number of dimensions than most (the larger on a tie).
    """
    vectors = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('inf')) and exists(embedding, x -> x <> 0)"
    )
    most = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return vectors.where(F.size("embedding") == (most["size"] if most else 0))


def matrix(column: pd.Series) -> np.ndarray:
    """The arrays of a column as rows of a matrix."""
    return np.stack(column.to_numpy()).astype(np.float64)


def directions(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaled by their largest component first, so none overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sampled(vectors: DataFrame, rows: int) -> pd.DataFrame:
    """Up to `rows` vectors, chosen by a hash of vec_id, on the driver."""
    draw = F.xxhash64("vec_id")
    # a share first, so that the tasks together return little more than is wanted
    most = 1_000_003 * min(1.0, 1.2 * rows / max(vectors.count(), 1))
    return vectors.where(F.pmod(draw, F.lit(1_000_003)) <= most).orderBy(draw, "vec_id").limit(rows).toPandas()
