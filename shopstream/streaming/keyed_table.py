"""A durable table of one row per key that micro-batches of a stream keep up to date.

Each batch adds only the rows that it changes. Every ``COMPACT_EVERY`` batches the newest
row of each key goes into a new base, so a read takes one base and few changes. Folders are
used in turn, and writing one replaces what it held, so old versions take no room for long:

* ``<path>/changes/turn=N``  rows changed by one batch
* ``<path>/base/turn=N``     newest rows of all keys up to one batch

Rows carry the batch that wrote them. A batch that runs again after a stop sees the table
as it was before its first run, and replaces its own rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

#: Batches between two bases.
COMPACT_EVERY = 16

_PLACE = StructType([StructField("batch_id", LongType()), StructField("bucket", IntegerType()), StructField("turn", IntegerType())])


@dataclass(frozen=True)
class KeyedTable:
    """``keys`` name a row; ``schema`` (DDL or a struct) lists all its columns. Rows are
    sorted by one of ``buckets`` hashes of their key, so that a batch with few keys skips most of them."""

    path: str
    schema: str | StructType
    keys: tuple[str, ...]
    buckets: int = 256

    def before(self, spark: SparkSession, batch_id: int, touched: DataFrame | None = None) -> DataFrame:
        """The newest row of each key that batches before ``batch_id`` wrote; only of the
        keys in ``touched``, if given."""
        rows = self._rows(spark, batch_id // COMPACT_EVERY * COMPACT_EVERY - 1, batch_id)
        if touched is None:
            return self._newest(rows)
        buckets = [row[0] for row in touched.select(self._bucket()).distinct().collect()]
        wanted = touched.select(*[F.col(key).alias(f"_{key}") for key in self.keys]).distinct()
        return self._newest(rows.where(F.col("bucket").isin(buckets))).join(wanted, self.same_keys("", "_"), "left_semi")

    def same_keys(self, left: str, right: str) -> list[Column]:
        """Join condition on the key columns, with these prefixes; nulls are equal."""
        return [F.col(left + key).eqNullSafe(F.col(right + key)) for key in self.keys]

    def current(self, spark: SparkSession) -> DataFrame:
        """The newest row of each key over all batches."""
        newest = self._stored(spark, "changes", None).agg(F.max("batch_id")).first()[0]
        return self.before(spark, 0 if newest is None else newest + 1)

    def put(self, rows: DataFrame, batch_id: int) -> None:
        """Store one row for each changed key; a key's earlier row is replaced."""
        self._write(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), "changes", batch_id % (2 * COMPACT_EVERY))
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            newest = self._newest(self._rows(rows.sparkSession, batch_id - COMPACT_EVERY, batch_id + 1))
            self._write(newest.withColumn("batch_id", F.lit(batch_id).cast("long")), "base", batch_id // COMPACT_EVERY % 2)

    def _rows(self, spark: SparkSession, last: int, end: int) -> DataFrame:
        """The base written at batch ``last`` (none if below 0) and all changes after it, before batch ``end``."""
        turns = [batch % (2 * COMPACT_EVERY) for batch in range(last + 1, end)]
        rows = self._stored(spark, "changes", turns).where((F.col("batch_id") > last) & (F.col("batch_id") < end))
        if last < 0:
            return rows
        return rows.unionByName(self._stored(spark, "base", [last // COMPACT_EVERY % 2]).where(F.col("batch_id") == last))

    def _columns(self) -> StructType:
        return self.schema if isinstance(self.schema, StructType) else StructType.fromDDL(self.schema)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int").alias("bucket")

    def _newest(self, rows: DataFrame) -> DataFrame:
        names = self._columns().names
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*names), "batch_id").alias("row"))
        return newest.select("row.*")

    def _write(self, rows: DataFrame, part: str, turn: int) -> None:
        rows = rows.select(*self._columns().names, "batch_id", self._bucket())
        rows = rows.repartition("bucket").sortWithinPartitions("bucket")  # few files for few rows, and row groups of near buckets
        rows.write.mode("overwrite").parquet(os.path.join(self.path, part, f"turn={turn}"))

    def _stored(self, spark: SparkSession, part: str, turns: list[int] | None) -> DataFrame:
        """Rows in the folders of these turns, or in all. Others may be replaced while this is read."""
        schema = StructType([*self._columns().fields, *_PLACE.fields])
        try:
            rows = spark.read.schema(schema).parquet(os.path.join(self.path, part))
        except Exception as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            return spark.createDataFrame([], schema)
        return rows if turns is None else rows.where(F.col("turn").isin(turns))
