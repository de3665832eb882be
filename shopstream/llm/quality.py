"""Text quality by compression: how much better a text compresses with a dictionary
built from good text than with one built from bad text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.wordhash import joined
from shopstream.sources.landed import table_path

#: Bytes compressed at once; small enough for the dictionary to matter throughout a text.
CHUNK = 4096
LEVEL = 1


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the weights of a logistic curve over `size_features`."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def fit_quality(
    documents: DataFrame, labels: DataFrame, pieces: int = 6_000, calibration_rows: int = 20_000, dictionary_bytes: int = 1 << 17
) -> QualityModel:
    """Fit on the texts of `documents` (doc_id, text) that `labels` (doc_id, quality 1 or 0) marks.

    Bounded samples, chosen by a hash of doc_id, serve to fit: about `pieces` pieces
    of text of each class for its dictionary, and about `calibration_rows` other rows for the
    curve. Rows without a label or text are left out. With one class only, every text
    scores that class's share. Only lengths and sampled text are joined with the labels.
    """
    labels = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    rows = documents.where("text is not null").select("doc_id", "text", F.xxhash64("doc_id", F.lit("quality")).alias("draw"))
    half = CHUNK // 2
    sizes = rows.select("doc_id", "draw", F.expr(f"length(text) div {half} + 1").alias("pieces")).join(labels, "doc_id")
    totals = sizes.groupBy("quality").agg(
        F.sum(F.when(F.expr("draw % 2 = 0"), F.col("pieces"))).alias("pieces"), F.count_if(F.expr("draw % 2 <> 0")).alias("others")
    )
    totals = {row["quality"]: row for row in totals.collect()}
    cut = F.expr(f"transform(sequence(0, cast(length(text) div {half} as int)), k -> substr(text, k * {half} + 1, {half}))")
    parts = rows.where("draw % 2 = 0").select("doc_id", "draw", F.posexplode(cut).alias("place", "part"))
    parts = parts.select("doc_id", "part", F.xxhash64("draw", "place").alias("draw"))
    fewest = min((row["pieces"] or 0 for row in totals.values()), default=0)
    drawn = [(F.col("quality") == q) & _share(F.col("draw"), pieces, row["pieces"] or 0) for q, row in totals.items()]
    drawn = parts.where(_share(F.col("draw"), pieces, fewest)).join(labels, "doc_id").where(reduce(or_, drawn, F.lit(False)))
    drawn = drawn.select("quality", "draw", "part").collect()
    dictionaries = [
        _dictionary([row.part.encode() for row in sorted(drawn) if row.quality == quality and row.part], dictionary_bytes) for quality in (1, 0)
    ]
    model = QualityModel(*dictionaries, weights=())
    others = _share(F.xxhash64("draw"), calibration_rows, sum(row["others"] for row in totals.values()))
    sample = rows.where("draw % 2 <> 0").where(others).join(labels, "doc_id")
    measured = _map_features(sample.select(F.col("quality").cast("long").alias("doc_id"), "text"), model).collect()
    features = np.array([row.features for row in measured]).reshape(len(measured), FEATURES)
    return QualityModel(*dictionaries, weights=_logistic(features, np.array([row.doc_id for row in measured], dtype=float)))


def _share(draw: Column, wanted: float, total: int) -> Column:
    """True for about `wanted` of `total` rows, by a hash."""
    return F.pmod(draw, F.lit(1_000_003)) < 1_000_003 * min(1.0, wanted / max(total, 1))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: good quality likelier) of every whole text; null
    counts as empty. One row for each input row."""
    scored = _map_features(documents.select(F.col("doc_id").cast("long"), "text"), model)
    return scored.select("doc_id", _curve(model, F.col("features")).alias("score"))


def good_quality(documents: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """The rows of `documents` whose text scores `least` or more, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast((model.good, model.bad))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_features(pa.array(texts, pa.string(), from_pandas=True), shared.value)))

    return documents.where(_curve(model, features("text")) >= least)


def _curve(model: QualityModel, features: Column) -> Column:
    total = sum((F.lit(float(w)) * features[k] for k, w in enumerate(model.weights)), F.lit(0.0))
    return 1 / (1 + F.exp(-total))


#: Numbers that the curve weighs.
FEATURES = 3


def size_features(good: np.ndarray, bad: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """A constant, the normalised difference of the compressed sizes, and the same held
    back for short texts, whose sizes say less."""
    difference = 100 * (bad - good) / np.maximum(bad + good, 1)
    return np.stack([np.ones(len(raw)), difference, difference / np.sqrt(1 + raw / 256)], axis=1)


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or with too few samples their text itself."""
    try:
        return zstandard.train_dictionary(min(size, max(1024, sum(map(len, samples)) // 8)), samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if len(dictionary) >= 8 else None
    if data is not None:
        data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def _features(texts: pa.Array, dictionaries: tuple[bytes, bytes]) -> np.ndarray:
    """`size_features` of whole texts; null counts as empty."""
    compressors = [_compressor(d) for d in dictionaries]
    raw, offsets = joined(texts)
    data = memoryview(raw)
    sizes = np.zeros((2, len(texts)))
    for k in range(len(texts)):
        for start in range(offsets[k], offsets[k + 1], CHUNK):
            chunk = data[start : min(start + CHUNK, offsets[k + 1])]
            for which, compressor in enumerate(compressors):
                sizes[which, k] += len(compressor.compress(chunk))
    return size_features(sizes[0], sizes[1], np.diff(offsets))


def _map_features(texts: DataFrame, model: QualityModel) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast((model.good, model.bad))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = _features(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(list(features), pa.list_(pa.float64()))], names=["doc_id", "features"]
            )

    return texts.mapInArrow(measure, "doc_id long, features array<double>")


def _logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3) -> tuple[float, ...]:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(FEATURES)
    if len(labels):
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        weights[0] = np.log(share / (1 - share))
    if len(np.unique(labels)) < 2:
        return tuple(weights)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - chance) - ridge * weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + ridge * np.eye(FEATURES)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(weights.tolist())


def held_out(folds: int, fold: int = 0) -> Column:
    """True for the rows kept apart from training: CRC-32 of doc_id's digits modulo `folds` is `fold`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the whole document table, learnt from four fifths of the labels."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels")).select("doc_id", "quality")
    model = fit_quality(documents, labels.where(~held_out(5)))
    return score_quality(documents, model).select(
        "doc_id", held_out(5).alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted")
    )
