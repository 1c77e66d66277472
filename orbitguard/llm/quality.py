"""Quality scores: kernel ridge regression on document statistics.

Random Fourier features stand in for a Gaussian kernel, so that the fit is a
linear one: each task sums its part of the normal equations, Spark adds the
parts, and the driver solves a system whose size does not depend on the data.
The raw scores are then calibrated by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitguard.llm.labelled import is_held_out
from orbitguard.llm.shingles import shingle_hashes, text_slices, word_hashes
from orbitguard.session import new_run_dir

FEATURES = 128      # random Fourier features
WIDTH = 3.0         # of the Gaussian kernel, in standard deviations of the statistics
RIDGE = 1e-3        # penalty per labelled row
BINS = 1000         # score bins that the calibration sees

_CLASSES = np.zeros((6, 256), np.int64)
_CLASSES[0, ord("A"):ord("Z") + 1] = 1
_CLASSES[1, ord("a"):ord("z") + 1] = 1
_CLASSES[2, ord("0"):ord("9") + 1] = 1
_CLASSES[3, [ord(c) for c in ".,;:?'\"-"]] = 1
_CLASSES[4, [ord(c) for c in "!#$%&()*+/<=>@[\\]^_`{|}~"]] = 1
_CLASSES[5, 0x80:] = 1
STATISTICS = 13


def _statistics(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of STATISTICS numbers per text; all zero for a text without words."""
    words, start, end, first = word_hashes(data, at)
    n, size = np.diff(first), np.maximum(np.diff(at), 1)

    def per_text(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[edges])

    shares = [per_text(c[data], at) / size for c in _CLASSES]
    some = np.maximum(n, 1)
    repeated = np.zeros(len(words), np.int64)
    repeated[1:] = words[1:] == words[:-1]
    lone = (end - start == 1) & ~(_CLASSES[0] + _CLASSES[1] + _CLASSES[2]).astype(bool)[data[start]]
    grams, begin = shingle_hashes(words, first)
    distinct = np.array([[len(np.unique(words[a:b])), len(np.unique(grams[c:d]))] for a, b, c, d in
                         zip(first[:-1], first[1:], begin[:-1], begin[1:], strict=True)]).reshape(-1, 2)
    lines = per_text(data == 10, at)
    out = np.stack([*shares, np.log1p(n), per_text(end - start, first) / some, per_text(repeated, first) / some,
                    per_text(lone, first) / some, distinct[:, 0] / some, distinct[:, 1] / np.maximum(np.diff(begin), 1), lines / some], 1)
    return out * (n > 0)[:, None]


def document_statistics(documents: DataFrame) -> DataFrame:
    """(doc_id, stats) of each whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, at in text_slices(batch.column(1)):
                stats = _statistics(data, at)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[a:b],
                    pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1, dtype=np.int32) * STATISTICS), pa.array(stats.ravel()))], names=["doc_id", "stats"])
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, stats array<double>")


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None      # raw scores and the calibrated ones at the same places
    score: np.ndarray | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(7)
        turn, shift = rng.normal(size=(STATISTICS, FEATURES)) / WIDTH, rng.uniform(0, 2 * np.pi, FEATURES)
        z = np.clip((stats - self.mean) / self.spread, -8, 8)
        return np.concatenate([np.cos(z @ turn + shift) * np.sqrt(2 / FEATURES), np.ones((len(z), 1))], 1)

    def predict(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.raw, self.score)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def isotonic(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``value`` by weighted squares (pooling of adjacent violators)."""
    pools: list[list[float]] = []
    for v, w in zip(value, weight, strict=True):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            b, a = pools.pop(), pools.pop()
            pools.append([(a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], a[2] + b[2]])
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on all rows (stats, label 0 or 1). Without any labelled row every text scores 0.5."""
    sums = labelled.select(*[f(F.col("stats")[i]) for i in range(STATISTICS) for f in (F.avg, F.stddev_pop)]).first()
    if sums[0] is None:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    model = QualityModel(np.array(sums[0::2]), np.maximum(np.array(sums[1::2]), 1e-6))
    size = FEATURES + 2

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = np.concatenate([model.features(_matrix(batch.column(0))), batch.column(1).to_numpy()[:, None]], 1)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["k", "v"])

    cells = labelled.select("stats", F.col("label").cast("double")).mapInArrow(equations, "k long, v double").groupBy("k").agg(F.sum("v")).collect()
    total = np.zeros(size * size)
    total[[c[0] for c in cells]] = [c[1] for c in cells]
    total = total.reshape(size, size)
    rows = total[-2, -2]
    model.weights = np.linalg.solve(total[:-1, :-1] + RIDGE * rows * np.eye(size - 1) / size, total[:-1, -1])

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.features(_matrix(batch.column(0))) @ model.weights
            yield pa.RecordBatch.from_arrays([pa.array(np.rint(np.clip(score, -1, 2) * BINS).astype(np.int64)), batch.column(1)], names=["bin", "label"])

    bins = labelled.select("stats", F.col("label").cast("double")).mapInArrow(raw, "bin long, label double").groupBy("bin").agg(F.avg("label"), F.count("*")).orderBy("bin").collect()
    at, mean, weight = (np.array(x, float) for x in zip(*bins, strict=True))
    flat = isotonic(mean, weight)
    slope = np.interp(at / BINS, [-1, 2], [0, 1])       # keeps the order of texts inside a flat part
    model.raw, model.score = at / BINS, np.clip(0.98 * flat + 0.02 * slope, 0, 1)
    return model


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document.

    The model learns from the labels of documents outside the held-out third
    only; null labels are left out. A null or empty text gets the score of a
    text without words. ``predicted`` is 1 from a score of 0.5.
    """
    spark = documents.sparkSession
    path = f"{new_run_dir(spark, 'quality')}/stats"
    document_statistics(documents).write.parquet(path)
    stats = spark.read.schema("doc_id long, stats array<double>").parquet(path)
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").alias("label")).where(F.col("label").isin(0, 1) & ~is_held_out(F.col("doc_id")))
    model = fit_quality(stats.join(known, "doc_id").select("stats", "label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.predict(_matrix(batch.column(1))))], names=["doc_id", "score"])

    return stats.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that the quality model accepts, with all their columns."""
    rejected = score_quality(documents, labels).where("predicted = 0").select("doc_id")
    return documents.join(rejected, "doc_id", "left_anti").select(*documents.columns)
