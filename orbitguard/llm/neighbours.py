"""Approximate nearest neighbours with an inverted multi-index.

Both halves of the vectors have a codebook of their own; a pair of codewords is
a cell. For a query, cells are visited in order of the summed distances to
their two codewords until enough vectors were met, and these are ranked by
exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

SAMPLE = 20_000      # vectors that the codebooks are fitted on
CANDIDATES = 4_000   # vectors that a query is compared with, at least
SHARE = 0.6          # of all vectors that a query is compared with, at least: near vectors in many dimensions lie in many cells
CELL_ROWS = 50       # vectors in a cell, at least, on average
CODEWORDS = 16       # most codewords of a half: a query's partial results grow with the cells it visits, so their number is bounded
BLOCK = 4_096        # vectors of one cell that one task holds


def _codebook(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means of the rows of ``x``."""
    rng = np.random.default_rng(11)
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        near = _nearest(x, centres)
        n = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x**2).sum(1)[:, None] - 2 * x @ centres.T + (centres**2).sum(1)


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([_distances(x[k:k + 4096], centres).argmin(1) for k in range(0, len(x), 4096)])


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, candidates: int = CANDIDATES, share: float = SHARE) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows of ``vectors`` found for each row of ``queries`` (vec_id, embedding).

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id. A row is no neighbour of its own id. Null and zero vectors,
    vectors with null or non-finite components and those of another length than
    most take no part. Of equal vectors, only the k + 1 with the smallest ids
    can be among the nearest, so the others are left out before the search.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        real = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("embedding", lambda x: x != 0)
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(real & F.col("vec_id").isNotNull())

    sizes = usable(vectors).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], result)
    size, total = sizes
    half, candidates = size // 2, max(candidates, int(share * total))
    alike = W.partitionBy("embedding").orderBy("vec_id")
    rows = usable(vectors).where(F.size("embedding") == size).withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= k + 1).drop("copy")
    asked = usable(queries).where(F.size("embedding") == size)
    sample = np.array([r[0] for r in usable(vectors).where(F.size("embedding") == size).orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").collect()])
    words = max(1, min(CODEWORDS, int((total / CELL_ROWS) ** 0.5)))
    left, right = _codebook(sample[:, :half], words), _codebook(sample[:, half:], words)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _vectors(batch.column(1), size)
            cell = _nearest(x[:, :half], left) * len(right) + _nearest(x[:, half:], right) if len(x) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32))], names=["vec_id", "embedding", "cell"])

    index = rows.mapInArrow(place, "vec_id long, embedding array<double>, cell int")
    held = np.zeros(len(left) * len(right), np.int64)      # at most CODEWORDS squared numbers
    for cell, n in index.groupBy("cell").count().collect():
        held[cell] = n

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _vectors(batch.column(1), size)
            owner, cells = [], []
            for q, (a, b) in enumerate(zip(_distances(x[:, :half], left), _distances(x[:, half:], right), strict=True)):
                by_a, by_b, met = np.argsort(a), np.argsort(b), 0
                heap = [(a[by_a[0]] + b[by_b[0]], 0, 0)]
                while heap and met <= candidates:
                    _, i, j = heapq.heappop(heap)
                    cell = by_a[i] * len(right) + by_b[j]
                    if held[cell]:
                        met += held[cell]
                        owner.append(q)
                        cells.append(cell)
                    if j + 1 < len(by_b):
                        heapq.heappush(heap, (a[by_a[i]] + b[by_b[j + 1]], i, j + 1))
                    if j == 0 and i + 1 < len(by_a):
                        heapq.heappush(heap, (a[by_a[i + 1]] + b[by_b[0]], i + 1, 0))
            at = np.array(owner, np.int64)
            blocks = -(-held[np.array(cells, np.int64)] // BLOCK)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)), pa.array(np.array(cells, np.int32)), pa.array(blocks.astype(np.int32))],
                                             names=["query_id", "embedding", "cell", "blocks"])

    visits = asked.mapInArrow(visit, "query_id long, embedding array<double>, cell int, blocks int").withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))).drop("blocks")
    large = {int(c): int(-(-held[c] // BLOCK)) for c in np.flatnonzero(held > BLOCK)}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in place(batches):
            cell, ids = batch.column(2).to_numpy(), batch.column(0).to_numpy()
            parts = np.array([large.get(int(c), 1) for c in cell], np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array((ids % parts if len(ids) else ids).astype(np.int32))], names=["vec_id", "embedding", "cell", "block"])

    def rank(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = {n: [] for n in ("query_id", "vec_id", "score")}
        if asked.num_rows and block.num_rows:
            x, ids = _vectors(block.column("embedding").combine_chunks(), size), block.column("vec_id").to_numpy()
            for query, v in zip(asked.column("query_id").to_numpy(), _vectors(asked.column("embedding").combine_chunks(), size), strict=True):
                score = np.sqrt(((x - v) ** 2).sum(1))
                best = np.lexsort((ids, score))
                best = best[ids[best] != query][:k]
                found["query_id"].append(np.full(len(best), query))
                found["vec_id"].append(ids[best])
                found["score"].append(score[best])
        return pa.table({n: np.concatenate(v) if v else np.zeros(0, float if n == "score" else np.int64) for n, v in found.items()})

    dealt = rows.mapInArrow(deal, "vec_id long, embedding array<double>, cell int, block int")
    near = visits.groupBy("cell", "block").cogroup(dealt.groupBy("cell", "block")).applyInArrow(rank, "query_id long, vec_id long, score double")
    order = W.partitionBy("query_id").orderBy("score", "vec_id")
    return near.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
