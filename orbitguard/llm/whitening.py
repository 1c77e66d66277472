"""Embedding whitening with MLlib's distributed block matrices.

Centred vectors are the indexed rows of a matrix in blocks. Its transpose times
itself is the scatter matrix, as small as the vectors are long, whose
eigenvectors the driver finds. The matrix times the scaled eigenvectors is the
table of whitened vectors: uncorrelated, each component with a variance of 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitguard.session import new_run_dir

COMPONENTS = 32       # components that are kept, at most
BLOCK_ROWS = 1024     # vectors in a block
TASK_BLOCKS = 8       # blocks that one task multiplies
LEAST = 1e-12         # share of the largest variance below which a direction counts as empty
ROWS = 33             # low bits of Spark's increasing ids, which count the rows of a partition


@dataclass
class Whitened:
    rows: DataFrame               # the columns of the fitted vectors and "whitened", an array with a number per component
    n: int                        # vectors fitted on
    sums: list[int | float]       # of each dimension
    explained: list[float]        # share of the total variance of each component
    identity_error: float         # largest entry of the whitened vectors' covariance minus the identity


def is_finite_vector(vector: Column) -> Column:
    """Whether the vector and all of its entries are there and finite."""
    return F.coalesce(F.forall(vector.cast("array<double>"), lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)), F.lit(False))


def _blocks(rows: DataFrame, n: int, size: int) -> BlockMatrix:
    """The matrix whose rows are ``vector`` at ``row``."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector("vector").alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n, size).toBlockMatrix(BLOCK_ROWS, max(size, 1))


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix, added up in parts of TASK_BLOCKS blocks."""
    parts = max(1, -(-matrix.numRows() // (BLOCK_ROWS * TASK_BLOCKS)))
    # Python's own multiply() lacks the number of parts, and would send all blocks to one task.
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, matrix.numCols(), matrix.numCols()).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitened | None:
    """Fit on all vectors and whiten them; None if there is none.

    Null vectors and those with null or non-finite entries are left out, and so
    are vectors of another length than most. Repeated rows count and come back
    each. Components are in order of falling variance. Directions without
    variance can't be scaled to 1 and give no component, so there may be fewer
    than ``components``, or none.
    """
    spark, root = vectors.sparkSession, new_run_dir(vectors.sparkSession, "whitening")
    usable = vectors.where(is_finite_vector(F.col(column)))
    common = usable.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None or not common.size:
        return None
    size = common.size
    kept = usable.where(F.size(column) == size).select(F.struct("*").alias("own"), F.col(column).alias("vector"), F.monotonically_increasing_id().alias("at"))
    kept.write.parquet(f"{root}/vectors")
    kept = spark.read.schema(kept.schema).parquet(f"{root}/vectors")

    # Rows are numbered without gaps: by partition, then as they lie in it.
    counts = kept.groupBy(F.shiftright("at", ROWS).alias("part")).count().orderBy("part").collect()
    n = sum(c["count"] for c in counts)
    before = spark.createDataFrame([(c.part, sum(x["count"] for x in counts[:k])) for k, c in enumerate(counts)], "part long, before long")
    sums = [r[0] for r in kept.select(F.posexplode("vector").alias("k", "x")).groupBy("k").agg(F.sum("x").alias("s")).orderBy("k").select("s").collect()]
    mean = F.array(*[F.lit(float(s) / n) for s in sums])
    rows = (kept.join(F.broadcast(before), F.shiftright("at", ROWS) == F.col("part"))       # a row per partition
            .select("own", (F.col("before") + F.col("at").bitwiseAND((1 << ROWS) - 1)).alias("row"),
                    F.zip_with(F.col("vector").cast("array<double>"), mean, lambda x, m: x - m).alias("vector")))

    matrix = _blocks(rows, n, size)
    values, directions = np.linalg.eigh(_scatter(matrix) / n)
    order = np.argsort(-values)
    order = order[values[order] > LEAST * max(values[order[0]], 0)][:components]
    scaled = directions[:, order] / np.sqrt(values[order])
    if not len(order):
        return Whitened(kept.select("own.*", F.array().cast("array<double>").alias("whitened")), n, sums, [], 0.0)
    turn = spark.sparkContext.parallelize([((0, 0), DenseMatrix(size, len(order), scaled.ravel(order="F")))], 1)
    product = matrix.multiply(BlockMatrix(turn, size, len(order), size, len(order)))
    error = np.abs(_scatter(product) / n - np.eye(len(order))).max()
    found = product.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    spark.createDataFrame(found, "row long, whitened array<double>").write.parquet(f"{root}/whitened")
    found = spark.read.schema("row long, whitened array<double>").parquet(f"{root}/whitened")
    out = rows.select("own", "row").join(found, "row").select(*[F.col("own")[c].alias(c) for c in vectors.columns if c != "whitened"], "whitened")
    return Whitened(out, n, sums, (values[order] / values.sum()).tolist(), float(error))
