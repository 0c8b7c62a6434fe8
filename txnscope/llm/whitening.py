"""Whitened principal components of vectors, by distributed block matrices.

Rows get numbers without gaps and form blocks. The blocks' transpose times the blocks is the
scatter matrix; the driver decomposes that one small matrix, and the blocks times the
whitening matrix are the projected rows.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnscope.llm.storage import array_sum, written

COMPONENTS = 16
GRID, ORIGIN = 64, 1_000_000
FURTHEST = float(1 << 31)  # grid values further from 0 count as this far
BLOCK_COLUMNS = 1024
BLOCK_NUMBERS = 1 << 19    # numbers in a block of rows: 4 MB
BLOCKS_ADDED = 16          # products of blocks that one task adds up


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a written table with a column ``row`` that counts from 0 without gaps."""
    placed = written(rows.withColumn("task", F.spark_partition_id()).withColumn(
        "at", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), name)
    # One row per task that wrote the table.
    starts = placed.groupBy("task").agg(F.count("*").alias("size")).select(
        "task", (F.sum("size").over(Window.orderBy("task")) - F.col("size")).alias("start"))
    return placed.join(F.broadcast(starts), "task").withColumn(
        "row", F.col("start") + F.col("at")).drop("task", "at", "start")


def row_blocks(rows: DataFrame, vector: Column, count: int, size: int) -> BlockMatrix:
    """The vectors of ``rows`` (an array column of ``size`` doubles) in the order of ``row``."""
    indexed = MLUtils.convertVectorColumnsFromML(
        rows.select("row", array_to_vector(vector).alias("vector")), "vector")
    return IndexedRowMatrix(indexed, count, size).toBlockMatrix(
        max(1, BLOCK_NUMBERS // size), min(size, BLOCK_COLUMNS))


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself.

    The products of the row blocks are first added up in groups. PySpark's ``multiply`` lacks
    the argument for that, and would send all blocks to one task.
    """
    groups = ceil(matrix.numRowBlocks / BLOCKS_ADDED)
    product = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, groups)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def times(matrix: BlockMatrix, small: np.ndarray) -> BlockMatrix:
    """The distributed matrix times a small local one."""
    step = matrix.colsPerBlock
    parts = [((at // step, 0), DenseMatrix(*part.shape, part.ravel("F")))
             for at in range(0, len(small), step) for part in [small[at:at + step]]]
    spread = SparkSession.active().sparkContext.parallelize(parts, 1)
    return matrix.multiply(BlockMatrix(spread, step, small.shape[1], *small.shape))


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained and identity_error.

    ``vectors`` has a vec_id and an array ``x`` of whole numbers, all of one length. The fit
    counts each distinct vector once: ``n`` of them, with sums S. The components are the unit
    eigenvectors of their covariance (divisor n), numbered from 1 by falling eigenvalue;
    there are up to ``components`` of them, fewer if the vectors spread in fewer directions,
    and none for a single distinct vector. Per row, ``deviation`` is the exact sum of
    (n * x - S) squared, ``whitened`` the centred vector along the component in units of its
    standard deviation, and ``explained`` the component's share of the variance.
    ``identity_error`` is the largest entry of the covariance of ``whitened`` minus the
    identity matrix. Repeated ids keep a row each.
    """
    kind = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
            "explained double, identity_error double")
    nothing = vectors.sparkSession.createDataFrame([], kind)
    fit = numbered(vectors.select("x").distinct(), "distinct-vectors")
    n, size = fit.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    if n < 2 or not size:
        return nothing

    def sums(batches):
        yield pd.DataFrame({"part": [sum((np.stack(frame.x).sum(axis=0) for frame in batches if len(frame)),
                                         np.zeros(size, np.int64)).tobytes()]})

    total = F.lit(array_sum(fit.select("x"), sums, size, np.int64).tolist()).cast("array<long>")
    apart = F.zip_with("x", total, lambda value, of_all: value * F.lit(n).cast("long") - of_all)
    centred = F.transform(apart, lambda value: value / n)
    learned = row_blocks(fit, centred, n, size).persist(StorageLevel.MEMORY_AND_DISK)
    covariance = scatter(learned) / n
    values, directions = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    order = order[values[order] > 1e-12 * values[order[:1]]]
    if not len(order):
        return nothing
    whitening = directions[:, order] / np.sqrt(values[order])
    checked = times(learned, whitening).persist(StorageLevel.MEMORY_AND_DISK)
    error = float(np.abs(scatter(checked) / n - np.eye(len(order))).max())
    explained = (values[order] / np.trace(covariance)).tolist()

    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda so_far, value: (
        so_far + value.cast("decimal(19,0)") * value.cast("decimal(19,0)")).cast("decimal(38,0)"))
    rows = numbered(vectors.select("vec_id", "x"), "grid-vectors")
    blocks = times(row_blocks(rows, centred, rows.count(), size), whitening)
    height = blocks.rowsPerBlock
    projected = blocks.blocks.flatMap(lambda block: (
        (block[0][0] * height + at, row) for at, row in enumerate(block[1].toArray().tolist())))
    projected = vectors.sparkSession.createDataFrame(projected, "row long, along array<double>")
    shares = F.lit(explained).cast("array<double>")
    result = (rows.select("row", "vec_id", squares.alias("deviation")).join(projected, "row")
              .select("vec_id", "deviation", F.posexplode("along").alias("at", "whitened"))
              .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                      "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
                      F.lit(error).alias("identity_error")))
    return written(result, "whitened-vectors")


def grid_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """vec_id and ``x``, the vector's entries on a grid of whole numbers.

    Leaves out vectors that are null or hold null or non-finite entries. A vector shorter
    than the longest counts as if zeros followed.
    """
    whole = F.col(column).cast("array<double>")
    finite = F.forall(whole, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False)))
    rows = vectors.where(F.coalesce(finite, F.lit(False)))
    size = rows.agg(F.max(F.size(column))).first()[0] or 0
    on_grid = F.transform(whole, lambda value: F.floor(
        F.least(F.greatest(value * GRID, F.lit(-FURTHEST)), F.lit(FURTHEST))) + ORIGIN)
    rest = F.array_repeat(F.lit(ORIGIN).cast("long"), F.lit(size) - F.size(column))
    return rows.select("vec_id", F.concat(on_grid, rest).alias("x"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen strongest whitened components of every embedding.

    ``deviation`` is null where a 64-bit number cannot hold it.
    """
    vectors = grid_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return whitened_vectors(vectors).withColumn("deviation", F.col("deviation").try_cast("long"))
