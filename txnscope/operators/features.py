"""Feature reduction and scaling: principal components and z-scores.

Both are fit/apply pairs. A fit is one or two aggregations over the rows; only
its small result (a mean vector, a d x d covariance, deviations) reaches the
driver. Scaling applies as column expressions with the fitted numbers as
literals; the component scores, a k x d matrix product, apply per Arrow batch.

PCA centres the features first, as the published analysis's library does, then
takes eigenvectors of the covariance by decreasing eigenvalue, each with its
largest-magnitude entry made positive so that signs are reproducible. The
covariance is a second pass over centred values: with unscaled features such as
city population, raw sums of squares would lose the variance to cancellation.
That pass multiplies each Arrow batch's centred rows in NumPy and lets Spark sum
the per-task d x d matrices.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from txnscope.functions.numeric import in_equal_blocks


def array_width(df: DataFrame, col: str) -> int:
    """Length of an array column, read from one row (all rows have the same length)."""
    row = df.select(F.size(col)).first()
    return int(row[0]) if row else 0


@dataclass
class PcaModel:
    mean: list[float]
    components: list[list[float]]  # k rows of d loadings
    variances: list[float]

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(self.__dict__),)], "model string") \
            .coalesce(1).write.mode("overwrite").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "PcaModel":
        return PcaModel(**json.loads(spark.read.text(path).first()[0]))


def _centred_cross_products(df: DataFrame, col: str, mean: list[float]) -> tuple[int, np.ndarray]:
    """Row count and the d x d sum of outer products of the centred rows.

    Each task folds its Arrow batches into one d x d matrix with NumPy (one
    matrix product per batch) and emits it as a single row; Spark then sums
    the matrices entry by entry. Only the d x d total reaches the driver.
    """
    d = len(mean)
    centre = np.asarray(mean, dtype=float)

    def fold(batches):
        total = np.zeros((d, d))
        n = 0
        for batch in batches:
            if len(batch):
                x = np.vstack(batch[col].to_numpy()).astype(float) - centre
                total += x.T @ x
                n += len(x)
        yield pd.DataFrame({"g": [np.concatenate([[float(n)], total.ravel()])]})

    parts = df.select(col).mapInPandas(fold, "g array<double>")
    sums = (parts.select(F.posexplode("g").alias("pos", "v"))
            .groupBy("pos").agg(F.sum("v").alias("v")).collect())
    flat = np.zeros(d * d + 1)
    for r in sums:
        flat[r.pos] = r.v
    return int(round(flat[0])), flat[1:].reshape(d, d)


def symmetric_eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and vectors by Jacobi rotations.

    Feature variances differ by ten orders of magnitude. Rotations that clear one pair at
    a time keep the small components as exact as the large ones; a general solver loses
    them beside the largest.
    """
    a, vectors = matrix.astype(float).copy(), np.eye(len(matrix))
    for _ in range(60):
        turned = False
        for p in range(len(a) - 1):
            for q in range(p + 1, len(a)):
                if abs(a[p, q]) <= 1e-17 * np.sqrt(abs(a[p, p] * a[q, q])):
                    continue
                turned = True
                ratio = (a[q, q] - a[p, p]) / (2 * a[p, q])
                tangent = (1.0 if ratio >= 0 else -1.0) / (abs(ratio) + np.hypot(1.0, ratio))
                cosine = 1 / np.hypot(1.0, tangent)
                turn = np.array([[cosine, cosine * tangent], [-cosine * tangent, cosine]])
                a[:, [p, q]] = a[:, [p, q]] @ turn
                a[[p, q]] = turn.T @ a[[p, q]]
                a[p, q] = a[q, p] = 0.0
                vectors[:, [p, q]] = vectors[:, [p, q]] @ turn
        if not turned:
            break
    return np.diag(a).copy(), vectors


def fit_pca(df: DataFrame, col: str, k: int) -> PcaModel:
    """Principal components of an array column, centred, signs fixed; k capped at d."""
    d = array_width(df, col)
    x = F.col(col)
    mean_row = df.agg(*[F.avg(x[i]).alias(f"m{i}") for i in range(d)]).first()
    mean = [float(mean_row[i]) for i in range(d)]
    n, cross = _centred_cross_products(df, col, mean)
    cov = cross / max(n - 1, 1)
    values, vectors = symmetric_eigen(cov)
    order = np.argsort(values)[::-1][:min(k, d)]
    comps = []
    for idx in order:
        v = vectors[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append([float(a) for a in v])
    return PcaModel(mean, comps, [float(values[i]) for i in order])


def project(col: Column, model: PcaModel) -> Column:
    """Scores of an array column on the fitted components, as an array of doubles.

    One NumPy matrix product per Arrow batch: as column expressions the k x d
    products exceed what Spark compiles into one method, and run several times
    slower. A null array scores null.
    """
    comps = np.asarray(model.components, dtype=float)
    centre = np.asarray(model.mean, dtype=float)

    @pandas_udf("array<double>")
    def scores(arrays: pd.Series) -> pd.Series:
        out: list = [None] * len(arrays)
        present = np.flatnonzero(arrays.notna().to_numpy())
        if len(present):
            x = np.vstack(arrays.iloc[present].to_numpy()).astype(float) - centre
            for pos, row in zip(present, in_equal_blocks(x, lambda block: block @ comps.T)):
                out[pos] = row
        return pd.Series(out, index=arrays.index, dtype=object)

    return scores(col)


@dataclass
class ScalerModel:
    mean: list[float]
    scale: list[float]

    def save(self, spark: SparkSession, path: str) -> None:
        """Writes the fit as one row of two arrays."""
        spark.createDataFrame([(self.mean, self.scale)], "mean array<double>, scale array<double>") \
            .write.mode("errorifexists").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> ScalerModel:
        row = spark.read.parquet(path).first()
        return ScalerModel(list(row["mean"]), list(row["scale"]))


def fit_scaler(df: DataFrame, col: str) -> ScalerModel:
    """Per-entry mean and population deviation; a zero deviation scales by 1."""
    d = array_width(df, col)
    x = F.col(col)
    row = df.agg(*[F.avg(x[i]) for i in range(d)],
                 *[F.stddev_pop(x[i]) for i in range(d)]).first()
    mean = [float(row[i]) for i in range(d)]
    scale = [float(row[d + i]) if row[d + i] else 1.0 for i in range(d)]
    return ScalerModel(mean, scale)


def standardise(col: Column, model: ScalerModel) -> Column:
    return F.array(*[(col[i] - F.lit(m)) / F.lit(s)
                     for i, (m, s) in enumerate(zip(model.mean, model.scale))])
