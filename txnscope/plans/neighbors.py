"""Neighbour jobs: nearest train payments, the ten-neighbour classifier and its surface.

Payments are points of (amount, city population), unscaled, so the population
dominates the distance, as in the published analysis.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.operators import neighbors, rules
from txnscope.plans import sqlparts as q
from txnscope.plans.exploration import train_lines
from txnscope.plans.rules import test_lines

K = 10
# Training points of the classifier: the published chart's window.
MAX_AMOUNT, MAX_CITY_POP = 1200, 500_000
# Mesh steps of the decision surface, in dollars and inhabitants, and the pad
# added around the training points' range.
STEP_X, STEP_Y, PAD = 100, 1000, 0.01


def reference_points(spark: SparkSession, data_dir: str, window: bool) -> DataFrame:
    """Train lines as points (rid = line number), optionally inside the chart window."""
    lines = train_lines(spark, data_dir).where(F.col("city_pop").isNotNull())
    if window:
        lines = lines.where((F.col("amt") <= MAX_AMOUNT) & (F.col("city_pop") <= MAX_CITY_POP))
    return lines.select(F.col("rownum").alias("rid"), F.col("amt").alias("rx"),
                        F.col("city_pop").alias("ry"), "is_fraud")


def query_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test lines as query points (qid = line number)."""
    return (test_lines(spark, data_dir).where(F.col("city_pop").isNotNull())
            .select(F.col("rownum").alias("qid"), F.col("amt").alias("qx"),
                    F.col("city_pop").alias("qy"), "trans_num", "is_fraud"))


def nearest_transactions(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """For every test payment, its k nearest train payments."""
    found = neighbors.knn_join(query_points(spark, data_dir),
                               reference_points(spark, data_dir, window=False), k)
    return found.select(F.col("qid").alias("query_line_no"), F.col("rank").cast("int"),
                        F.col("rid").alias("train_line_no"), "distance")


def knn_classify(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Each test payment classed by a majority vote of its k nearest train payments."""
    queries = query_points(spark, data_dir)
    found = neighbors.knn_join(queries, reference_points(spark, data_dir, window=True), k,
                               payload=("is_fraud",))
    votes = neighbors.majority_vote(found, "is_fraud", k)
    return (queries.join(votes, "qid")
            .select(F.col("qid").alias("line_no"), "trans_num", "is_fraud",
                    "fraud_neighbours", "prediction"))


def knn_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted class of the neighbour vote, over the levels seen."""
    return rules.crosstab(knn_classify(spark, data_dir), "is_fraud", "prediction")


def _surface(spark: SparkSession, data_dir: str, k: int, exact: bool) -> DataFrame:
    refs = reference_points(spark, data_dir, window=True)
    b = refs.agg(F.min("rx"), F.max("rx"), F.min("ry"), F.max("ry")).first()
    if b[0] is None:
        return spark.createDataFrame([], "ix int, iy int, x double, y double, prediction int")
    x0, x1 = b[0] - PAD, b[1] + PAD
    y0, y1 = float(b[2]) - PAD, float(b[3]) + PAD
    nx, ny = math.ceil((x1 - x0) / STEP_X), math.ceil((y1 - y0) / STEP_Y)
    # The mesh covers the training points' range; its size is fixed by the chart
    # window and the steps, not by the number of payments.
    mesh = (spark.range(nx * ny)
            .select(F.col("id").alias("qid"),
                    (F.col("id") / F.lit(ny)).cast("int").alias("ix"),
                    (F.col("id") % F.lit(ny)).cast("int").alias("iy"))
            .withColumns({"x": F.lit(x0) + F.lit(STEP_X) * F.col("ix").cast("bigint"),
                          "y": F.lit(y0) + F.lit(STEP_Y) * F.col("iy").cast("bigint")}))
    found = neighbors.knn_join(mesh.select("qid", F.col("x").alias("qx"), F.col("y").alias("qy")),
                               refs, k, payload=("is_fraud",), exact=exact)
    votes = neighbors.majority_vote(found, "is_fraud", k)
    return mesh.join(votes, "qid").select("ix", "iy", "x", "y", "prediction")


def knn_decision_surface(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Predicted class over a mesh of amount and city population, exact neighbours."""
    return _surface(spark, data_dir, k, exact=True)


def approx_knn_decision_surface(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """The same surface from the approximate, single-block neighbour search."""
    return _surface(spark, data_dir, k, exact=False)


def _points_sql(window: bool) -> str:
    cond = f" AND amt <= {MAX_AMOUNT} AND city_pop <= {MAX_CITY_POP}" if window else ""
    return (f"(SELECT rownum AS rid, amt AS rx, CAST(city_pop AS DOUBLE) AS ry, is_fraud "
            f"FROM {q.lines('txn_train')} WHERE city_pop IS NOT NULL{cond})")


_QUERIES_SQL = (f"(SELECT rownum AS qid, amt AS qx, CAST(city_pop AS DOUBLE) AS qy, trans_num, "
                f"is_fraud FROM {q.lines('txn_test')} WHERE city_pop IS NOT NULL)")


def _top_sql(queries: str, refs: str) -> str:
    return (f"(SELECT qid, rid, r.is_fraud AS r_fraud, "
            f"sqrt((qx - rx) * (qx - rx) + (qy - ry) * (qy - ry)) AS distance "
            f"FROM {queries} qq, {refs} r "
            f"QUALIFY row_number() OVER (PARTITION BY qid ORDER BY distance, rid) <= {K})")


NEAREST_TRANSACTIONS_SQL = f"""
SELECT qid AS query_line_no,
       CAST(row_number() OVER (PARTITION BY qid ORDER BY distance, rid) AS INTEGER) AS rank,
       rid AS train_line_no, distance
FROM {_top_sql(_QUERIES_SQL, _points_sql(False))}
"""

KNN_CLASSIFY_SQL = f"""
WITH v AS (SELECT qid, CAST(sum(r_fraud) AS INTEGER) AS f
           FROM {_top_sql(_QUERIES_SQL, _points_sql(True))} GROUP BY qid)
SELECT qq.qid AS line_no, qq.trans_num, qq.is_fraud, v.f AS fraud_neighbours,
       CAST(v.f * 2 > {K} AS INTEGER) AS prediction
FROM {_QUERIES_SQL} qq JOIN v ON v.qid = qq.qid
"""

KNN_CONFUSION_SQL = f"""
WITH c AS ({KNN_CLASSIFY_SQL}),
g AS (SELECT a.v AS actual, p.v AS predicted
      FROM (SELECT DISTINCT is_fraud AS v FROM c) a, (SELECT DISTINCT prediction AS v FROM c) p)
SELECT CAST(g.actual AS INTEGER) AS actual, CAST(g.predicted AS INTEGER) AS predicted,
       CAST(count(c.line_no) AS BIGINT) AS n
FROM g LEFT JOIN c ON c.is_fraud = g.actual AND c.prediction = g.predicted
GROUP BY g.actual, g.predicted
"""

KNN_DECISION_SURFACE_SQL = f"""
WITH r AS {_points_sql(True)},
b AS (SELECT min(rx) - {PAD} AS x0, max(rx) + {PAD} AS x1, min(ry) - {PAD} AS y0,
             max(ry) + {PAD} AS y1 FROM r),
g AS (SELECT CAST(ix AS INTEGER) AS ix, CAST(iy AS INTEGER) AS iy,
             x0 + {STEP_X} * ix AS x, y0 + {STEP_Y} * iy AS y, ix * 100000000 + iy AS qid
      FROM b, range(CAST(ceil((x1 - x0) / {STEP_X}) AS BIGINT)) t(ix),
           range(CAST(ceil((y1 - y0) / {STEP_Y}) AS BIGINT)) u(iy)),
v AS (SELECT qid, sum(r_fraud) AS f
      FROM {_top_sql('(SELECT qid, x AS qx, y AS qy FROM g)', 'r')} GROUP BY qid)
SELECT g.ix, g.iy, g.x, g.y, CAST(v.f * 2 > {K} AS INTEGER) AS prediction
FROM g JOIN v ON v.qid = g.qid
"""
