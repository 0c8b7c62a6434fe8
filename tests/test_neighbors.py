"""Neighbour search against brute force, and the neighbour jobs against SQL."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from txnscope.operators import neighbors
from txnscope.plans import neighbors as jobs


def _brute(spark, queries, refs, k):
    pairs = queries.crossJoin(refs).withColumn(
        "distance", F.sqrt((F.col("qx") - F.col("rx")) ** 2 + (F.col("qy") - F.col("ry")) ** 2))
    w = Window.partitionBy("qid").orderBy("distance", "rid")
    return (pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("qid", "rank", "rid", "distance"))


@pytest.mark.parametrize("seed", [1, 2])
def test_knn_join_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    # Clustered points on a few horizontal lines, exact duplicates and far outliers.
    refs = []
    for i in range(1500):
        line = rnd.choice([1000.0, 5000.0, 5000.0, 250000.0])
        refs.append((i, round(rnd.uniform(0, 800), 2), line))
    refs += [(2000 + i, 50.0, 5000.0) for i in range(40)]
    refs += [(3000, 27000.0, 990000.0)]
    queries = [(i, round(rnd.uniform(-100, 30000), 2), rnd.choice([0.0, 1000.0, 3000.0, 6e5]))
               for i in range(300)]
    queries += [(900, 50.0, 5000.0)]
    r = spark.createDataFrame(refs, "rid long, rx double, ry double")
    q = spark.createDataFrame(queries, "qid long, qx double, qy double")
    got = neighbors.knn_join(q, r, 10).select("qid", "rank", "rid", "distance")
    want = _brute(spark, q, r, 10)
    g = sorted(map(tuple, got.collect()))
    w = sorted(map(tuple, want.collect()))
    assert g == w


@pytest.mark.parametrize("block_rows", [16, 300])
def test_many_blocks_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(neighbors, "PIECE_ROWS", 50)
    rnd = random.Random(5)
    place = lambda: (float(rnd.randint(0, 60)), rnd.choice([0.0, 3.0, 40.0, 41.0, rnd.uniform(0, 1e4)]))
    r = spark.createDataFrame([(i, *place()) for i in range(3000)], "rid long, rx double, ry double")
    far = [(5000 + i, rnd.uniform(-1e5, 1e5), rnd.uniform(-1e5, 1e5)) for i in range(30)]
    q = spark.createDataFrame([(i, *place()) for i in range(400)] + far, "qid long, qx double, qy double")
    got = neighbors.knn_join(q, r, 10, block_rows=block_rows).select("qid", "rank", "rid", "distance")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, _brute(spark, q, r, 10).collect()))


def test_search_writes_little(spark):
    # Ten neighbours of two numbers and a rank each take 200 bytes.
    rows = spark.range(20_000).select("id", (F.rand(1) * 1000).alias("x"), (F.rand(2) * 1000).alias("y"))
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    size = lambda: sum(os.path.getsize(os.path.join(folder, name))
                       for folder, _, names in os.walk(root) for name in names)
    before = size()
    found = neighbors.knn_join(rows.toDF("qid", "qx", "qy"), rows.toDF("rid", "rx", "ry"), 10)
    assert found.count() == 200_000
    assert size() - before < 20_000 * 300


def test_fewer_references_than_k(spark):
    r = spark.createDataFrame([(1, 0.0, 0.0), (2, 3.0, 4.0)], "rid long, rx double, ry double")
    q = spark.createDataFrame([(7, 0.0, 1.0)], "qid long, qx double, qy double")
    got = sorted(map(tuple, neighbors.knn_join(q, r, 10).select("rank", "rid").collect()))
    assert got == [(1, 1), (2, 2)]


def test_vote_tie_gives_zero(spark):
    rows = [(1, i, float(i), 1 if i < 5 else 0) for i in range(10)]
    df = spark.createDataFrame(rows, "qid long, rid long, distance double, is_fraud int")
    v = neighbors.majority_vote(df, "is_fraud", 10).first()
    assert v.fraud_neighbours == 5 and v.prediction == 0


@pytest.mark.parametrize("job,sql", [
    (jobs.nearest_transactions, jobs.NEAREST_TRANSACTIONS_SQL),
    (jobs.knn_classify, jobs.KNN_CLASSIFY_SQL),
    (jobs.knn_confusion, jobs.KNN_CONFUSION_SQL),
    (jobs.knn_decision_surface, jobs.KNN_DECISION_SURFACE_SQL),
])
def test_jobs_match_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_approximate_surface_shape(spark, small_dir):
    exact = jobs.knn_decision_surface(spark, small_dir)
    approx = jobs.approx_knn_decision_surface(spark, small_dir)
    assert approx.count() == exact.count()
    agree = exact.join(approx.withColumnRenamed("prediction", "p2"), ["ix", "iy"]) \
        .where(F.col("prediction") == F.col("p2")).count()
    assert agree >= 0.9 * exact.count()


def test_all_references_on_one_point(spark):
    # Thirty copies of one coordinate: only the ten smallest ids can be chosen.
    refs = [(i, 5.0, 7.0) for i in range(30, 0, -1)] + [(100, 5.0, 9.0)]
    queries = [(1, 5.0, 7.0), (2, -1e6, 3e6), (3, 5.0, 8.1)]
    r = spark.createDataFrame(refs, "rid long, rx double, ry double")
    q = spark.createDataFrame(queries, "qid long, qx double, qy double")
    got = sorted(map(tuple, neighbors.knn_join(q, r, 10).select("qid", "rank", "rid", "distance")
                     .collect()))
    want = sorted(map(tuple, _brute(spark, q, r, 10).collect()))
    assert got == want
