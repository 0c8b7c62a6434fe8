"""Rules, confusion counts, exact ranks, samples, splits and trims."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_rows
from txnscope.functions.numeric import seeded_hash
from txnscope.operators import rules, sampling
from txnscope.operators.ranking import rank_bands
from txnscope.plans import rules as rule_jobs
from txnscope.plans import sampling as sample_jobs


@pytest.mark.parametrize("job,sql", [
    (rule_jobs.rule_night_amount, rule_jobs.RULE_NIGHT_AMOUNT_SQL),
    (rule_jobs.rule_night_category, rule_jobs.RULE_NIGHT_CATEGORY_SQL),
    (rule_jobs.rule_confusion, rule_jobs.RULE_CONFUSION_SQL),
])
def test_rules_match_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_rule_confusion_with_category_matches_sql(spark, odd_dir):
    df = rule_jobs.rule_confusion(spark, odd_dir, category="trips")
    assert_same_rows(df, odd_dir, rule_jobs.rule_confusion_sql("trips"))


def test_rule_edges(spark):
    rows = [(599.99, "2024-01-01 22:00:00", "x", 0), (600.0, "2024-01-01 22:00:00", "x", 1),
            (1300.0, "2024-01-01 22:00:00", "x", 1), (1300.01, "2024-01-01 22:00:00", "x", 0),
            (700.0, "2024-01-01 04:59:59", "x", 1), (700.0, "2024-01-01 05:00:00", "x", 0),
            (700.0, "2024-01-01 21:59:59", "x", 0), (300.0, "2024-01-01 23:00:00", "cat_12", 0)]
    df = spark.createDataFrame(rows, "amt double, t string, category string, want int") \
        .withColumn("ts", F.col("t").cast("timestamp_ntz"))
    got = df.select("want", rules.night_rules_flag(F.col("ts"), F.col("amt"), F.col("category"))
                    .alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]
    chosen = df.where(F.col("category") == "cat_12").select(
        rules.night_rules_flag(F.col("ts"), F.col("amt"), F.col("category"), "cat_12")).first()[0]
    assert chosen == 1


def test_crosstab_levels(spark):
    df = spark.createDataFrame([(0, 0), (1, 0)], "a int, p int")
    assert len(rules.crosstab(df, "a", "p").collect()) == 2
    four = {(r.actual, r.predicted): r.n for r in rules.crosstab(df, "a", "p", [0, 1]).collect()}
    assert four == {(0, 0): 1, (0, 1): 0, (1, 0): 1, (1, 1): 0}


def test_rank_bands_equals_window_rank(spark):
    df = spark.range(5000).select(F.col("id"), (F.col("id") % 3).alias("g"),
                                  seeded_hash("t", F.col("id")).alias("h"))
    # Only 8 buckets, so that many buckets straddle the cuts.
    bucket = F.shiftright(F.col("h"), 61).cast("int")
    got = rank_bands(df, bucket, [F.col("h"), F.col("id")], [F.lit(100), F.lit(900)],
                     groups=["g"])
    w = Window.partitionBy("g").orderBy("h", "id")
    want = (df.withColumn("r", F.row_number().over(w))
            .withColumn("want", F.when(F.col("r") <= 100, 0)
                        .when(F.col("r") <= 900, 1).otherwise(2)))
    joined = got.join(want.select("id", "want"), "id")
    assert joined.count() == 5000
    assert joined.where(F.col("band") != F.col("want")).count() == 0


def test_sample_exact_size_and_repeatable(spark, odd_dir):
    a = sample_jobs.sample_exact(spark, odd_dir, n=500, seed=7)
    rows = a.collect()
    assert len(rows) == 500 and len({r.line_no for r in rows}) == 500
    again = sample_jobs.sample_exact(spark, odd_dir, n=500, seed=7)
    assert {r.line_no for r in again.collect()} == {r.line_no for r in rows}
    other = sample_jobs.sample_exact(spark, odd_dir, n=500, seed=8)
    assert {r.line_no for r in other.collect()} != {r.line_no for r in rows}
    everything = sample_jobs.sample_exact(spark, odd_dir, n=10 ** 9, seed=7).count()
    _, lines = duck_rows(odd_dir, "SELECT count(*) FROM (SELECT DISTINCT rownum FROM txn_train "
                         "WHERE trans_date_trans_time IS NOT NULL)")
    assert everything <= lines[0][0]


def test_sample_independent_of_partitioning(spark):
    df = spark.range(3000).select(F.col("id").alias("line_no"))
    a = {r.line_no for r in sampling.sample_exact(df, 100, 1, ["line_no"]).collect()}
    b = {r.line_no for r in sampling.sample_exact(df.repartition(7), 100, 1, ["line_no"]).collect()}
    assert a == b and len(a) == 100


def test_undersample_counts(spark, odd_dir):
    df = sample_jobs.undersample_majority(spark, odd_dir, size=1000, seed=3)
    frauds = df.where("is_fraud = 1").count()
    assert df.where("is_fraud = 0").count() == 1000
    _, want = duck_rows(odd_dir, "SELECT count(*) FROM (SELECT DISTINCT ON (rownum) * FROM txn_train "
                        "WHERE is_fraud = 1 AND regexp_full_match(trans_date_trans_time, "
                        r"'\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') AND "
                        "try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")
    assert frauds == want[0][0]


def test_balanced_sample_by_group(spark):
    rows = []
    for g, (f, o) in {"a": (2, 5), "b": (0, 3), "c": (3, 1)}.items():
        rows += [(f"{g}{i}", g, 1) for i in range(f)] + [(f"{g}n{i}", g, 0) for i in range(o)]
    df = spark.createDataFrame(rows, "k string, category string, is_fraud int")
    got = sampling.balanced_sample_by_group(df, "category", 5, ["k"])
    counts = {r.category: r["count"] for r in got.groupBy("category").count().collect()}
    assert counts == {"a": 4, "c": 4}


def test_balanced_sample_job(spark, odd_dir):
    df = sample_jobs.balanced_sample_by_category(spark, odd_dir, seed=1)
    per = df.groupBy("category").agg(F.sum("is_fraud").alias("f"), F.count("*").alias("n"))
    for r in per.collect():
        assert r.n <= 2 * r.f and r.f > 0
    assert df.select("line_no").distinct().count() == df.count()


@pytest.mark.parametrize("n,want", [(10, (7, 1, 2)), (101, (70, 15, 16))])
def test_split_sizes(n, want):
    assert sampling.split_sizes(n) == want


def test_split_job_exact_sizes(spark, odd_dir):
    df = sample_jobs.train_val_test_split(spark, odd_dir)
    counts = {r.split: r["count"] for r in df.groupBy("split").count().collect()}
    n = sum(counts.values())
    t, v, s = sampling.split_sizes(n)
    assert counts == {"train": t, "validation": v, "test": s}
    again = sample_jobs.train_val_test_split(spark, odd_dir)
    assert set(map(tuple, df.collect())) == set(map(tuple, again.collect()))


def test_quantile_trim_matches_sql(spark, odd_dir):
    assert_same_rows(sample_jobs.quantile_trim_by_class(spark, odd_dir), odd_dir,
                     sample_jobs.QUANTILE_TRIM_BY_CLASS_SQL)


def test_quantile_trim_edge(spark):
    df = spark.range(101).select(F.col("id").alias("x"), F.lit(0).alias("is_fraud"))
    assert sampling.quantile_trim_by_class(df, ["x"]).count() == 91


def test_class_quantile_bounds_within_rank_error(spark, odd_dir):
    bounds = sample_jobs.class_quantile_bounds(spark, odd_dir).collect()
    assert len(bounds) == 20
    from txnscope.plans.preparation import MODEL_FEATURE_TABLE_SQL
    for r in bounds:
        _, rows = duck_rows(odd_dir, f"SELECT count(*) FILTER (WHERE CAST({r.feature} AS DOUBLE) "
                            f"< {r.q05!r}), count(*) FILTER (WHERE CAST({r.feature} AS DOUBLE) <= "
                            f"{r.q05!r}), count(*) FROM ({MODEL_FEATURE_TABLE_SQL}) "
                            f"WHERE is_fraud = {r.is_fraud}")
        below, upto, n = rows[0]
        assert n == r.n
        assert below - 0.001 * n - 1 <= 0.05 * n <= upto + 0.001 * n + 1
