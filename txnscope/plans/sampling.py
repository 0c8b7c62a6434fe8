"""Sampling, splitting and trimming jobs over the prepared lines and model rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.operators import encode, sampling
from txnscope.operators.prepare import with_age
from txnscope.plans import preparation as prep
from txnscope.plans.exploration import train_lines

MODEL_KEY = ["source", "line_no"]


def sample_exact(spark: SparkSession, data_dir: str, n: int = 50_000,
                 seed: int = 0) -> DataFrame:
    """Exactly n random train lines without replacement, repeatable for a seed."""
    lines = train_lines(spark, data_dir).select(
        F.col("rownum").alias("line_no"), "trans_num", "category", "amt", "is_fraud")
    return sampling.sample_exact(lines, n, seed, ["line_no"])


def undersample_majority(spark: SparkSession, data_dir: str, size: int = 50_000,
                         seed: int = 0) -> DataFrame:
    """Every fraud train line plus min(size, non-frauds) random non-fraud lines."""
    lines = train_lines(spark, data_dir).select(
        F.col("rownum").alias("line_no"), "trans_num", "amt", "is_fraud")
    return sampling.undersample_majority(lines, size, seed, ["line_no"])


def balanced_sample_by_category(spark: SparkSession, data_dir: str,
                                seed: int = 0) -> DataFrame:
    """Per category, every fraud line and as many random non-fraud lines."""
    lines = with_age(train_lines(spark, data_dir)).select(
        F.col("rownum").alias("line_no"), "category", "amt", "is_fraud", "age_when_trans")
    return sampling.balanced_sample_by_group(lines, "category", seed, ["line_no"])


def train_val_test_split(spark: SparkSession, data_dir: str, seed: int = 2) -> DataFrame:
    """Model rows of both files split 70 / 15 / 15 at random, exact sizes."""
    # The split reads its input three times (size, bucket counts, labels): the
    # keys and labels are written once rather than re-parsed each time.
    table = prep.complete_rows(spark, data_dir).select(*MODEL_KEY, "is_fraud") \
        .checkpoint(eager=True)
    return sampling.train_val_test_split(table, seed, MODEL_KEY) \
        .select(*MODEL_KEY, "split", "is_fraud")


def class_quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th and 95th percentiles of the ten numeric features per class."""
    table = prep.complete_rows(spark, data_dir)
    return sampling.class_quantile_bounds(table, encode.NUMERIC_FEATURES)


def quantile_trim_by_class(spark: SparkSession, data_dir: str, t: float = 0.001) -> DataFrame:
    """Model rows left after trimming each numeric feature per class, in turn."""
    table = prep.complete_rows(spark, data_dir).select(
        *MODEL_KEY, *encode.NUMERIC_FEATURES, "is_fraud")
    trimmed = sampling.quantile_trim_by_class(table, encode.NUMERIC_FEATURES, t)
    return trimmed.select(*MODEL_KEY, "is_fraud")


def _trim_sql(t: float = 0.001) -> str:
    steps = [f"s0 AS (SELECT * FROM ({prep.MODEL_FEATURE_TABLE_SQL}))"]
    for i, c in enumerate(encode.NUMERIC_FEATURES):
        prev = f"s{i}"
        steps.append(
            f"b{i} AS (SELECT is_fraud, quantile_cont(CAST({c} AS DOUBLE), 0.05) AS lo, "
            f"quantile_cont(CAST({c} AS DOUBLE), 0.95) AS hi FROM {prev} GROUP BY is_fraud), "
            f"s{i + 1} AS (SELECT {prev}.* FROM {prev} JOIN b{i} USING (is_fraud) "
            f"WHERE CAST({c} AS DOUBLE) >= lo * (1 - {t}) AND CAST({c} AS DOUBLE) <= hi * (1 + {t}))")
    last = f"s{len(encode.NUMERIC_FEATURES)}"
    return f"WITH {', '.join(steps)} SELECT source, line_no, is_fraud FROM {last}"


QUANTILE_TRIM_BY_CLASS_SQL = _trim_sql()
