"""The whole exploration as one job: every chart's data set, written to a report folder.

Loads both files, prepares and encodes them, then writes the fraud profiles, the
amount histogram, the map counts, the correlation matrices, the neighbour
decision surface, the two-component projection and the balanced scatter sample.
The prepared train lines are checkpointed once and shared by all the profile
data sets, so the raw files are parsed and de-duplicated once, not per chart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.operators import correlation as corr_ops
from txnscope.operators import encode, profile, sampling
from txnscope.operators.prepare import (distinct_lines, valid_lines, with_age,
                                        with_calendar)
from txnscope.plans import modelling, neighbors, preparation
from txnscope.session import new_work_dir
from txnscope.sources.tables import TRAIN, read_both, read_file, read_states


def write_exploration_report(spark: SparkSession, data_dir: str, out_dir: str,
                             seed: int = 0) -> list[tuple[str, int, str]]:
    """Writes each data set under ``out_dir``; returns (name, rows, path) per data set."""
    train = valid_lines(read_file(spark, data_dir, TRAIN)).checkpoint(eager=True)
    raw_train = distinct_lines(read_file(spark, data_dir, TRAIN)).checkpoint(eager=True)
    both = valid_lines(read_both(spark, data_dir), ("source", "rownum"))
    dictionary = encode.value_dictionary(both, preparation.ENCODED_COLUMNS)
    features = with_calendar(with_age(train)).select(*corr_ops.EXPLORATION_FEATURES)
    matrix = corr_ops.correlation_matrix(features, corr_ops.EXPLORATION_FEATURES)
    histogram = profile.amount_histogram(train)
    scatter = with_age(train).select(F.col("rownum").alias("line_no"), "category", "amt",
                                     "is_fraud", "age_when_trans")
    sets: dict[str, DataFrame] = {
        "dictionary": dictionary,
        "amount_histogram": histogram,
        "amount_fraud_share": profile.amount_fraud_share(histogram),
        "fraud_profile": profile.fraud_profile(train),
        "category_rate_in_band": profile.category_rate_in_band(train),
        "fraud_rate_by_state": profile.fraud_rate_by_state(raw_train,
                                                           read_states(spark, data_dir)),
        "fraud_by_category_hour": profile.fraud_by_category_hour(train),
        "merchant_density": profile.merchant_density(raw_train),
        "correlation_matrix": matrix,
        "correlation_of_correlations": corr_ops.correlation_of_correlations(
            matrix, corr_ops.EXPLORATION_FEATURES),
        "balanced_sample_by_category": sampling.balanced_sample_by_group(
            scatter, "category", seed, ["line_no"]),
        "knn_decision_surface": neighbors.knn_decision_surface(spark, data_dir),
        "pca_2d": modelling.pca_2d(spark, data_dir),
    }
    index = []
    for name, df in sets.items():
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        index.append((name, spark.read.parquet(path).count(), path))
    return index


def fraud_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the exploration; one row per written data set: name, rows and location."""
    out_dir = new_work_dir(spark, "exploration-report")
    index = write_exploration_report(spark, data_dir, out_dir)
    return spark.createDataFrame(index, "dataset string, n_rows bigint, path string")
