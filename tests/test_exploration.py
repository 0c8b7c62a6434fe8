"""Exploration jobs against their DuckDB statements, on a small and an odd table set."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from txnscope.operators.profile import night_of
from txnscope.plans import exploration as ex

CASES = [
    (ex.amount_histogram, ex.AMOUNT_HISTOGRAM_SQL),
    (ex.amount_fraud_share, ex.AMOUNT_FRAUD_SHARE_SQL),
    (ex.fraud_by_amount, ex.FRAUD_BY_AMOUNT_SQL),
    (ex.fraud_by_age, ex.FRAUD_BY_AGE_SQL),
    (ex.fraud_by_city_population, ex.FRAUD_BY_CITY_POPULATION_SQL),
    (ex.fraud_by_gender, ex.FRAUD_BY_GENDER_SQL),
    (ex.fraud_by_hour, ex.FRAUD_BY_HOUR_SQL),
    (ex.fraud_by_weekday, ex.FRAUD_BY_WEEKDAY_SQL),
    (ex.fraud_by_month, ex.FRAUD_BY_MONTH_SQL),
    (ex.fraud_by_category, ex.FRAUD_BY_CATEGORY_SQL),
    (ex.fraud_profile, ex.FRAUD_PROFILE_SQL),
    (ex.category_rate_in_band, ex.CATEGORY_RATE_IN_BAND_SQL),
    (ex.fraud_rate_by_state, ex.FRAUD_RATE_BY_STATE_SQL),
    (ex.fraud_by_category_hour, ex.FRAUD_BY_CATEGORY_HOUR_SQL),
    (ex.fraud_by_merchant, ex.FRAUD_BY_MERCHANT_SQL),
    (ex.fraud_by_state_outline, ex.FRAUD_BY_STATE_OUTLINE_SQL),
    (ex.card_night_bursts, ex.CARD_NIGHT_BURSTS_SQL),
    (ex.merchant_points, ex.MERCHANT_POINTS_SQL),
    (ex.merchant_density, ex.MERCHANT_DENSITY_SQL),
    (ex.correlation_matrix, ex.CORRELATION_MATRIX_SQL),
    (ex.correlation_of_correlations, ex.CORRELATION_OF_CORRELATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_matches_sql_on_small_tables(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


def test_histogram_has_sixty_bins(spark, small_dir):
    rows = ex.amount_histogram(spark, small_dir).collect()
    assert [r.Amount_bins for r in sorted(rows)] == list(range(0, 1500, 25))


def test_night_of_boundaries(spark):
    times = [dt.datetime(2024, 1, 1, 22, 0, 0), dt.datetime(2024, 1, 2, 4, 59, 59),
             dt.datetime(2024, 1, 2, 5, 0, 0), dt.datetime(2024, 1, 1, 21, 59, 59),
             dt.datetime(2024, 3, 1, 0, 0, 0)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    got = [r[0] for r in df.select(night_of(F.col("ts"))).collect()]
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 1), None, None, dt.date(2024, 2, 29)]
