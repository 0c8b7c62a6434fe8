"""Exploration jobs over the train file: fraud profiles, histogram, map and correlations.

Each job takes a Spark session and the folder holding the transaction tables,
and returns a lazy DataFrame. The SQL constants beside them state the same
results in DuckDB over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.operators import correlation as corr_ops
from txnscope.operators import profile as ops
from txnscope.operators.prepare import (distinct_lines, valid_lines, with_age,
                                        with_calendar)
from txnscope.plans import sqlparts as q
from txnscope.sources.tables import TRAIN, read_file, read_states


def train_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct train lines with a valid payment time, parsed; only ``columns`` if given."""
    return valid_lines(read_file(spark, data_dir, TRAIN), columns=columns)


def raw_train_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct train lines as delivered, time text unchecked; only ``columns`` if given."""
    return distinct_lines(read_file(spark, data_dir, TRAIN), columns=columns)


# --- amount histogram ---------------------------------------------------------

def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count and share in 60 bins of 25 dollars over [0, 1500), empty bins included."""
    return ops.amount_histogram(train_lines(spark, data_dir, "amt", "is_fraud"))


def amount_fraud_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 25-dollar bin, the percentages of fraud and non-fraud lines (the stacked bars)."""
    return ops.amount_fraud_share(ops.amount_histogram(train_lines(spark, data_dir, "amt", "is_fraud")))


AMOUNT_HISTOGRAM_SQL = f"""
WITH l AS {q.lines('txn_train')},
b AS (SELECT CAST(floor(amt / 25) AS INTEGER) AS bin, is_fraud FROM l
      WHERE amt >= 0 AND amt < 1500),
a AS (SELECT bin, count(*) AS n, sum(is_fraud) AS f FROM b GROUP BY bin)
SELECT CAST(e.bin * 25 AS INTEGER) AS Amount_bins,
       CAST(coalesce(a.n, 0) AS BIGINT) AS Total_trans,
       CAST(coalesce(a.f, 0) AS BIGINT) AS Total_fraud,
       coalesce(CAST(a.f AS DOUBLE) / CAST(a.n AS DOUBLE) * CAST(100 AS DOUBLE),
                CAST(0 AS DOUBLE)) AS Perc
FROM range(60) e(bin) LEFT JOIN a ON a.bin = e.bin
"""

AMOUNT_FRAUD_SHARE_SQL = f"""
SELECT Amount_bins, Perc AS Fraud, CAST(100 AS DOUBLE) - Perc AS "No fraud"
FROM ({AMOUNT_HISTOGRAM_SQL})
"""

# --- single-dimension profiles -----------------------------------------------


def fraud_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count and percentage per 500-dollar amount bucket."""
    return ops.fraud_by_dimension(train_lines(spark, data_dir, "amt", "is_fraud"), "amount", "amount_bucket")


def fraud_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count and percentage per five-year bucket of age at payment."""
    return ops.fraud_by_dimension(train_lines(spark, data_dir, "trans_ts", "dob_date", "is_fraud"), "age", "age_bucket")


def fraud_by_city_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count and percentage per 50,000-inhabitant bucket of city population."""
    return ops.fraud_by_dimension(train_lines(spark, data_dir, "city_pop", "is_fraud"), "city_pop", "city_pop_bucket")


def fraud_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count and percentage per gender value, exact text."""
    return ops.fraud_by_dimension(train_lines(spark, data_dir, "gender", "is_fraud"), "gender", "gender")


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count and percentage per hour of payment."""
    return ops.fraud_by_dimension(train_lines(spark, data_dir, "trans_ts", "is_fraud"), "hour", "hour")


def fraud_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count and percentage per weekday of payment, Monday 0."""
    return ops.fraud_by_dimension(train_lines(spark, data_dir, "trans_ts", "is_fraud"), "wday", "wday")


def fraud_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count and percentage per calendar month, years pooled."""
    return ops.fraud_by_dimension(train_lines(spark, data_dir, "trans_ts", "is_fraud"), "month", "month")


def fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count and percentage per spending category, exact text."""
    return ops.fraud_by_dimension(train_lines(spark, data_dir, "category", "is_fraud"), "category", "category")


PROFILE_COLUMNS = ("amt", "trans_ts", "dob_date", "city_pop", "gender", "category", "is_fraud")


def fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight profiles as one long table from one scan."""
    return ops.fraud_profile(train_lines(spark, data_dir, *PROFILE_COLUMNS))


_PCT = ("CAST(sum(is_fraud) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE)")
# DuckDB expressions of the eight profile keys over the valid lines.
_SQL_DIMENSIONS = {
    "amount": ("CAST(500 AS DOUBLE) * floor(amt / 500)", "DOUBLE"),
    "age": ("CAST(5 AS DOUBLE) * floor(age_when_trans / 5)", "DOUBLE"),
    "city_pop": ("CAST(50000 AS DOUBLE) * floor(CAST(city_pop AS DOUBLE) / 50000)", "DOUBLE"),
    "gender": ("gender", "VARCHAR"),
    "hour": ("hour(ts)", "INTEGER"),
    "wday": ("isodow(ts) - 1", "INTEGER"),
    "month": ("month(ts)", "INTEGER"),
    "category": ("category", "VARCHAR"),
}


def _fraud_by_sql(dimension: str, name: str) -> str:
    expr, typ = _SQL_DIMENSIONS[dimension]
    return f"""
SELECT CAST({expr} AS {typ}) AS {name}, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(sum(is_fraud) AS BIGINT) AS fraud_count, {_PCT} AS fraud_pct
FROM {q.lines('txn_train')} WHERE ({expr}) IS NOT NULL GROUP BY 1
"""


FRAUD_BY_AMOUNT_SQL = _fraud_by_sql("amount", "amount_bucket")
FRAUD_BY_AGE_SQL = _fraud_by_sql("age", "age_bucket")
FRAUD_BY_CITY_POPULATION_SQL = _fraud_by_sql("city_pop", "city_pop_bucket")
FRAUD_BY_GENDER_SQL = _fraud_by_sql("gender", "gender")
FRAUD_BY_HOUR_SQL = _fraud_by_sql("hour", "hour")
FRAUD_BY_WEEKDAY_SQL = _fraud_by_sql("wday", "wday")
FRAUD_BY_MONTH_SQL = _fraud_by_sql("month", "month")
FRAUD_BY_CATEGORY_SQL = _fraud_by_sql("category", "category")


def _profile_branch(dimension: str) -> str:
    expr, typ = _SQL_DIMENSIONS[dimension]
    text = expr if typ == "VARCHAR" else f"CAST(CAST({expr} AS BIGINT) AS VARCHAR)"
    return (f"SELECT '{dimension}' AS dimension, {text} AS bucket, is_fraud FROM l "
            f"WHERE ({expr}) IS NOT NULL")


FRAUD_PROFILE_SQL = f"""
WITH l AS {q.lines('txn_train')},
p AS ({' UNION ALL '.join(_profile_branch(d) for d in _SQL_DIMENSIONS)})
SELECT dimension, bucket, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(sum(is_fraud) AS BIGINT) AS fraud_count, {_PCT} AS fraud_pct
FROM p GROUP BY dimension, bucket
"""

# --- banded and grouped rates ------------------------------------------------


def category_rate_in_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud fraction per category among payments of 250 to 1300 dollars."""
    return ops.category_rate_in_band(train_lines(spark, data_dir, "amt", "category", "is_fraud"))


CATEGORY_RATE_IN_BAND_SQL = f"""
SELECT category, CAST(count(*) AS BIGINT) AS n_lines, avg(is_fraud) AS fraud_rate
FROM {q.lines('txn_train')} WHERE amt BETWEEN 250 AND 1300 AND category IS NOT NULL
GROUP BY category
"""


def fraud_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud fraction per cardholder state over the raw train lines, with state names."""
    return ops.fraud_rate_by_state(raw_train_lines(spark, data_dir, "state", "is_fraud"),
                                   read_states(spark, data_dir))


FRAUD_RATE_BY_STATE_SQL = f"""
WITH r AS (SELECT state, CAST(count(*) AS BIGINT) AS n_lines, avg(is_fraud) AS fraud_rate
           FROM {q.raw_lines('txn_train')} WHERE state IS NOT NULL GROUP BY state)
SELECT r.state, s.state_name, r.n_lines, r.fraud_rate
FROM r LEFT JOIN state_outlines s ON s.state = r.state
"""


def fraud_by_state_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each map-layer state with its outline ring and fraud rate over the raw train lines."""
    return ops.fraud_by_state_outline(raw_train_lines(spark, data_dir, "state", "is_fraud"),
                                      read_states(spark, data_dir))


FRAUD_BY_STATE_OUTLINE_SQL = f"""
WITH r AS (SELECT state, CAST(count(*) AS BIGINT) AS n_lines, avg(is_fraud) AS fraud_rate
           FROM {q.raw_lines('txn_train')} WHERE state IS NOT NULL GROUP BY state)
SELECT s.state, s.state_name, s.srid, s.outline, CAST(coalesce(r.n_lines, 0) AS BIGINT) AS n_lines,
       r.fraud_rate
FROM state_outlines s LEFT JOIN r ON r.state = s.state
"""


def fraud_by_category_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and fraud count per occurring (category, hour) pair."""
    return ops.fraud_by_category_hour(train_lines(spark, data_dir, "category", "trans_ts", "is_fraud"))


FRAUD_BY_CATEGORY_HOUR_SQL = f"""
SELECT category, CAST(hour(ts) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(sum(is_fraud) AS BIGINT) AS fraud_count
FROM {q.lines('txn_train')} WHERE category IS NOT NULL GROUP BY 1, 2
"""

def fraud_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count and rate per merchant, with its share of all lines and of all frauds."""
    return ops.fraud_by_merchant(train_lines(spark, data_dir, "merchant", "is_fraud"))


FRAUD_BY_MERCHANT_SQL = f"""
WITH m AS (SELECT merchant, CAST(count(*) AS BIGINT) AS n_lines,
                  CAST(sum(is_fraud) AS BIGINT) AS fraud_count
           FROM {q.lines('txn_train')} WHERE merchant IS NOT NULL GROUP BY merchant),
t AS (SELECT sum(n_lines) AS tl, sum(fraud_count) AS tf FROM m)
SELECT merchant, n_lines, fraud_count, CAST(fraud_count AS DOUBLE) / n_lines AS fraud_rate,
       CAST(n_lines AS DOUBLE) / t.tl AS line_share,
       CASE WHEN t.tf > 0 THEN CAST(fraud_count AS DOUBLE) / t.tf END AS fraud_share
FROM m, t
"""


def card_night_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card and night (22:00 to 04:59), runs of two or more payments and their frauds."""
    return ops.card_night_bursts(train_lines(spark, data_dir, "cc_num", "trans_ts", "amt", "is_fraud"))


CARD_NIGHT_BURSTS_SQL = f"""
WITH n AS (SELECT cc_num, ts, amt, is_fraud,
                  CASE WHEN hour(ts) >= 22 THEN CAST(ts AS DATE)
                       WHEN hour(ts) <= 4 THEN CAST(ts AS DATE) - 1 END AS night
           FROM {q.lines('txn_train')} WHERE cc_num IS NOT NULL)
SELECT cc_num, night, CAST(count(*) AS BIGINT) AS n_payments,
       CAST(sum(is_fraud) AS BIGINT) AS fraud_count,
       CAST(sum(is_fraud) AS DOUBLE) / count(*) AS fraud_share,
       min(ts) AS first_payment, max(ts) AS last_payment, sum(amt) AS total_amt
FROM n WHERE night IS NOT NULL GROUP BY cc_num, night HAVING count(*) >= 2
"""

# --- map ----------------------------------------------------------------------


def merchant_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each train line's merchant location as a map point with its label."""
    return ops.merchant_points(raw_train_lines(spark, data_dir, "trans_num", "merch_lat", "merch_long", "is_fraud"))


MERCHANT_POINTS_SQL = f"""
SELECT rownum AS line_no, trans_num,
       CASE WHEN merch_long IS NOT NULL AND merch_lat IS NOT NULL
            THEN struct_pack(lon := merch_long, lat := merch_lat, srid := CAST(4326 AS INTEGER))
       END AS point, is_fraud
FROM {q.raw_lines('txn_train')}
"""


def merchant_density(spark: SparkSession, data_dir: str, cell: float = 0.5) -> DataFrame:
    """Lines and frauds per half-degree cell of merchant location."""
    return ops.merchant_density(raw_train_lines(spark, data_dir, "merch_lat", "merch_long", "is_fraud"), cell)


MERCHANT_DENSITY_SQL = f"""
SELECT CAST(0.5 AS DOUBLE) * floor(merch_long / CAST(0.5 AS DOUBLE)) AS cell_lon,
       CAST(0.5 AS DOUBLE) * floor(merch_lat / CAST(0.5 AS DOUBLE)) AS cell_lat,
       CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(is_fraud) AS BIGINT) AS n_frauds
FROM {q.raw_lines('txn_train')}
WHERE merch_long IS NOT NULL AND merch_lat IS NOT NULL GROUP BY 1, 2
"""

# --- correlations -------------------------------------------------------------


def exploration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight numeric exploration features of the valid train lines."""
    df = with_calendar(with_age(train_lines(spark, data_dir)))
    return df.select(*corr_ops.EXPLORATION_FEATURES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of the eight exploration features, pairwise non-null."""
    return corr_ops.correlation_matrix(exploration_features(spark, data_dir),
                                       corr_ops.EXPLORATION_FEATURES)


def correlation_of_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation between the columns of the eight-feature correlation matrix."""
    matrix = correlation_matrix(spark, data_dir)
    return corr_ops.correlation_of_correlations(matrix, corr_ops.EXPLORATION_FEATURES)


def _sql_corr(x: str, y: str) -> str:
    den = f"sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))"
    return f"CASE WHEN {den} > 0 THEN regr_sxy({y}, {x}) / {den} END"


def _sql_matrix(source: str, variables: list[str]) -> str:
    aggs, branches = [], []
    for i, a in enumerate(variables):
        for j, b in enumerate(variables):
            if i <= j:
                aggs.append(f"{_sql_corr(f'CAST({a} AS DOUBLE)', f'CAST({b} AS DOUBLE)')}"
                            f" AS c_{i}_{j}")
            lo, hi = min(i, j), max(i, j)
            branches.append(f"SELECT '{a}' AS row_var, '{b}' AS col_var, "
                            f"c_{lo}_{hi} AS corr FROM m")
    return (f"WITH m AS (SELECT {', '.join(aggs)} FROM {source}) "
            + " UNION ALL ".join(branches))


_SQL_FEATURES = {
    "amt": "amt", "age_when_trans": "age_when_trans", "city_pop": "city_pop",
    "merch_lat": "merch_lat", "merch_long": "merch_long", "hour": "hour(ts)",
    "wday": "isodow(ts) - 1", "month": "month(ts)",
}
_FEATURE_ROWS = (f"(SELECT {', '.join(f'{e} AS {n}' for n, e in _SQL_FEATURES.items())} "
                 f"FROM {q.lines('txn_train')})")

CORRELATION_MATRIX_SQL = _sql_matrix(_FEATURE_ROWS, corr_ops.EXPLORATION_FEATURES)

_WIDE_MATRIX = ("(SELECT row_var, "
                + ", ".join(f"max(corr) FILTER (WHERE col_var = '{v}') AS {v}"
                            for v in corr_ops.EXPLORATION_FEATURES)
                + f" FROM ({CORRELATION_MATRIX_SQL}) GROUP BY row_var)")

CORRELATION_OF_CORRELATIONS_SQL = _sql_matrix(_WIDE_MATRIX, corr_ops.EXPLORATION_FEATURES)
