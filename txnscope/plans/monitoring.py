"""Jobs that watch cards, merchants and deliveries over both transaction files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.operators import drift, history, versions
from txnscope.operators.encode import NUMERIC_FEATURES
from txnscope.plans import preparation as prep
from txnscope.plans import sqlparts as q
from txnscope.sources.tables import TRAIN


def current_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current line of every transaction in either file."""
    return versions.latest_lines(prep.both_valid_lines(spark, data_dir),
                                 ["cc_num", "merchant", "trans_ts", "amt", "is_fraud"])


_PAYMENTS = f"""(SELECT * FROM {q.both_lines()} QUALIFY row_number() OVER (
  PARTITION BY trans_num ORDER BY unix_time DESC, CAST(source = 'test' AS INTEGER) DESC, rownum DESC) = 1)"""


def card_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with what its card did in the day and week before: frauds come in bursts."""
    return history.history_features(current_payments(spark, data_dir)).select(
        "trans_num", "source", "line_no", "cc_num", "trans_ts", "amt", "n_1d", "amt_1d", "n_7d",
        "amt_7d", "seconds_since_previous", "is_fraud")


def _window_sql(what: str, seconds: int) -> str:
    return (f"coalesce({what} OVER (PARTITION BY cc_num ORDER BY CAST(epoch(ts) AS BIGINT) "
            f"RANGE BETWEEN {seconds} PRECEDING AND 1 PRECEDING), 0)")


CARD_HISTORY_FEATURES_SQL = f"""
SELECT trans_num, source, rownum AS line_no, cc_num, ts AS trans_ts, amt,
  {_window_sql('count(*)', history.DAY)} AS n_1d,
  round({_window_sql('sum(amt)', history.DAY)}, 2) AS amt_1d,
  {_window_sql('count(*)', history.WEEK)} AS n_7d,
  round({_window_sql('sum(amt)', history.WEEK)}, 2) AS amt_7d,
  CAST(epoch(ts) AS BIGINT) - max(CAST(epoch(ts) AS BIGINT)) OVER (
    PARTITION BY cc_num ORDER BY CAST(epoch(ts) AS BIGINT)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seconds_since_previous, is_fraud
FROM {_PAYMENTS}
"""


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where cards were used before they were defrauded: card data may have been stolen there."""
    return history.purchase_points(current_payments(spark, data_dir))


COMMON_PURCHASE_POINTS_SQL = f"""
WITH p AS {_PAYMENTS},
f AS (SELECT cc_num, min(ts) AS fraud FROM p WHERE is_fraud = 1 GROUP BY cc_num)
SELECT lower(trim(merchant)) AS merchant, count(DISTINCT p.cc_num) AS n_cards,
       count(DISTINCT p.cc_num) FILTER (WHERE ts < fraud) AS n_cards_hit_later,
       count(DISTINCT p.cc_num) FILTER (WHERE ts < fraud) / count(DISTINCT p.cc_num) AS hit_share
FROM p LEFT JOIN f ON f.cc_num = p.cc_num GROUP BY 1
"""


def file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature of the test file has moved from the train file."""
    rows = prep.prepare_model(spark, data_dir).withColumn("is_train", F.col("source") == TRAIN)
    return drift.distribution_distances(rows, NUMERIC_FEATURES, ["category", "gender"], "is_train").select(
        "feature", F.col("n_first").alias("n_train"), F.col("n_second").alias("n_test"), "distance")


def _drift_sql(feature: str, is_text: bool) -> str:
    running = "" if is_text else "OVER (ORDER BY v)"
    rows = [f"sum(CAST(source = '{source}' AS INTEGER))" for source in ("train", "test")]
    gap = " - ".join(f"{'sum' if running else ''}({n}) {running} / nullif(sum({n}) OVER (), 0)" for n in rows)
    total = "sum(abs(gap)) / 2" if is_text else "max(abs(gap))"
    return f"""
SELECT '{feature}' AS feature,
  (SELECT count({feature}) FROM m WHERE source = 'train') AS n_train,
  (SELECT count({feature}) FROM m WHERE source = 'test') AS n_test,
  (SELECT {total} FROM (SELECT {gap} AS gap FROM (SELECT source, {feature} AS v FROM m
                        WHERE {feature} IS NOT NULL) GROUP BY v)) AS distance"""


FILE_DRIFT_SQL = f"WITH m AS ({prep.PREPARE_MODEL_SQL})" + " UNION ALL ".join(
    [_drift_sql(name, False) for name in NUMERIC_FEATURES]
    + [_drift_sql(name, True) for name in ("category", "gender")])
