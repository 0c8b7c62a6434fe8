"""Rule jobs over the test file: flags and the rules' confusion matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.functions.parsing import hour_of
from txnscope.operators import rules
from txnscope.operators.prepare import valid_lines
from txnscope.plans import sqlparts as q
from txnscope.session import new_work_dir
from txnscope.sources.tables import TEST, read_file


def test_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct test lines with a valid payment time, parsed."""
    return valid_lines(read_file(spark, data_dir, TEST))


def rule_night_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags test payments of 600 to 1300 dollars made at night."""
    lines = test_lines(spark, data_dir)
    return lines.select(
        F.col("rownum").alias("line_no"), "trans_num", "amt",
        hour_of(F.col("trans_ts")).alias("hour"), "is_fraud",
        rules.night_rules_flag(F.col("trans_ts"), F.col("amt"), F.col("category"))
        .alias("simple_fraud"))


def rule_night_category(spark: SparkSession, data_dir: str,
                        category: str | None = None) -> DataFrame:
    """The night amount rule, extended with a wider band for one chosen category."""
    lines = test_lines(spark, data_dir)
    return lines.select(
        F.col("rownum").alias("line_no"), "trans_num", "category", "amt", "is_fraud",
        rules.night_rules_flag(F.col("trans_ts"), F.col("amt"), F.col("category"), category)
        .alias("simple_fraud"))


def write_rule_results(spark: SparkSession, data_dir: str, out_dir: str,
                       category: str | None = None) -> None:
    """Writes the flagged lines and the confusion matrix beside them."""
    flagged = rule_night_category(spark, data_dir, category)
    flagged.write.mode("overwrite").parquet(f"{out_dir}/flagged")
    written = spark.read.parquet(f"{out_dir}/flagged")
    rules.crosstab(written, "is_fraud", "simple_fraud", levels=[0, 1]) \
        .write.mode("overwrite").parquet(f"{out_dir}/confusion")


def rule_confusion(spark: SparkSession, data_dir: str,
                   category: str | None = None) -> DataFrame:
    """Actual label against rule verdict over the test lines, all four cells; written."""
    folder = new_work_dir(spark, "rule-results")
    write_rule_results(spark, data_dir, folder, category)
    return spark.read.parquet(f"{folder}/confusion")


_NIGHT = "(hour(ts) >= 22 OR hour(ts) <= 4)"


def _flag_sql(category: str | None) -> str:
    flag = f"(amt BETWEEN 600 AND 1300 AND {_NIGHT})"
    if category is not None:
        flag = f"({flag} OR (category = '{category}' AND amt BETWEEN 250 AND 1300 AND {_NIGHT}))"
    return f"CAST(coalesce({flag}, false) AS INTEGER)"


RULE_NIGHT_AMOUNT_SQL = f"""
SELECT rownum AS line_no, trans_num, amt, CAST(hour(ts) AS INTEGER) AS hour, is_fraud,
       {_flag_sql(None)} AS simple_fraud
FROM {q.lines('txn_test')}
"""

RULE_NIGHT_CATEGORY_SQL = f"""
SELECT rownum AS line_no, trans_num, category, amt, is_fraud, {_flag_sql(None)} AS simple_fraud
FROM {q.lines('txn_test')}
"""


def rule_confusion_sql(category: str | None = None) -> str:
    return f"""
WITH f AS (SELECT is_fraud, {_flag_sql(category)} AS p FROM {q.lines('txn_test')}),
g AS (SELECT a.v AS actual, b.v AS predicted FROM (VALUES (0), (1)) a(v), (VALUES (0), (1)) b(v))
SELECT CAST(g.actual AS INTEGER) AS actual, CAST(g.predicted AS INTEGER) AS predicted,
       CAST(count(f.p) AS BIGINT) AS n
FROM g LEFT JOIN f ON f.is_fraud = g.actual AND f.p = g.predicted
GROUP BY g.actual, g.predicted
"""


RULE_CONFUSION_SQL = rule_confusion_sql()
