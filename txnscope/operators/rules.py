"""Hand-written fraud rules and confusion counts.

The rules flag night payments in an amount band: 600 to 1300 dollars between
22:00:00 and 04:59:59, and optionally 250 to 1300 dollars at night in one chosen
category. Both are single column expressions evaluated in the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.functions.parsing import is_night

NIGHT_LOW, NIGHT_HIGH = 600.0, 1300.0
CATEGORY_LOW, CATEGORY_HIGH = 250.0, 1300.0


def night_amount_flag(ts: Column, amt: Column, low: float = NIGHT_LOW,
                      high: float = NIGHT_HIGH) -> Column:
    return amt.between(low, high) & is_night(ts)


def night_rules_flag(ts: Column, amt: Column, category: Column,
                     chosen: str | None = None) -> Column:
    """The night amount rule, ORed with the wider band in the chosen category.

    With no category chosen only the first rule applies: the second rule, as
    first written, compared a 0/1 mask with a category code and never fired.
    """
    flag = night_amount_flag(ts, amt)
    if chosen is not None:
        flag = flag | ((category == F.lit(chosen))
                       & night_amount_flag(ts, amt, CATEGORY_LOW, CATEGORY_HIGH))
    return F.coalesce(flag, F.lit(False)).cast("int")


def crosstab(df: DataFrame, actual: str, predicted: str,
             levels: list[int] | None = None) -> DataFrame:
    """Counts of (actual, predicted) over a product of levels, zero cells included.

    With ``levels`` given, every pair of them appears. Without, the levels are
    those observed in each column, so a class that is never predicted has no
    column. The level sets are tiny; the counts come from one aggregation.
    """
    counts = df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")) \
               .agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    if levels is not None:
        grid = spark.createDataFrame([(a, p) for a in levels for p in levels],
                                     "actual int, predicted int")
    else:
        sets = df.agg(F.collect_set(actual).alias("a"), F.collect_set(predicted).alias("p"))
        grid = (sets.select(F.explode("a").alias("actual"), "p")
                .select("actual", F.explode("p").alias("predicted")))
    return (grid.join(counts, ["actual", "predicted"], "left")
            .select(F.col("actual").cast("int"), F.col("predicted").cast("int"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
