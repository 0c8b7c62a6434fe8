"""Pearson correlation matrices as long tables ``(row_var, col_var, corr)``.

All pairs come from one aggregation: Spark's ``regr_sxx``, ``regr_syy`` and
``regr_sxy`` keep centred moments merged pairwise across partitions, which stays
accurate for population-sized values where raw sums of squares would cancel,
and they skip a row for a pair only when one of its two values is null. A
constant variable, or fewer than two rows, gives a null correlation, not an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXPLORATION_FEATURES = ["amt", "age_when_trans", "city_pop", "merch_lat", "merch_long",
                        "hour", "wday", "month"]


def correlation_matrix(df: DataFrame, variables: list[str]) -> DataFrame:
    """The full ``len(variables)``-squared matrix; symmetric, diagonal 1 unless null."""
    aggs = []
    for i, a in enumerate(variables):
        for b in variables[i:]:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            sxy = F.regr_sxy(y, x)
            den = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
            aggs.append(F.try_divide(sxy, den).alias(f"{a}\u0001{b}"))
    wide = df.agg(*aggs)
    cells = []
    for i, a in enumerate(variables):
        for j, b in enumerate(variables):
            name = f"{a}\u0001{b}" if i <= j else f"{b}\u0001{a}"
            cells.append(F.struct(F.lit(a).alias("row_var"), F.lit(b).alias("col_var"),
                                  F.col(f"`{name}`").alias("corr")))
    return wide.select(F.inline(F.array(*cells)))


def correlation_of_correlations(matrix: DataFrame, variables: list[str]) -> DataFrame:
    """Correlation between the columns of a correlation matrix, its rows as observations."""
    wide = (matrix.groupBy("row_var").pivot("col_var", variables)
            .agg(F.first("corr")))
    return correlation_matrix(wide, variables)
