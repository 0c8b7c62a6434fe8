"""Categorical encoding: sorted value dictionaries, code joins and one-hot vectors.

A dictionary is a small table ``(column_name, value, code)``: codes 0..n-1 in
ascending order of the exact values (binary string order, which is Unicode
code-point order). It is fitted on every table it will encode, so train and test
share codes. Its size is the vocabulary, not the data: the distinct is computed
with map-side partial aggregation and the numbering runs on the distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscope.session import new_work_dir

# Values of a dictionary, a few megabytes, that each task may hold.
BROADCAST_VALUES = 50_000


def value_dictionary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Codes for the distinct non-null values of each column, in ascending value order."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("string").alias("value")) for c in columns])
    distinct = (df.select(F.inline(pairs)).where(F.col("value").isNotNull())
                .distinct())
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def encode_columns(df: DataFrame, dictionary: DataFrame, columns: list[str],
                   broadcast_values: int = BROADCAST_VALUES) -> DataFrame:
    """Replaces each column by its code; rows whose value has no code drop out.

    The dictionary is written once and counted. Up to ``BROADCAST_VALUES`` values go to
    every task, so the rows stay where they are however often one value occurs; a
    larger vocabulary takes a shuffle join per column.
    """
    folder = new_work_dir(df.sparkSession, "dictionary")
    dictionary.write.mode("overwrite").parquet(folder)
    dictionary = df.sparkSession.read.parquet(folder)
    small = dictionary.count() <= broadcast_values
    out = df
    order = df.columns
    for c in columns:
        codes = (dictionary.where(F.col("column_name") == F.lit(c))
                 .select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}")))
        codes = F.broadcast(codes) if small else codes
        out = (out.join(codes, F.col(c).cast("string") == F.col(f"_v_{c}"), "inner")
               .drop(c, f"_v_{c}").withColumnRenamed(f"_c_{c}", c))
    return out.select(*order)


def dictionary_levels(dictionary: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """The ordered values of each column's dictionary, for one-hot widths.

    Only the vocabularies reach the driver, in one job; they fix the vector width.
    """
    rows = (dictionary.where(F.col("column_name").isin(*columns))
            .select("column_name", "value", "code").collect())
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for r in sorted(rows, key=lambda r: (r.column_name, r.code)):
        levels[r.column_name].append(r.value)
    return levels


def one_hot(c: Column, levels: list[str]) -> Column:
    """A double array with 1.0 at the value's level and 0.0 elsewhere; no level dropped."""
    return F.array(*[F.when(c == F.lit(v), 1.0).otherwise(0.0) for v in levels])


NUMERIC_FEATURES = ["amt", "age_when_trans", "lat", "long", "city_pop", "merch_lat",
                    "merch_long", "hour", "wday", "month"]


def feature_array(df: DataFrame, numeric: list[str] = NUMERIC_FEATURES,
                  vectors: tuple[str, ...] = ("category_onehot", "gender_onehot")) -> Column:
    """Numeric features as doubles, then the one-hot arrays, as one array column."""
    return F.concat(F.array(*[F.col(c).cast("double") for c in numeric]),
                    *[F.col(v) for v in vectors])
