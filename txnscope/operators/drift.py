"""How far the distribution of a column moved between two sets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 1 << 14  # value ranges per numeric column, each ordered by a task of its own


def distribution_distances(rows: DataFrame, numbers: list[str], texts: list[str],
                           is_first: str) -> DataFrame:
    """(feature, n_first, n_second, distance): one row for each column.

    ``is_first`` is the boolean column that tells the sets apart. Numbers: the largest
    difference between the shares of both sets up to any value. Texts: half of all
    differences between the shares of a value. Nulls do not count; without values on one
    side the distance is null.

    Equal values are added up first. Numbers then fall into ranges, whose totals are summed
    in order; within a range, the values follow in order from there.
    """
    values = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("x"),
                                F.lit(None).cast("string").alias("text")) for name in numbers],
                     *[F.struct(F.lit(name).alias("feature"), F.lit(None).cast("double").alias("x"),
                                F.col(name).alias("text")) for name in texts])
    counts = (rows.select(is_first, F.inline(values)).where("x IS NOT NULL OR text IS NOT NULL")
              .groupBy("feature", "x", "text").agg(
                  F.count_if(is_first).alias("a"), F.count_if(~F.col(is_first)).alias("b"))
              .checkpoint(eager=True))
    totals = counts.groupBy("feature").agg(F.sum("a").alias("n_first"), F.sum("b").alias("n_second"),
                                           F.min("x").alias("low"), F.max("x").alias("high"))
    # One row per column.
    counts = counts.join(F.broadcast(totals), "feature").withColumn("range", F.coalesce(F.floor(
        F.try_divide(F.col("x") - F.col("low"), F.col("high") - F.col("low")) * RANGES), F.lit(0)))
    before = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.where("x IS NOT NULL").groupBy("feature", "range").agg(
        F.sum("a").alias("a"), F.sum("b").alias("b")).select("feature", "range", *[
            F.coalesce(F.sum(side).over(before), F.lit(0)).alias(f"{side}_before") for side in "ab"])
    within = Window.partitionBy("feature", "range").orderBy("x")
    up_to = [(F.col(f"{side}_before") + F.sum(side).over(within)) for side in "ab"]
    gaps = counts.where("x IS NOT NULL").join(ranges, ["feature", "range"]).select("feature", F.abs(
        F.try_divide(up_to[0], "n_first") - F.try_divide(up_to[1], "n_second")).alias("gap"))
    largest = gaps.groupBy("feature").agg(F.max("gap").alias("distance"))
    apart = F.abs(F.try_divide("a", "n_first") - F.try_divide("b", "n_second"))
    halves = counts.where("text IS NOT NULL").groupBy("feature").agg((F.sum(apart) / 2).alias("distance"))
    features = rows.sparkSession.createDataFrame([(name,) for name in numbers + texts], "feature string")
    return (features.join(totals, "feature", "left").join(largest.union(halves), "feature", "left")
            .select("feature", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_first", "n_second")],
                    "distance"))
