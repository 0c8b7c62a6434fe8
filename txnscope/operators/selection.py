"""Exact quantiles of large groups, by counting value ranges and narrowing to the wanted rank."""

from __future__ import annotations

from math import ceil, floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 4096  # value ranges that one pass counts for each quantile


def values_at_ranks(df: DataFrame, group: str, value: str,
                    wanted: list[tuple[int, int]]) -> dict[tuple[int, int], float]:
    """The value at each wanted (group, rank); ranks start at 0 and leave out nulls.

    Each pass counts the rows in equal ranges between two values that enclose the wanted
    one, and goes on within the range that holds it, until that has a single value. Two or
    three passes do for amounts in cents. Only counts leave the executors, and no task
    sorts or holds a group. Groups are few, as classes are.
    """
    x = F.col(value).cast("double")
    ends = {row[0]: (row.low, row.high) for row in df.where(x.isNotNull()).groupBy(group).agg(
        F.min(x).alias("low"), F.max(x).alias("high")).collect()}
    # Per target: the enclosing values, and the rank among the rows between them.
    places = {target: (*ends[target[0]], target[1]) for target in wanted}
    while moving := [target for target, (low, high, _) in places.items() if low < high]:
        counted = []
        for number, target in enumerate(moving):
            low, high, _ = places[target]
            # Halves keep the difference of very large values finite.
            step = F.floor((x / 2 - low / 2) / (high / 2 - low / 2) * RANGES)
            counted.append(F.when((F.col(group) == target[0]) & x.between(low, high), F.struct(
                F.lit(number).alias("number"), F.least(step, F.lit(RANGES - 1)).alias("step"), x.alias("x"))))
        rows = df.select(F.inline(F.filter(F.array(*counted), lambda each: each.isNotNull())))
        ranges = rows.groupBy("number", "step").agg(
            F.count("*").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).collect()
        for number, target in enumerate(moving):
            rank = places[target][2]
            for row in sorted((row for row in ranges if row.number == number), key=lambda row: row.step):
                if rank < row.n:
                    places[target] = (row.low, row.high, rank)
                    break
                rank -= row.n
    return {target: low for target, (low, _, _) in places.items()}


def exact_quantiles(df: DataFrame, group: str, value: str,
                    shares: list[float]) -> dict[int, list[float]]:
    """Per group the quantiles of a column, linearly interpolated between neighbouring ranks.

    Groups without any value are left out.
    """
    sizes = {row[0]: row.n for row in df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
             .groupBy(group).agg(F.count("*").alias("n")).collect()}
    places = {(name, share): share * (n - 1) for name, n in sizes.items() for share in shares}
    found = values_at_ranks(df, group, value, sorted({
        (name, end(place)) for (name, _), place in places.items() for end in (floor, ceil)}))

    def between(name: int, place: float) -> float:
        low, high = found[name, floor(place)], found[name, ceil(place)]
        return low if low == high else (ceil(place) - place) * low + (place - floor(place)) * high

    return {name: [between(name, places[name, share]) for share in shares] for name in sizes}
