"""Exact ranks without a one-task sort.

Sampling, splitting and file-order cuts need each row's exact rank in some
order (a seeded hash, or the line number), compared with a few cut points. A
global sort or a window over the whole table would put every row through one
task. Instead:

1. Each row gets a coarse bucket that is monotone in the order key (the top
   bits of a hash, or a slice of the line-number range).
2. Rows are counted per (group, bucket): a table bounded by groups x buckets,
   whatever the data size. A window over that small table gives each bucket
   the number of rows before it.
3. A bucket wholly between two cuts labels its rows directly, with no shuffle.
   Only the few buckets that straddle a cut are ranked row by row, by a window
   partitioned on (group, bucket), each holding about rows / buckets rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 16


def hash_bucket(h: Column, bits: int = HASH_BUCKET_BITS) -> Column:
    """Top bits of a signed 64-bit hash; ascending in the hash itself."""
    return F.shiftright(h, 64 - bits).cast("int")


def range_bucket(x: Column, low: Column, high: Column, buckets: int = 1 << HASH_BUCKET_BITS) -> Column:
    """Bucket of a long in [low, high], ascending in x, at most ``buckets`` values."""
    width = F.greatest(F.ceil((high - low + F.lit(1)) / F.lit(buckets)), F.lit(1))
    return F.floor((x - low) / width).cast("int")


def rank_bands(df: DataFrame, bucket: Column, order: list[Column], cuts: list[Column],
               groups: list[str] | None = None, limits: DataFrame | None = None) -> DataFrame:
    """Adds ``band``: how many of the ``cuts`` lie below the row's rank in its group.

    The rank runs from 1 in ascending (bucket, *order) within each group; ``order``
    must make it total. With cuts c0 <= c1 <= ..., band 0 holds ranks 1..c0,
    band 1 ranks c0+1..c1, and so on. Cut expressions may refer to columns of
    ``limits``, a small table keyed by ``groups`` (one row per group).
    """
    groups = list(groups or [])
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_lo", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if limits is not None:
        offsets = offsets.join(limits, groups, "inner")
    cut_names = []
    for i, c in enumerate(cuts):
        offsets = offsets.withColumn(f"_cut{i}", c.cast("bigint"))
        cut_names.append(f"_cut{i}")
    lo, hi = F.col("_lo"), F.col("_lo") + F.col("_n")
    straddles = F.lit(False)
    whole_band = F.lit(0)
    for name in cut_names:
        straddles = straddles | ((F.col(name) > lo) & (F.col(name) < hi))
        whole_band = whole_band + F.when(F.col(name) <= lo, 1).otherwise(0)
    offsets = offsets.select(*groups, "_bucket", "_lo", *cut_names,
                             straddles.alias("_straddles"), whole_band.alias("_whole_band"))
    # The offsets table has one row per (group, bucket): at most groups x 2^16 rows,
    # independent of the data size, so it is broadcast to every task.
    joined = b.join(F.broadcast(offsets), [*groups, "_bucket"], "inner")
    whole = joined.where(~F.col("_straddles")).withColumn("band", F.col("_whole_band"))
    w = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    ranked = (joined.where(F.col("_straddles"))
              .withColumn("_rank", F.col("_lo") + F.row_number().over(w)))
    band = F.lit(0)
    for name in cut_names:
        band = band + F.when(F.col(name) < F.col("_rank"), 1).otherwise(0)
    part = ranked.withColumn("band", band).drop("_rank")
    drop = ["_bucket", "_lo", "_straddles", "_whole_band", *cut_names]
    return whole.unionByName(part).drop(*drop)
