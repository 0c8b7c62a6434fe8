"""Exact-size random samples, splits and class rebalancing, repeatable for a seed.

Every draw ranks rows by a seeded hash of their key (see ``functions.numeric``),
so the same seed and input give the same rows under any partitioning, and every
row is equally likely. Sizes are exact: the ranks come from
``operators.ranking.rank_bands``, which never sorts a table in one task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.functions.numeric import seeded_hash
from txnscope.operators.ranking import hash_bucket, rank_bands
from txnscope.operators.selection import exact_quantiles


def _key_cols(key: list[str]) -> list[Column]:
    return [F.col(k) for k in key]


def _hashed(df: DataFrame, salt: str, key: list[str]) -> tuple[DataFrame, Column]:
    return df.withColumn("_h", seeded_hash(salt, *_key_cols(key))), F.col("_h")


def sample_exact(df: DataFrame, n: int, seed: int, key: list[str],
                 salt: str = "sample_exact") -> DataFrame:
    """Exactly min(n, rows) rows without replacement; ``key`` must be unique."""
    hashed, h = _hashed(df, f"{salt}:{seed}", key)
    banded = rank_bands(hashed, hash_bucket(h), [h, *_key_cols(key)], [F.lit(n)])
    return banded.where(F.col("band") == 0).drop("band", "_h")


def undersample_majority(df: DataFrame, size: int, seed: int, key: list[str],
                         label: str = "is_fraud") -> DataFrame:
    """Every positive row plus exactly min(size, negatives) random negative rows."""
    positives = df.where(F.col(label) == 1)
    negatives = sample_exact(df.where(F.col(label) == 0), size, seed, key,
                             salt="undersample_majority")
    return positives.unionByName(negatives)


def balanced_sample_by_group(df: DataFrame, group: str, seed: int, key: list[str],
                             label: str = "is_fraud") -> DataFrame:
    """Per group: every positive row plus min(positives, negatives) random negatives.

    A group without positives yields nothing. The per-group positive counts form
    a table with one row per group; the negatives of each group are ranked by
    hash within the group, with hot groups spread over hash buckets.
    """
    rows = df.where(F.col(group).isNotNull())
    positives = rows.where(F.col(label) == 1)
    wanted = positives.groupBy(group).agg(F.count(F.lit(1)).alias("_want"))
    hashed, h = _hashed(rows.where(F.col(label) == 0), f"balanced_sample:{seed}", key)
    banded = rank_bands(hashed, hash_bucket(h), [h, *_key_cols(key)], [F.col("_want")],
                        groups=[group], limits=wanted)
    negatives = banded.where(F.col("band") == 0).drop("band", "_h", "_want")
    return positives.unionByName(negatives)


def split_sizes(n: int, val: float = 0.15, test: float = 0.15) -> tuple[int, int, int]:
    """(train, validation, test) sizes: rest = ceil((val + test) n), then
    test = ceil(test / (val + test) * rest), computed in exact fractions."""
    v, t = Fraction(str(val)), Fraction(str(test))
    rest = math.ceil((v + t) * n)
    n_test = math.ceil(t / (v + t) * rest) if rest else 0
    return n - rest, rest - n_test, n_test


SPLIT_NAMES = ["train", "validation", "test"]


def train_val_test_split(df: DataFrame, seed: int, key: list[str], val: float = 0.15,
                         test: float = 0.15) -> DataFrame:
    """Adds ``split``: 'train', 'validation' or 'test' with exact sizes, shuffled."""
    n_train, n_val, _ = split_sizes(df.count(), val, test)
    hashed, h = _hashed(df, f"train_val_test_split:{seed}", key)
    banded = rank_bands(hashed, hash_bucket(h), [h, *_key_cols(key)],
                        [F.lit(n_train), F.lit(n_train + n_val)])
    name = F.element_at(F.array(*[F.lit(s) for s in SPLIT_NAMES]), F.col("band") + 1)
    return banded.withColumn("split", name).drop("band", "_h")


def class_quantile_bounds(df: DataFrame, features: list[str], label: str = "is_fraud",
                          accuracy: int = 10000) -> DataFrame:
    """Approximate 5th and 95th percentiles of each feature per class.

    One aggregation grouped by class; ``percentile_approx`` keeps a mergeable
    sketch per feature, combined map-side, so the large class never gathers its
    values in one task. The rank error is at most rows / ``accuracy``.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in features:
        aggs.append(F.percentile_approx(F.col(c).cast("double"), [0.05, 0.95], accuracy)
                    .alias(c))
    wide = df.groupBy(label).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c)[0].alias("q05"),
                              F.col(c)[1].alias("q95")) for c in features])
    return wide.select(F.col(label).cast("int").alias(label), F.inline(rows), "n") \
               .select(label, "feature", "n", "q05", "q95")


def quantile_trim_by_class(df: DataFrame, features: list[str], t: float = 0.001,
                           label: str = "is_fraud") -> DataFrame:
    """Per class, trims each feature in turn to [q05 (1 - t), q95 (1 + t)].

    Each step finds the exact, linearly interpolated percentiles of the rows left by the
    step before, per class, and keeps the rows inside the widened range. The survivors of
    each step are checkpointed to the shared checkpoint folder, so the plan does not grow
    with the number of features and a lost executor recomputes one step, not all of them.
    """
    current = df.checkpoint(eager=True)
    for c in features:
        inside = F.lit(False)
        for name, (low, high) in exact_quantiles(current, label, c, [0.05, 0.95]).items():
            inside |= (F.col(label) == name) & F.col(c).cast("double").between(
                low * (1 - t), high * (1 + t))
        current = current.where(inside).checkpoint(eager=True)
    return current
