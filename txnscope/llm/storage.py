"""Tables that a job writes once and reads several times, in the cluster's shared folder."""

from __future__ import annotations

import uuid
from math import isqrt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.session import checkpoint_root


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table under ``spark.checkpoint.dir``.

    It cuts the lineage, survives lost executors, and lets each later pass read only
    the columns that it needs.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_key(text: str | Column) -> Column:
    """A 16-byte digest of a text; null counts as the empty text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def array_sum(df: DataFrame, partial, size: int, kind: type = np.float64) -> np.ndarray:
    """The sum over all partitions of the arrays that ``partial`` makes.

    ``partial`` maps a task's pandas batches to frames with one binary column ``part``
    of ``size`` numbers of a ``kind``. Executors add the arrays up in two steps, so the
    driver gets a single one, however many tasks there are.
    """
    parts = df.mapInPandas(partial, "part binary").rdd.map(lambda row: np.frombuffer(row.part, kind))
    for groups in (max(1, isqrt(parts.getNumPartitions())), 1):
        keyed = parts.mapPartitionsWithIndex(
            lambda at, arrays, groups=groups: ((at % groups, array) for array in arrays))
        parts = keyed.reduceByKey(np.add, groups).values()
    return sum(parts.collect(), np.zeros(size, kind))
