"""A table that batches are merged into, kept as versioned parts.

Rows are dealt to parts by a hash of their key. A merge reads and rewrites only the parts
that the batch touches, in new files, and then names these in the list of versions with a
single append. Readers take the newest version of each part, so they see a merge wholly or
not at all, and one that fails halfway leaves nothing behind but unused files. There may be
many readers, but one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnscope.sources.tables import exists

VERSIONS = "version long, part int, folder string"


@dataclass
class StateTable:
    """``parts`` belongs to the table and must stay the same; more of them suit small batches."""

    folder: str
    key: str
    parts: int = 16

    def _current(self, spark: SparkSession) -> dict[int, tuple[int, str]]:
        """(version, folder) of every part that has rows."""
        if not exists(spark, f"{self.folder}/versions"):
            return {}
        newest = (spark.read.schema(VERSIONS).parquet(f"{self.folder}/versions")
                  .groupBy("part").agg(F.max(F.struct("version", "folder")).alias("newest")))
        return {row.part: tuple(row.newest) for row in newest.collect()}

    def read(self, spark: SparkSession, schema: StructType, parts: list[int] | None = None) -> DataFrame:
        """The current rows, of some parts or of all."""
        paths = [f"{self.folder}/{name}/part={part}" for part, (_, name) in self._current(spark).items()
                 if parts is None or part in parts]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def merge(self, batch: DataFrame, merged: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Merges a batch in; returns the parts rewritten.

        ``merged`` takes the current rows and the batch, both with one row per key, and
        returns the new rows. If merging a batch a second time gives the same rows, a
        merge may be repeated at any time.
        """
        spark = batch.sparkSession
        name = uuid.uuid4().hex
        part = F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")
        batch.write.parquet(f"{self.folder}/batches/{name}")
        batch = spark.read.schema(batch.schema).parquet(f"{self.folder}/batches/{name}")
        touched = [row.part for row in batch.select(part.alias("part")).distinct().collect()]
        if not touched:
            return []
        version = max((version for version, _ in self._current(spark).values()), default=0) + 1
        rows = merged(self.read(spark, batch.schema, touched), batch).withColumn("part", part)
        # Files of a good size each, however large a part is.
        rows.hint("rebalance", "part").write.partitionBy("part").parquet(f"{self.folder}/{name}")
        (spark.createDataFrame([(version, at, name) for at in touched], VERSIONS).coalesce(1)
         .write.mode("append").parquet(f"{self.folder}/versions"))
        return touched
