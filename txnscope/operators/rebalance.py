"""Synthetic minority oversampling (SMOTE, Chawla et al., 2002) as Spark jobs.

The smaller class is raised to the size of the larger with rows
``x + u * (z - x)``: ``x`` a row of the class, ``z`` one of its 5 nearest other
rows of the class (Euclidean), ``u`` in [0, 1), one ``u`` for all features.

* Neighbours: an exact search over blocks of nearby rows, which skips the blocks that are
  too far away (see ``vector_neighbors``).
* Synthetic rows: the deficit d is spread over the m rows of the class, each
  giving floor(d / m) rows and a seeded-random d mod m of them one more (an
  exact cut by ``rank_bands``). Which neighbour and which ``u`` come from seeded
  hashes of (row, copy), so the output repeats for a seed under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.functions.numeric import seeded_hash, seeded_uniform
from txnscope.operators.ranking import hash_bucket, rank_bands
from txnscope.operators.vector_neighbors import nearest_rows

def smote(df: DataFrame, features: str, label: str, seed: int, k: int = 5,
          id_col: str = "_row_id") -> DataFrame:
    """Input rows with ``synthetic`` false, plus synthetic rows of the smaller class.

    ``df`` needs a unique long ``id_col``; synthetic rows get a null one.
    Fewer than k + 1 rows in the smaller class is an error.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    original = df.withColumn("synthetic", F.lit(False))
    if len(counts) < 2 or min(counts.values()) < k + 1:
        least = min(counts.values()) if len(counts) > 1 else 0
        raise ValueError(f"the smaller class has {least} rows; at least {k + 1} are needed")
    (small, m), (_, big) = sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))
    deficit = big - m
    if deficit == 0:
        return original
    minority = df.where(F.col(label) == F.lit(small)).select(
        F.col(id_col).alias("_id"), F.col(features).alias("_f"))
    nbrs = nearest_rows(minority, k)
    per_row, extra = divmod(deficit, m)
    hashed = minority.withColumn("_h", seeded_hash(f"smote_extra:{seed}", "_id"))
    banded = rank_bands(hashed, hash_bucket(F.col("_h")), [F.col("_h"), F.col("_id")],
                        [F.lit(extra)])
    copies = banded.withColumn("_copies", F.lit(per_row) + (F.col("band") == 0).cast("int"))
    base = (copies.where(F.col("_copies") > 0).join(nbrs, "_id")
            .select("_id", "_f", "nbrs",
                    F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("_j")))
    pick = F.pmod(seeded_hash(f"smote_pick:{seed}", "_id", "_j"), F.size("nbrs")) + 1
    base = base.withColumns({"_z": F.element_at("nbrs", pick.cast("int")),
                             "_u": seeded_uniform(f"smote_u:{seed}", "_id", "_j")})
    partner = minority.select(F.col("_id").alias("_z"), F.col("_f").alias("_zf"))
    synth = (base.join(partner, "_z")
             .select(F.zip_with("_f", "_zf", lambda a, b: a + F.col("_u") * (b - a))
                     .alias(features)))
    extra_cols = [c for c in df.columns if c not in (features, label)]
    synth = synth.select(*[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in extra_cols],
                         features, F.lit(small).cast(df.schema[label].dataType).alias(label),
                         F.lit(True).alias("synthetic"))
    return original.unionByName(synth.select(*original.columns))
