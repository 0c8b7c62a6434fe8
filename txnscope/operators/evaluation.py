"""How well scores and flags find frauds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share(part: Column, whole: Column) -> Column:
    """part / whole; null where ``whole`` is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def threshold_counts(scores: DataFrame, probability: str, label: str) -> DataFrame:
    """What each threshold of 0, 1, ..., 100 percent would flag: always 101 rows.

    A row is flagged from the threshold up: ``n_flagged`` rows, ``frauds_flagged`` frauds
    among them, with precision and recall (null where nothing is flagged, or there is no
    fraud). One aggregation counts the rows by the highest threshold that flags them; the
    rest is sums over those 101 counts. Rows without a probability are never flagged.
    """
    p = F.col(probability)
    step = F.floor(p * 100)
    # The product may round across a whole number; the division is what decides.
    highest = (F.when((step + 1) / 100 <= p, step + 1).when(step / 100 > p, step - 1)
               .otherwise(step).cast("int"))
    counts = scores.where(p.isNotNull() & ~F.isnan(p)).groupBy(highest.alias("threshold_pct")).agg(
        F.count("*").alias("n"), F.sum(F.col(label).cast("long")).alias("frauds"))
    above = Window.orderBy(F.desc("threshold_pct"))
    frauds = F.coalesce(F.sum("frauds").over(above), F.lit(0))
    table = (scores.sparkSession.range(101).select(F.col("id").cast("int").alias("threshold_pct"))
             .join(counts, "threshold_pct", "left")
             .select("threshold_pct", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_flagged"),
                     frauds.alias("frauds_flagged")))
    everything = F.max("frauds_flagged").over(Window.partitionBy(F.lit(0)))
    return table.select("threshold_pct", "n_flagged", "frauds_flagged",
                        share(F.col("frauds_flagged"), F.col("n_flagged")).alias("precision"),
                        share(F.col("frauds_flagged"), everything).alias("recall"))


def detector_counts(flags: DataFrame, detectors: dict[str, Column], label: str) -> DataFrame:
    """One row per detector: the four counts of flags against labels, precision and recall.

    ``detectors`` maps names to columns that are 1 where the detector flags a row; anything
    else counts as not flagged. All are counted in one pass.
    """
    fraud = F.col(label) == 1
    counts = []
    for at, flag in enumerate(detectors.values()):
        flagged = F.coalesce(flag.cast("int") == 1, F.lit(False))
        counts += [F.count_if(cell).alias(f"c{at}_{name}") for name, cell in (
            ("true_positives", flagged & fraud), ("false_positives", flagged & ~fraud),
            ("false_negatives", ~flagged & fraud), ("true_negatives", ~flagged & ~fraud))]
    names = ["true_positives", "false_positives", "false_negatives", "true_negatives"]
    rows = F.array(*[F.struct(F.lit(detector).alias("detector"),
                              *[F.col(f"c{at}_{name}").alias(name) for name in names])
                     for at, detector in enumerate(detectors)])
    found = F.col("true_positives")
    return flags.agg(*counts).select(F.inline(rows)).select(
        "detector", *names, share(found, found + F.col("false_positives")).alias("precision"),
        share(found, found + F.col("false_negatives")).alias("recall"))
