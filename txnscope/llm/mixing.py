"""Mix sources to target weights: whole epochs first, then a weighted random share.

A source's budget of words pays for as many complete passes as fit. What is left goes to
documents in the order of Efraimidis-Spirakis keys, exponential draws divided by the
document's quality weight, until their summed sizes reach the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnscope.llm.storage import text_key, written

WORD = r"[^\x20\x09-\x0D]+"
KEY_BUCKETS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2),
                   total: float = 1.5, most: float = 2.0) -> DataFrame:
    """source, source_size and target words of each source (one row per source).

    Sources in code-point order, null last, take ``weights`` in turn and share ``total``
    times all words. A target stops at ``most`` times its source's size; the excess goes
    to the others by weight until none is above. A level L such that every target is
    min(cap, L x weight) settles that in one pass over the sources in order of cap / weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (turn % len(weights) + 1).cast("int"))
    caps = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", weight).withColumn("cap", most * F.col("source_size")))
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    so_far = rising.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy()
    budget = total * F.sum("source_size").over(every)
    capped_below = F.sum("cap").over(so_far) - F.col("cap")
    weight_left = F.sum("weight").over(every) - F.sum("weight").over(so_far) + F.col("weight")
    level = F.greatest((budget - capped_below) / weight_left, F.lit(0.0))
    # A source is capped if the level of those not below it exceeds its own cap.
    leveled = caps.withColumn("level", level)
    fits = F.col("level") * F.col("weight") < F.col("cap")
    final = F.min(F.when(fits, F.struct(F.col("cap") / F.col("weight"), "level"))).over(every)
    target = F.coalesce(F.least(final["level"] * F.col("weight"), F.col("cap")), F.col("cap"))
    return leveled.withColumn("target", target).select("source", "source_size", "target")


def text_quality(text: str) -> Column:
    """A weight from 0.1 to 1: the share of the text that is not made of odd symbols."""
    whole = F.coalesce(F.col(text), F.lit(""))
    plain = F.length(F.translate(whole, "#$%&*+<=>@[\\]^_`{|}~!/", ""))
    return F.greatest(F.lit(0.1), F.pow(plain / F.greatest(F.length(whole), F.lit(1)), F.lit(4)))


def mix_sources(docs: DataFrame, quality: Column | None = None, seed: int = 0) -> DataFrame:
    """doc_id, source, size, source_size, target and taken for every row of ``docs``.

    ``size`` is the number of words of the whole text (null: 0). ``taken`` counts the words
    that the mix takes from the document, repeats included: a multiple of its size, or a
    part of one more pass for the single document at its source's limit. ``quality`` is a
    positive weight, by default ``text_quality``. Keys are hashes of id and text, so reruns
    agree. Only ids, sizes and keys are shuffled. Keys are summed in buckets first, and
    just the bucket at a source's limit is sorted, so a source of any size is spread
    over many tasks.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", text_key("text")), F.lit(1 << 52)) + 1) / (1 << 52)
    key = -F.log(draw) / F.greatest(quality if quality is not None else text_quality("text"),
                                    F.lit(1e-6))
    bucket = F.floor(KEY_BUCKETS * F.col("key") / (1 + F.col("key"))).cast("int")
    sized = written(docs.select("doc_id", "source", size.alias("size"), key.alias("key"))
                    .withColumn("bucket", bucket), "document-sizes")
    targets = source_targets(sized)
    sums = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    shared = sums.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source"))
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    before = F.sum("bucket_size").over(Window.partitionBy("s.source").orderBy("bucket"))
    plan = written(shared.select(
        F.col("s.source").alias("of_source"), F.col("bucket").alias("of_bucket"), "source_size",
        "target", passes.alias("passes"), "bucket_size",
        (F.round("target").cast("long") - passes * F.col("source_size")
         - before + F.col("bucket_size")).alias("left")), "mix-plan")
    rows = sized.join(plan, F.expr("source <=> of_source AND bucket = of_bucket"))
    inside = (F.col("left") > 0) & (F.col("left") < F.col("bucket_size"))
    order = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "size")
    earlier = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("left") - F.coalesce(earlier, F.lit(0))))
    cut = rows.where(inside).withColumn("part", part)
    rest = rows.where(~inside).withColumn(
        "part", F.when(F.col("left") > 0, F.col("size")).otherwise(0))
    taken = F.col("passes") * F.col("size") + F.col("part")
    return cut.unionByName(rest).select("doc_id", "source", "size", "source_size", "target",
                                        taken.cast("long").alias("taken"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
