"""How text filters interact: what each one removes under every order of applying them.

A document's failures are a mask of five bits. Each mask has one big integer whose 64-bit
fields say, for each step of each of the 120 orders, whether that step removes the document.
Adding these integers up over a part's documents counts all 600 outcomes at once.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.storage import text_key, written

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
STEPS = len(ORDERS) * len(FILTERS)
FIELD_BITS = 64  # no count of documents overflows into the next field


def packed_outcomes(mask: int) -> int:
    """The big integer of a mask; a last field, always 1, counts the documents."""
    packed = 1 << FIELD_BITS * STEPS
    for at, order in enumerate(ORDERS):
        for step, name in enumerate(order):
            if mask >> FILTERS.index(name) & 1:
                packed |= 1 << FIELD_BITS * (at * len(FILTERS) + step)
                break
    return packed


def unpacked(total: int) -> tuple[np.ndarray, int]:
    """(removed documents by order and step, documents) of a sum of packed outcomes."""
    fields = np.frombuffer(total.to_bytes((STEPS + 1) * FIELD_BITS // 8, "little"), "<i8")
    return fields[:-1].reshape(len(ORDERS), len(FILTERS)), int(fields[-1])


def failed_by_text(text: str) -> Column:
    """A bit for each of the filters A to D that a text fails; null counts as empty.

    A: under 200 words. B: under half of the words are distinct. C: over 3 % capital letters
    A to Z. D: holds one of ``#$%&*|``. Words are runs of anything but ASCII white space.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(whole, "[^A-Z]+", ""))
    fails = [F.size(words) < 200,
             100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
             100 * capitals.cast("long") > 3 * F.length(whole).cast("long"),
             whole.rlike(r"[#$%&*|]")]
    return sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))


def filter_interactions(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """One row per part, filter_order and step: kept, removed, redundant, unique_fails,
    good_lost, toxic_lost and shapley.

    Filters A to D are those of ``failed_by_text``; E fails a text that equals that of any
    smaller doc_id in the whole table. Counts are of documents of the part: kept after this
    step, removed by it, failing its filter but removed before, failing this filter alone,
    removed here with a quality or a toxic label of 1, and removed by this filter over
    all orders together. Null parts count as the empty string. Rows without a doc_id never
    fail E and have no labels; rows that repeat a doc_id all count. A document with several
    labels has the highest. An empty table gives no rows.
    """
    rows = written(docs.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        text_key(F.col("text")).alias("key"), failed_by_text("text").alias("mask")), "filter-masks")
    # Keyed by text and id, so that a text with very many copies does not meet in one task.
    firsts = (rows.where("doc_id IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
              .withColumn("first", F.lit(True)))
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"),
        F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    copied = F.col("first").isNull() & F.col("doc_id").isNotNull()
    masks = (rows.join(firsts, ["key", "doc_id"], "left").join(marks, "doc_id", "left")
             .withColumn("mask", F.col("mask") + F.when(copied, 1 << FILTERS.index("E")).otherwise(0))
             .groupBy("part", "mask").agg(
                 F.count("*").alias("documents"),
                 *(F.coalesce(F.sum(mark), F.lit(0)).alias(mark) for mark in ("good", "toxic"))))

    def outcomes(frame: pd.DataFrame) -> pd.DataFrame:
        packed = [packed_outcomes(mask) for mask in frame["mask"]]
        sums = (sum(int(n) * whole for n, whole in zip(frame[column], packed))
                for column in ("documents", "good", "toxic"))
        (removed, documents), (good, _), (toxic, _) = map(unpacked, sums)
        letters = np.array([list(order) for order in ORDERS])
        by_filter = {name: removed[letters == name] for name in FILTERS}
        fails = {name: removed[letters[:, 0] == name, 0][0] for name in FILTERS}
        alone = {name: removed[letters[:, -1] == name, -1][0] for name in FILTERS}
        names = letters.ravel()
        return pd.DataFrame({
            "part": frame["part"].iloc[0],
            "filter_order": np.repeat(ORDERS, len(FILTERS)),
            "step": np.tile(np.arange(1, len(FILTERS) + 1), len(ORDERS)),
            "kept": (documents - removed.cumsum(axis=1)).ravel(),
            "removed": removed.ravel(),
            "redundant": [fails[name] for name in names] - removed.ravel(),
            "unique_fails": [alone[name] for name in names],
            "good_lost": good.ravel(), "toxic_lost": toxic.ravel(),
            "shapley": [by_filter[name].sum() for name in names]})

    return masks.groupBy("part").applyInPandas(outcomes, (
        "part string, filter_order string, step int, kept long, removed long, redundant long, "
        "unique_fails long, good_lost long, toxic_lost long, shapley long"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language under every order of applying them."""
    return filter_interactions(spark.read.parquet(f"{data_dir}/documents.parquet"),
                               spark.read.parquet(f"{data_dir}/labels.parquet"))
