"""Prepare a training corpus: filter, deduplicate, decontaminate, clean and mix documents.

Each stage takes (spark, docs, data_dir), works on everything the stage before it kept,
and returns a DataFrame that is written before the next one reads it. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.benchmark_leaks import drop_leaks
from txnscope.llm.mixing import mix_sources
from txnscope.llm.near_copies import drop_near_copies
from txnscope.llm.quality import keep_good_documents
from txnscope.llm.secrets import mask_secrets
from txnscope.llm.storage import written


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return keep_good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return drop_near_copies(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def masked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; the number of characters follows the new text."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """How many words of each document the final mix of sources takes."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near-copy removal", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("secret masking", masked_documents),
    ("source mixing", mixed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
