"""Reading the transaction files and the state map layer with declared schemas.

Columns are bound by name, never by position, so reordered or extra columns in a
delivery do not shift values; a column missing from a file reads as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.sources.csv import read_checked_csv, read_transactions_csv
from txnscope.sources.schema import RAW_COLUMNS, RAW_SCHEMA, STATE_SCHEMA

# The two files of a delivery and the source tag each row carries.
TRAIN, TEST = "train", "test"
FILE_TABLES = {TRAIN: "txn_train", TEST: "txn_test"}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, in whatever store Spark reads it from."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """One raw transaction file (Parquet) with the declared schema, bound by name."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_file(spark: SparkSession, data_dir: str, source: str, checked: bool = False) -> DataFrame:
    """The raw file of one source ('train' or 'test') from a data folder.

    A folder holds it as Parquet or, as the files are published, as CSV. A ``checked`` read
    adds the list of unreadable numbers to CSV rows.
    """
    path = table_path(data_dir, FILE_TABLES[source])
    if exists(spark, path):
        return read_raw(spark, path)
    read = read_checked_csv if checked else read_transactions_csv
    return read(spark, path.removesuffix(".parquet") + ".csv")


def read_both(spark: SparkSession, data_dir: str, checked: bool = False) -> DataFrame:
    """Both raw files appended, each row tagged with its source."""
    parts = [read_file(spark, data_dir, s, checked).withColumn("source", F.lit(s))
             for s in (TRAIN, TEST)]
    return parts[0].unionByName(parts[1], allowMissingColumns=checked)


def read_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed state map layer: code, name, outline ring and SRID."""
    return spark.read.schema(STATE_SCHEMA).parquet(table_path(data_dir, "state_outlines"))
