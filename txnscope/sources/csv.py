"""Reading and writing transaction files as CSV, the form in which they are published.

A quoted field may hold line breaks, so where a record starts depends on all quotes before
it. Spark's own reader then gives each file to one task. Here, files are split as usual: a
first look counts the quotes of every split, which tells whether the next one starts inside
a field. Records are put together where they are read; only the two halves of those that
run across the end of a split meet in a shuffle. Columns are bound by name, so they may
come in any order, and more of them than needed. All files of a folder have one header.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.sources.schema import RAW_SCHEMA

# An unquoted empty field is null and a quoted one ("") the empty string, so the null marker
# is a character that never occurs in the files.
FORM = {"escape": '"', "nullValue": "\u0000", "emptyValue": "", "multiLine": "true",
        "maxCharsPerColumn": "-1", "inputBufferSize": "4096"}  # a new buffer for every record
# What part of a record a row holds: all of it, its start, or what follows a start elsewhere.
WHOLE, START, REST = 0, 1, 2


def assembled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records, or parts of them, from the lines of each split in their order.

    ``odd`` says whether a line has an odd number of quotes, ``inside`` whether the split
    starts within a field. ``first`` marks what starts with the first line of a split.
    """
    place, held, part, first, inside = None, [], WHOLE, False, 0

    def row(file: str, split: int, texts: list[str], kind: int, is_first: bool) -> pd.DataFrame:
        return pd.DataFrame({"file": [file], "split": [split], "part": kind, "first": is_first,
                             "text": "\n".join(texts)})

    for frame in batches:
        files, splits = frame["file"].to_numpy(), frame["split"].to_numpy()
        changes = np.flatnonzero((files[1:] != files[:-1]) | (splits[1:] != splits[:-1])) + 1
        for low, high in zip([0, *changes], [*changes, len(frame)]):
            lines = frame.iloc[low:high]
            if not len(lines):
                continue
            here = (lines["file"].iloc[0], lines["split"].iloc[0])
            starts = here != place
            if starts:
                if held:
                    yield row(*place, held, START if part == WHOLE else REST, first)
                place, held, inside = here, [], int(lines["inside"].iloc[0])
                part = REST if inside else WHOLE
            after = (inside + lines["odd"].to_numpy().cumsum()) % 2
            before = np.concatenate([[inside], after[:-1]])
            inside = int(after[-1])
            single = (before == 0) & (after == 0)
            firsts = np.zeros(len(lines), dtype=bool)
            firsts[0] = starts
            texts = lines["text"].to_numpy()
            yield pd.DataFrame({"file": here[0], "split": here[1], "part": WHOLE,
                                "first": firsts[single], "text": texts[single]})
            for at in np.flatnonzero(~single):
                if not held:
                    first = bool(firsts[at])
                held.append(texts[at])
                if not after[at]:
                    yield row(*here, held, part, first)
                    held, part = [], WHOLE
    if held:
        yield row(*place, held, START if part == WHOLE else REST, first)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(text, header) of every record of the CSV files under a path."""
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        (quotes % 2).cast("int").alias("odd"), F.col("value").alias("text"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each split, which by default has 128 MB.
    states = lines.groupBy("file", "split").agg(F.sum("odd").alias("quotes")).select(
        "file", "split", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2).cast("int").alias("inside"))
    # Files of less than a split per core may be split anew if the cluster changes meanwhile.
    inside = F.coalesce("inside", F.raise_error(F.lit("the files were split anew; read them again")).cast("int"))
    parts = (lines.join(F.broadcast(states), ["file", "split"], "left").withColumn("inside", inside)
             .mapInPandas(assembled, "file string, split long, part int, first boolean, text string"))
    # At most two rows of each split: the end of a record from before, and a start.
    order = Window.partitionBy("file").orderBy("split", F.desc("part"))
    rows = F.array_sort(F.collect_list(F.struct("split", -F.col("part"), "text")))
    joined = (parts.where(F.col("part") != WHOLE)
              .withColumn("record", F.count_if(F.col("part") == START).over(order))
              .groupBy("file", "record").agg(
                  F.max(F.col("first") & (F.col("part") == START) & (F.col("split") == 0)).alias("header"),
                  F.array_join(F.transform(rows, lambda row: row.text), "\n").alias("text")))
    whole = parts.where(F.col("part") == WHOLE).select(
        "text", (F.col("first") & (F.col("split") == 0)).alias("header"))
    return whole.union(joined.select("text", "header"))


def text_fields(spark: SparkSession, path: str) -> DataFrame:
    """The columns of the raw layout as text; a column missing from the file reads as null."""
    names = spark.read.option("header", True).csv(path).columns
    kind = ", ".join("`{}` string".format(name.replace("`", "``")) for name in names)
    record = F.regexp_replace("text", r"\r\z", "")
    # Filters do not move below an explode; otherwise each of their terms would parse the record.
    rows = csv_records(spark, path).where(~F.col("header") & (record != "")).select(
        F.explode(F.array(F.from_csv(record, kind, FORM))).alias("fields"))
    # The published files leave the header of the leading line number empty.
    given = {"rownum" if name == "_c0" and "rownum" not in names else name: name for name in names}
    return rows.select(*[
        (F.col("fields")[given[name]] if name in given else F.lit(None).cast("string")).alias(name)
        for name in RAW_SCHEMA.fieldNames()])


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Transaction CSV files with a header, typed by the raw schema and bound by name.

    A number that cannot be read is null; ``read_checked_csv`` tells which ones these are.
    """
    return text_fields(spark, path).select(*[
        F.col(field.name).try_cast(field.dataType).alias(field.name) for field in RAW_SCHEMA])


def read_checked_csv(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_transactions_csv``, with empty text as null and a column ``unreadable``.

    It lists (field, raw_value) for every number that cannot be read.
    """
    fields = text_fields(spark, path)
    fields = fields.select(*[F.nullif(F.col(name), F.lit("")).alias(name) for name in fields.columns])
    typed = {field.name: F.col(field.name).try_cast(field.dataType) for field in RAW_SCHEMA}
    bad = [F.when(F.col(field.name).isNotNull() & typed[field.name].isNull(),
                  F.struct(F.lit(field.name).alias("field"), F.col(field.name).alias("raw_value")))
           for field in RAW_SCHEMA if not isinstance(field.dataType, T.StringType)]
    return fields.select(*[value.alias(name) for name, value in typed.items()],
                         F.filter(F.array(*bad), lambda each: each.isNotNull()).alias("unreadable"))


def write_transactions_csv(df: DataFrame, path: str) -> None:
    """Write rows in the raw layout as CSV with a header, quoting as the reader expects."""
    (df.select(*[f.name for f in RAW_SCHEMA.fields])
       .write.mode("errorifexists").option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("emptyValue", '""').csv(path))
