"""Current state per transaction number, when re-issued lines correct a label or amount.

A transaction number may arrive on more than one line: a late chargeback, a
reversal or a changed amount. The current line is the one recorded last (largest
``unix_time``); ties go to the test file over the train file, then to the larger
line number. The choice is a maximum under a total order, so merging lines in
any order, in any batching, or twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.operators.prepare import distinct_lines
from txnscope.operators.state_table import StateTable

# What merging needs of a line.
LINE_COLUMNS = ("source", "rownum", "trans_num", "unix_time", "trans_ts", "amt", "is_fraud")


def _order(source: Column, line_no: Column, unix_time: Column) -> Column:
    return F.struct(unix_time.alias("u"), (source == F.lit("test")).cast("int").alias("s"),
                    line_no.alias("r"))


# The current-state table keeps, per number, the set of lines merged so far. Set
# union is idempotent, so re-merging a batch already applied changes nothing.

def state_from_lines(lines: DataFrame) -> DataFrame:
    """Mergeable state rows (one per number) from distinct valid lines."""
    cur = F.struct("source", F.col("rownum").alias("line_no"), "unix_time", "trans_ts",
                   "amt", "is_fraud")
    return (distinct_lines(lines, ("source", "rownum"))
            .groupBy("trans_num")
            .agg(F.max_by(cur, _order(F.col("source"), F.col("rownum"), F.col("unix_time")))
                 .alias("cur"),
                 F.array_sort(F.collect_set(F.struct("source", F.col("rownum").alias("line_no"))))
                 .alias("line_ids"),
                 F.min("unix_time").alias("first_unix_time")))


def latest_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """The current line of each transaction number, with some more of its ``columns``."""
    order = _order(F.col("source"), F.col("rownum"), F.col("unix_time"))
    return lines.groupBy("trans_num").agg(F.max_by(F.struct(
        "source", F.col("rownum").alias("line_no"), *columns), order).alias("cur")).select("trans_num", "cur.*")


def merge_states(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merges batch state into current state: new numbers inserted, others updated."""
    a, b = current.alias("a"), batch.alias("b")

    def later(x: str, y: str) -> Column:
        ox = _order(F.col(f"{x}.cur.source"), F.col(f"{x}.cur.line_no"),
                    F.col(f"{x}.cur.unix_time"))
        oy = _order(F.col(f"{y}.cur.source"), F.col(f"{y}.cur.line_no"),
                    F.col(f"{y}.cur.unix_time"))
        return F.when(F.col(f"{y}.cur").isNull() | (ox >= oy), F.col(f"{x}.cur")) \
                .otherwise(F.col(f"{y}.cur"))

    return (a.join(b, F.col("a.trans_num") == F.col("b.trans_num"), "full_outer")
            .select(F.coalesce("a.trans_num", "b.trans_num").alias("trans_num"),
                    F.when(F.col("a.cur").isNull(), F.col("b.cur"))
                     .otherwise(later("a", "b")).alias("cur"),
                    F.array_sort(F.array_union(F.coalesce("a.line_ids", F.array()),
                                               F.coalesce("b.line_ids", F.array())))
                     .alias("line_ids"),
                    F.least("a.first_unix_time", "b.first_unix_time").alias("first_unix_time")))


def state_view(state: DataFrame) -> DataFrame:
    """The current-state table in its published columns."""
    return state.select("trans_num", "cur.*", F.size("line_ids").cast("int").alias("versions"),
                        "first_unix_time")


def merge_lines(table: StateTable, lines: DataFrame) -> DataFrame:
    """Merges distinct valid lines into the current-state table; returns its new view."""
    batch = state_from_lines(lines)
    table.merge(batch, merge_states)
    return state_view(table.read(lines.sparkSession, batch.schema))
