"""Structured Streaming jobs over transaction files as they arrive in a folder.

Each job reads new Parquet files with the declared raw schema, keeps its progress
and state (RocksDB state store) in a checkpoint folder, and writes to a sink
whose commits are tied to the micro-batch id:

* append-only results (typed rows, quarantine, alerts) go to the file sink,
  whose own log makes each batch's output land exactly once;
* updated results (window counts, histogram) go through ``foreachBatch``, which
  overwrites the folder of its batch id, so a batch replayed after a failure rewrites
  the same output instead of adding to it;
* current versions are merged into a table that takes a repeated batch without change.

A stop and restart with the same checkpoint and sink folders resumes after the
last committed batch. Replayed lines (same ``rownum``) are removed by a
stateful de-duplication keyed by the line number; it has no watermark because a
line may arrive arbitrarily late, so its state grows with the number of lines
and lives in the state store on executor disks, not in memory.

Every job runs with ``trigger(availableNow=True)``: it processes what has
arrived and stops, which suits scheduled runs; a long-running deployment uses a
processing-time trigger on the same query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.functions.parsing import parse_wallclock
from txnscope.operators import ingest, rules, versions
from txnscope.operators.state_table import StateTable
from txnscope.session import new_work_dir
from txnscope.sources.tables import FILE_TABLES, RAW_SCHEMA, TEST, TRAIN


@dataclass
class StreamFolders:
    """Where a streaming job keeps its progress and its output."""
    checkpoint: str
    sink: str

    @staticmethod
    def fresh(spark: SparkSession, name: str) -> "StreamFolders":
        base = new_work_dir(spark, name)
        return StreamFolders(f"{base}/checkpoint", f"{base}/sink")


def read_arriving(spark: SparkSession, pattern: str, source: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """Raw lines of Parquet files matching ``pattern`` as they arrive, optionally tagged."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(pattern)
    return df.withColumn("source", F.lit(source)) if source else df


def file_pattern(data_dir: str, source: str) -> str:
    """Files of one source in a landing folder: ``txn_test.parquet``, ``txn_test-0001.parquet``..."""
    return f"{data_dir.rstrip('/')}/{FILE_TABLES[source]}*.parquet"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _append(df: DataFrame, folders: StreamFolders, name: str, sink: str | None = None) -> None:
    path = sink or folders.sink
    _run(df.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{folders.checkpoint}/{name}")
         .option("path", path).trigger(availableNow=True).start())


def _by_batch(df: DataFrame, folders: StreamFolders, name: str, mode: str) -> None:
    sink = folders.sink

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/epoch={batch_id:012d}")

    _run(df.writeStream.outputMode(mode).foreachBatch(write)
         .option("checkpointLocation", f"{folders.checkpoint}/{name}")
         .trigger(availableNow=True).start())


def _latest_epoch(spark: SparkSession, sink: str) -> DataFrame:
    """The output of the last committed batch of a complete-mode job."""
    out = spark.read.parquet(sink)
    last = out.agg(F.max("epoch")).first()[0]
    return out.where(F.col("epoch") == F.lit(last)).drop("epoch")


def _valid_distinct(raw: DataFrame, keys: list[str]) -> DataFrame:
    parsed = raw.withColumn("trans_ts", parse_wallclock(F.col("trans_date_trans_time")))
    return parsed.where(F.col("trans_ts").isNotNull()).dropDuplicates(keys)


# --- typed ingest ----------------------------------------------------------------

def ingest_stream(spark: SparkSession, landing_dir: str, folders: StreamFolders,
                  files_per_batch: int | None = None) -> DataFrame:
    """Appends arriving lines of both files to the typed table and the quarantine."""
    raw = read_arriving(spark, file_pattern(landing_dir, TRAIN), TRAIN, files_per_batch) \
        .unionByName(read_arriving(spark, file_pattern(landing_dir, TEST), TEST, files_per_batch))
    # Copies are exact, so de-duplicating after the validity split is the same as before it.
    typed = ingest.typed_transactions(raw)
    bad = ingest.quarantine_lines(raw)
    _append(typed, folders, "typed", f"{folders.sink}/transactions")
    _append(bad, folders, "quarantine", f"{folders.sink}/quarantine")
    return spark.read.parquet(f"{folders.sink}/transactions").select(*ingest.TYPED_COLUMNS)


def stream_ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed table built by streaming both files from the folder."""
    return ingest_stream(spark, data_dir, StreamFolders.fresh(spark, "stream-ingest"))


# --- rule alerts -----------------------------------------------------------------

ALERT_COLUMNS = ["line_no", "trans_num", "trans_ts", "cc_num", "merchant", "amt", "is_fraud"]


def alert_stream(spark: SparkSession, landing_dir: str, folders: StreamFolders,
                 files_per_batch: int | None = None) -> DataFrame:
    """Alerts for arriving test lines flagged by the night amount rule, once per line."""
    raw = read_arriving(spark, file_pattern(landing_dir, TEST), None, files_per_batch)
    parsed = raw.withColumn("trans_ts", parse_wallclock(F.col("trans_date_trans_time")))
    flagged = parsed.where(F.col("trans_ts").isNotNull()
                           & rules.night_amount_flag(F.col("trans_ts"), F.col("amt")))
    # Only flagged lines enter the de-duplication state.
    alerts = flagged.dropDuplicates(["rownum"]).select(
        F.col("rownum").alias("line_no"), *ALERT_COLUMNS[1:])
    _append(alerts, folders, "alerts")
    return spark.read.parquet(folders.sink).select(*ALERT_COLUMNS)


def streaming_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_stream(spark, data_dir, StreamFolders.fresh(spark, "stream-alerts"))


# --- hourly counts ---------------------------------------------------------------

def hourly_stream(spark: SparkSession, landing_dir: str, folders: StreamFolders,
                  files_per_batch: int | None = None) -> DataFrame:
    """Lines and frauds per clock hour of payment time, every late line included."""
    raw = read_arriving(spark, file_pattern(landing_dir, TEST), None, files_per_batch)
    lines = _valid_distinct(raw, ["rownum"])
    counts = (lines.groupBy(F.window("trans_ts", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("n_lines"),
                   F.sum("is_fraud").cast("bigint").alias("n_frauds"))
              .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                      "n_lines", "n_frauds"))
    _by_batch(counts, folders, "hourly", "complete")
    return _latest_epoch(spark, folders.sink)


def streaming_hourly_fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_stream(spark, data_dir, StreamFolders.fresh(spark, "stream-hourly"))


# --- amount histogram ------------------------------------------------------------

def histogram_stream(spark: SparkSession, landing_dir: str, folders: StreamFolders,
                     width: int = 25, bins: int = 60,
                     files_per_batch: int | None = None) -> DataFrame:
    """The 25-dollar fraud histogram over arriving test lines, 60 bins always."""
    raw = read_arriving(spark, file_pattern(landing_dir, TEST), None, files_per_batch)
    lines = _valid_distinct(raw, ["rownum"])
    amt, w = F.col("amt"), float(width)
    guess = F.floor(amt / F.lit(w))
    b = (F.when(amt < guess * F.lit(w), guess - 1)
         .when(amt >= (guess + 1) * F.lit(w), guess + 1).otherwise(guess))
    counts = (lines.where((amt >= 0) & (amt < F.lit(w * bins)))
              .groupBy(b.cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("Total_trans"),
                   F.sum("is_fraud").cast("bigint").alias("Total_fraud")))
    sink = folders.sink

    def write(batch: DataFrame, batch_id: int) -> None:
        # Empty bins are added, not joined: a join skips parts of the batch without bins, and
        # the state of parts that nobody reads is not saved.
        empty = batch.sparkSession.range(bins).select(
            F.col("id").cast("int").alias("bin"), F.lit(0).cast("bigint").alias("Total_trans"),
            F.lit(0).cast("bigint").alias("Total_fraud"))
        full = (batch.unionByName(empty).groupBy("bin")
                .agg(F.sum("Total_trans").alias("Total_trans"),
                     F.coalesce(F.sum("Total_fraud"), F.lit(0)).cast("bigint").alias("Total_fraud"))
                .select((F.col("bin") * F.lit(width)).cast("int").alias("Amount_bins"),
                        "Total_trans", "Total_fraud")
                .withColumn("Perc", F.coalesce(
                    F.try_divide(F.col("Total_fraud").cast("double"),
                                 F.col("Total_trans").cast("double")) * F.lit(100.0),
                    F.lit(0.0))))
        full.write.mode("overwrite").parquet(f"{sink}/epoch={batch_id:012d}")

    _run(counts.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", f"{folders.checkpoint}/histogram")
         .trigger(availableNow=True).start())
    return _latest_epoch(spark, sink)


def streaming_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram_stream(spark, data_dir, StreamFolders.fresh(spark, "stream-histogram"))


# --- latest versions -------------------------------------------------------------

VERSION_COLUMNS = ["trans_num", "line_no", "unix_time", "trans_ts", "amt", "is_fraud", "versions"]


def versions_stream(spark: SparkSession, landing_dir: str, folders: StreamFolders,
                    files_per_batch: int | None = None) -> DataFrame:
    """Current version of each transaction number, upserted batch by batch.

    Each batch is merged into the current-state table. That table knows which lines it
    holds, so neither a replayed line nor a repeated batch counts twice, and the stream
    itself keeps no state.
    """
    raw = read_arriving(spark, file_pattern(landing_dir, TEST), TEST, files_per_batch)
    lines = raw.withColumn("trans_ts", parse_wallclock(F.col("trans_date_trans_time"))).where(
        F.col("trans_ts").isNotNull()).select(*versions.LINE_COLUMNS)
    table = StateTable(folders.sink, "trans_num")
    _run(lines.writeStream.foreachBatch(lambda batch, _: versions.merge_lines(table, batch))
         .option("checkpointLocation", f"{folders.checkpoint}/versions")
         .trigger(availableNow=True).start())
    nothing = spark.createDataFrame([], lines.schema)
    return versions.merge_lines(table, nothing).select(*VERSION_COLUMNS)


def stream_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions_stream(spark, data_dir, StreamFolders.fresh(spark, "stream-versions"))


# --- reference SQL of the final results ----------------------------------------------

def _sql():
    from txnscope.plans import exploration, preparation
    from txnscope.plans import sqlparts as q
    return exploration, preparation, q


def _final_sql() -> dict[str, str]:
    exploration, preparation, q = _sql()
    test = q.lines("txn_test")
    return {
        "stream_ingest_transactions": preparation.INGEST_TRANSACTION_FILES_SQL,
        "streaming_rule_alerts": f"""
SELECT rownum AS line_no, trans_num, ts AS trans_ts, cc_num, merchant, amt, is_fraud
FROM {test} WHERE amt BETWEEN 600 AND 1300 AND (hour(ts) >= 22 OR hour(ts) <= 4)
""",
        "streaming_hourly_fraud_counts": f"""
SELECT date_trunc('hour', ts) AS window_start, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(sum(is_fraud) AS BIGINT) AS n_frauds
FROM {test} GROUP BY 1
""",
        "streaming_amount_histogram":
            exploration.AMOUNT_HISTOGRAM_SQL.replace(q.lines("txn_train"), test),
        "stream_latest_versions": f"""
WITH o AS (SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY unix_time DESC,
                                        rownum DESC) AS rn,
                  count(*) OVER (PARTITION BY trans_num) AS v FROM {test})
SELECT trans_num, rownum AS line_no, unix_time, ts AS trans_ts, amt, is_fraud,
       CAST(v AS INTEGER) AS versions FROM o WHERE rn = 1
""",
    }


FINAL_SQL = _final_sql()
STREAM_INGEST_TRANSACTIONS_SQL = FINAL_SQL["stream_ingest_transactions"]
STREAMING_RULE_ALERTS_SQL = FINAL_SQL["streaming_rule_alerts"]
STREAMING_HOURLY_FRAUD_COUNTS_SQL = FINAL_SQL["streaming_hourly_fraud_counts"]
STREAMING_AMOUNT_HISTOGRAM_SQL = FINAL_SQL["streaming_amount_histogram"]
STREAM_LATEST_VERSIONS_SQL = FINAL_SQL["stream_latest_versions"]
