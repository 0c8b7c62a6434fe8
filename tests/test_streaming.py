"""Streaming jobs: files arriving in batches, with stops and restarts, end where batch SQL ends."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tests.conftest import assert_same_rows
from txnscope.streaming import jobs


def _landing(src_dir: str, parts: int) -> list[tuple[str, str]]:
    """Splits each file of ``src_dir`` into ``parts`` files in file order (a replay may
    land in a later file than its first copy); returns (table, path) per part in order."""
    out = []
    con = duckdb.connect()
    staged = tempfile.mkdtemp(prefix="txn-parts-")
    for table in ("txn_train", "txn_test"):
        rel = con.sql(f"SELECT * FROM read_parquet('{src_dir}/{table}.parquet')")
        rows = rel.to_arrow_table()
        step = -(-rows.num_rows // parts)
        for i in range(parts):
            path = f"{staged}/{table}-{i:04d}.parquet"
            import pyarrow.parquet as pq
            pq.write_table(rows.slice(i * step, step), path)
            out.append((table, path))
    return out


def _deliver(paths, landing):
    for _, path in paths:
        os.link(path, f"{landing}/{os.path.basename(path)}")


@pytest.fixture(scope="module")
def parts(odd_dir):
    return _landing(odd_dir, 3)


def _run_in_three_deliveries(spark, parts, runner):
    landing = tempfile.mkdtemp(prefix="txn-landing-")
    folders = jobs.StreamFolders.fresh(spark, "stream-test")
    result = None
    for i in range(3):
        # Deliver the i-th part of each file, then start (or restart) the job.
        _deliver([p for p in parts if p[1].endswith(f"-{i:04d}.parquet")], landing)
        result = runner(spark, landing, folders)
    # A rerun with nothing new changes nothing.
    again = runner(spark, landing, folders)
    return result, again


@pytest.mark.parametrize("runner,sql", [
    (jobs.alert_stream, jobs.STREAMING_RULE_ALERTS_SQL),
    (jobs.hourly_stream, jobs.STREAMING_HOURLY_FRAUD_COUNTS_SQL),
    (jobs.histogram_stream, jobs.STREAMING_AMOUNT_HISTOGRAM_SQL),
    (jobs.versions_stream, jobs.STREAM_LATEST_VERSIONS_SQL),
    (jobs.ingest_stream, jobs.STREAM_INGEST_TRANSACTIONS_SQL),
], ids=["alerts", "hourly", "histogram", "versions", "ingest"])
def test_stream_with_restarts_matches_sql(spark, odd_dir, parts, runner, sql):
    result, again = _run_in_three_deliveries(spark, parts, runner)
    assert_same_rows(result, odd_dir, sql)
    assert_same_rows(again, odd_dir, sql)


def test_single_run_jobs(spark, small_dir):
    for name in ("streaming_rule_alerts", "streaming_amount_histogram"):
        df = getattr(jobs, name)(spark, small_dir)
        assert_same_rows(df, small_dir, jobs.FINAL_SQL[name])


def test_histogram_without_small_joins(spark, small_dir):
    # As for long inputs: no side of a join is taken for small, and some partitions have no bin.
    changed = {"spark.sql.shuffle.partitions": "70", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        df = jobs.streaming_amount_histogram(spark, small_dir)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert_same_rows(df, small_dir, jobs.STREAMING_AMOUNT_HISTOGRAM_SQL)


def test_exploration_report(spark, small_dir):
    from txnscope.plans import report
    index = {r.dataset: r.n_rows for r in report.fraud_exploration_report(spark, small_dir).collect()}
    assert index["amount_histogram"] == 60
    assert index["correlation_matrix"] == 64
    assert index["fraud_profile"] > 0 and index["knn_decision_surface"] > 0
