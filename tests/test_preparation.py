"""Loading and preparation jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from txnscope.plans import preparation as prep
from txnscope.sources.tables import read_both

CASES = [
    (prep.ingest_transaction_files, prep.INGEST_TRANSACTION_FILES_SQL),
    (prep.quarantine_bad_lines, prep.QUARANTINE_BAD_LINES_SQL),
    (prep.file_row_and_fraud_counts, prep.FILE_ROW_AND_FRAUD_COUNTS_SQL),
    (prep.development_subset, prep.DEVELOPMENT_SUBSET_SQL),
    (prep.merge_transaction_corrections, prep.MERGE_TRANSACTION_CORRECTIONS_SQL),
    (prep.prepare_exploration, prep.PREPARE_EXPLORATION_SQL),
    (prep.prepare_model, prep.PREPARE_MODEL_SQL),
    (prep.shared_dictionary, prep.SHARED_DICTIONARY_SQL),
    (prep.sorted_dictionary, prep.SORTED_DICTIONARY_SQL),
    (prep.exploration_tables, prep.EXPLORATION_TABLES_SQL),
    (prep.model_feature_table, prep.MODEL_FEATURE_TABLE_SQL),
    (prep.feature_vectors, prep.FEATURE_VECTORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("n", [1, 100, 777, 5000])
def test_development_subset_cut_is_exact(spark, odd_dir, n):
    df = prep.development_subset_of(read_both(spark, odd_dir), n)
    sql = prep.DEVELOPMENT_SUBSET_SQL.replace("<= 100000", f"<= {n}")
    assert_same_rows(df, odd_dir, sql)


def test_every_line_lands_once(spark, odd_dir):
    typed = prep.ingest_transaction_files(spark, odd_dir).select("source", "line_no")
    bad = prep.quarantine_bad_lines(spark, odd_dir).select("source", "line_no").distinct()
    assert typed.join(bad, ["source", "line_no"]).count() == 0
    raw = read_both(spark, odd_dir).select("source", "rownum").distinct().count()
    assert typed.count() + bad.count() == raw
