"""CSV files that are split anywhere, with line breaks in fields and unreadable numbers."""

from __future__ import annotations

import csv
import random

import pytest
from txnscope.plans import preparation as prep
from txnscope.sources.csv import read_checked_csv, read_transactions_csv

HEADER = ["", "trans_date_trans_time", "amt", "job", "unused", "zip", "is_fraud", "merchant"]


def _write(path, rows, end="\n"):
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=end).writerows([HEADER, *rows])


@pytest.fixture
def small_splits(spark):
    """Splits of a few dozen bytes, so that records run across one or several of them."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(name) for name in names]
    for name in names:
        spark.conf.set(name, "90")
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_survive_any_split(spark, tmp_path, small_splits, end):
    rng = random.Random(3)
    pieces = ['a, "b"', "line\nbreak", "\n", '"', "x\r\ny", "\\", " padded ", "é", "plain " * 9, "\n" * 60]
    rows = [[i, "2024-01-02 3:04:05", i / 4, "".join(rng.choices(pieces, k=rng.randint(1, 4))) + ".",
             "", 123, 0, "NA"] for i in range(150)]
    _write(tmp_path / "one.csv", rows[:90], end)
    _write(tmp_path / "two.csv", rows[90:], end)
    read = read_transactions_csv(spark, str(tmp_path))
    assert read.rdd.getNumPartitions() > 20
    assert sorted((r.rownum, r.amt, r.job, r.merchant) for r in read.collect()) == [
        (row[0], row[2], row[3], "NA") for row in rows]


def test_unreadable_numbers_are_set_aside_with_their_text(spark, tmp_path):
    rows = [[1, "2024-01-02 3:04:05", "1.5", "a", "", "123", "0", ""],
            [2, "2024-01-02 3:04:05", "1,5 $", "a", "", "12x", "0", "m"],
            ["?", "2024-01-02 3:04:05", "2", "a", "", "", "0", "m"],
            ["!", "never", "2", "a", "", "", "0", "m"]]
    for table in ("txn_train", "txn_test"):
        _write(tmp_path / f"{table}.csv", rows + rows[:2])
    checked = read_checked_csv(spark, f"{tmp_path}/txn_test.csv")
    assert checked.where("rownum = 1 AND merchant IS NULL AND size(unreadable) = 0").count() == 2
    good = prep.ingest_transaction_files(spark, str(tmp_path)).collect()
    assert sorted((r.source, r.line_no, r.amt) for r in good) == [("test", 1, 1.5), ("train", 1, 1.5)]
    bad = prep.quarantine_bad_lines(spark, str(tmp_path)).where("source = 'test'").collect()
    assert sorted((r.field, r.raw_value) for r in bad) == [
        ("amt", "1,5 $"), ("rownum", "!"), ("rownum", "?"), ("trans_date_trans_time", "never"),
        ("zip", "12x")]
