"""CSV binding by name, time and date parsing, ages, calendar parts and buckets."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from txnscope.functions.numeric import floor_bucket
from txnscope.functions.parsing import (age_at, parse_birth_date, parse_wallclock,
                                        weekday_of)
from txnscope.operators import encode
from txnscope.plans import exploration, rules
from txnscope.sources.csv import read_transactions_csv, write_transactions_csv
from txnscope.sources.tables import read_file


def test_csv_binds_by_name_and_reads_doubled_quotes(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "part.csv")
    # A made-up two-line file: empty first header, columns out of order, one extra column.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(',amt,extra,job,trans_num,is_fraud,trans_date_trans_time\n')
        fh.write('7,12.5,zz,"x, ""y""",abc,1,2020-1-2 3:04:05\n')
        fh.write('8,3.25,zz,plain,def,0,2020-01-02 03:04:06\n')
    rows = read_transactions_csv(spark, path).orderBy("rownum").collect()
    assert [r.rownum for r in rows] == [7, 8]
    assert rows[0].job == 'x, "y"' and rows[0].amt == 12.5 and rows[0].is_fraud == 1
    assert rows[0].merchant is None and rows[0].trans_num == "abc"


def test_csv_round_trip(spark, small_dir):
    raw = read_file(spark, small_dir, "test")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "copy")
    write_transactions_csv(raw, out)
    back = read_transactions_csv(spark, out)
    assert back.count() == raw.count()
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_wallclock_parsing(spark):
    texts = ["2020-1-2 3:04:05", "x", None, "2023-02-30 10:11:12", "2024-01-31 25:00:00",
             "2024-012-01 00:00:00", "2024-01-31 23:59:60", "", "0000-00-00 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_wallclock(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2020, 1, 2, 3, 4, 5)
    assert got[1:] == [None] * (len(texts) - 1)


def test_birth_dates(spark):
    texts = ["1975-13-01", "19xx-01-01", "2001-02-29", "1987-5-20", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_birth_date(F.col("t"))).collect()]
    assert got == [None, None, None, dt.date(1987, 5, 20), None]


def test_age_floors_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1, 23, 59, 59), dt.date(2000, 1, 1)),
         (dt.datetime(1999, 12, 31, 23, 0, 0), dt.date(2000, 1, 1))],
        "ts timestamp_ntz, dob date")
    got = [r[0] for r in df.select(age_at(F.col("ts"), F.col("dob"))).collect()]
    assert got == [7305 / 365, -1 / 365]


def test_weekday_monday_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1),), (dt.datetime(2024, 1, 7),)],
                               "ts timestamp_ntz")
    assert [r[0] for r in df.select(weekday_of(F.col("ts"))).collect()] == [0, 6]


def test_floor_bucket(spark):
    df = spark.createDataFrame([(499.99,), (500.0,), (-0.01,)], "x double")
    assert [r[0] for r in df.select(floor_bucket(F.col("x"), 500)).collect()] == [0.0, 500.0, -500.0]


def test_wallclock_ignores_session_time_zone(spark):
    # 02:30 on this date does not exist in New York (clocks jump from 02:00 to 03:00).
    df = spark.createDataFrame([("2024-03-10 02:30:00",), ("2024-11-03 01:30:00",)], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(parse_wallclock(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 11, 3, 1, 30)]


def test_jobs_read_csv_deliveries(spark, small_dir, tmp_path):
    for source, table in (("train", "txn_train"), ("test", "txn_test")):
        write_transactions_csv(read_file(spark, small_dir, source), f"{tmp_path}/{table}.csv")
    for job in (exploration.fraud_profile, rules.rule_confusion):
        want, got = [sorted(map(str, job(spark, str(d)).collect())) for d in (small_dir, tmp_path)]
        assert got == want and want


def test_times_with_a_trailing_line_break_are_invalid(spark):
    df = spark.createDataFrame([("2024-01-01 10:00:00\n", "2024-01-01\n")], "t string, d string")
    assert df.select(parse_wallclock(F.col("t")), parse_birth_date(F.col("d"))).first() == (None, None)


def test_large_vocabularies_encode_alike(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "b")], "id int, v string")
    codes = encode.value_dictionary(df, ["v"])
    for most in (0, 10):
        rows = encode.encode_columns(df, codes, ["v"], broadcast_values=most).collect()
        assert sorted(map(tuple, rows)) == [(1, 1), (2, 0), (4, 1)]
