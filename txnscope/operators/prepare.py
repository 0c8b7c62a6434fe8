"""From raw lines to typed payment rows.

A raw file may repeat a line (a replay: an exact copy with the same ``rownum``)
and may hold text that is not a real time. The analyses work on *lines*: one row
per distinct ``rownum`` within a file whose payment time is valid. Because copies
are exact, the validity filter runs before the de-duplication; the shuffle that
removes copies then only carries rows that survive, and only the columns the
caller goes on to use (Catalyst prunes the rest before the exchange).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.functions.parsing import (age_at, hour_of, month_of, parse_birth_date,
                                        parse_wallclock, weekday_of)


def with_parsed_times(raw: DataFrame) -> DataFrame:
    """Adds ``trans_ts`` (TIMESTAMP_NTZ) and ``dob_date`` (DATE), null where invalid."""
    return raw.withColumns({
        "trans_ts": parse_wallclock(F.col("trans_date_trans_time")),
        "dob_date": parse_birth_date(F.col("dob")),
    })


def distinct_lines(raw: DataFrame, keys: tuple[str, ...] = ("rownum",),
                   columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per line: copies sharing ``rownum`` (within a source) count once.

    A job that names its ``columns`` gets only those and the keys. Copies are exact, so
    equal rows are copies; later filters then pass through to the scan, and no column is
    sorted or shuffled that the job does not use.
    """
    if columns:
        return raw.select(*keys, *[c for c in columns if c not in keys]).distinct()
    return raw.dropDuplicates(list(keys))


def valid_lines(raw: DataFrame, keys: tuple[str, ...] = ("rownum",),
                columns: tuple[str, ...] = ()) -> DataFrame:
    """Distinct lines whose payment time is valid, with parsed time and birth date."""
    parsed = with_parsed_times(raw)
    return distinct_lines(parsed.where(F.col("trans_ts").isNotNull()), keys, columns)


def with_age(lines: DataFrame) -> DataFrame:
    """Adds ``age_when_trans``: floored days since birth over 365, null for no valid dob."""
    return lines.withColumn("age_when_trans", age_at(F.col("trans_ts"), F.col("dob_date")))


def with_calendar(lines: DataFrame) -> DataFrame:
    """Adds ``hour`` (0-23), ``wday`` (Monday 0) and ``month`` (1-12) of the payment."""
    ts = F.col("trans_ts")
    return lines.withColumns({"hour": hour_of(ts), "wday": weekday_of(ts),
                              "month": month_of(ts)})


EXPLORATION_COLUMNS = ["trans_date_trans_time", "category", "amt", "gender",
                       "age_when_trans", "city_pop", "merch_lat", "merch_long",
                       "merchant", "is_fraud"]

MODEL_COLUMNS = ["category", "amt", "gender", "age_when_trans", "lat", "long",
                 "city_pop", "merch_lat", "merch_long", "hour", "wday", "month",
                 "is_fraud"]


def exploration_rows(lines: DataFrame) -> DataFrame:
    """The analysed columns of valid lines, with parsed time and age at payment.

    ``lines`` carries ``source`` and the parsed columns of :func:`valid_lines`.
    """
    df = with_age(lines)
    return df.select(
        "source", F.col("rownum").alias("line_no"), "trans_num",
        F.col("trans_ts").alias("trans_date_trans_time"),
        *[c for c in EXPLORATION_COLUMNS if c != "trans_date_trans_time"])


def model_rows(lines: DataFrame) -> DataFrame:
    """The model input columns: age, calendar parts, home and merchant coordinates."""
    df = with_calendar(with_age(lines))
    return df.select("source", F.col("rownum").alias("line_no"), *MODEL_COLUMNS)
