"""Shared pieces of the reference SQL that state, in DuckDB, what the jobs return.

The SQL reads the raw tables registered as views under their own names
(``txn_train``, ``txn_test``, ``state_outlines``) and is used by the tests as an
independent statement of each result.
"""

# A valid payment time: 4-digit year and 1-2 digit fields naming a real date-time.
VALID_TS = (r"CASE WHEN regexp_full_match(trans_date_trans_time, "
            r"'\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') "
            r"THEN try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') END")
# A valid birth date, or null.
VALID_DOB = (r"CASE WHEN regexp_full_match(dob, '\d{4}-\d{1,2}-\d{1,2}') "
             r"THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END")
AGE = "CAST(date_diff('day', dob_d, CAST(ts AS DATE)) AS DOUBLE) / 365.0"


def lines(table: str) -> str:
    """Distinct lines of a raw table with a valid time, with ts, dob_d and age."""
    return (f"(SELECT *, {AGE} AS age_when_trans FROM (SELECT DISTINCT ON (rownum) *, "
            f"{VALID_TS} AS ts, {VALID_DOB} AS dob_d FROM {table} "
            f"WHERE ({VALID_TS}) IS NOT NULL))")


def raw_lines(table: str) -> str:
    """Distinct lines of a raw table, time text unchecked."""
    return f"(SELECT DISTINCT ON (rownum) * FROM {table})"


def both_lines() -> str:
    """Valid distinct lines of both files, tagged with their source."""
    return (f"(SELECT 'train' AS source, * FROM {lines('txn_train')} "
            f"UNION ALL BY NAME SELECT 'test' AS source, * FROM {lines('txn_test')})")
