"""Loading and preparation jobs over both transaction files.

Typed load with quarantine, load checks, a development cut in file order, the
current version of each transaction, the prepared exploration and model rows,
the shared dictionaries and the numeric model table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.operators import encode, ingest, versions
from txnscope.operators.prepare import (distinct_lines, exploration_rows, model_rows,
                                        valid_lines)
from txnscope.operators.ranking import range_bucket, rank_bands
from txnscope.operators.state_table import StateTable
from txnscope.plans import sqlparts as q
from txnscope.session import new_work_dir, stored
from txnscope.sources.tables import (FILE_TABLES, RAW_COLUMNS, TEST, TRAIN, read_both, read_file,
                                     table_path)

LINE_KEY = ("source", "rownum")


def both_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines of both files with a valid time, tagged with their source."""
    return valid_lines(read_both(spark, data_dir), LINE_KEY)


# --- typed load and quarantine -------------------------------------------------

def load_delivery(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Writes the typed table and the quarantine beside it, partitioned by source.

    The delivery holds its files as Parquet or CSV. Each run overwrites both tables as a
    whole, so a rerun, or a restart after a stop, leaves every line exactly once.
    """
    raw = read_both(spark, data_dir, checked=True)
    paths = {"typed": f"{out_dir}/transactions", "quarantine": f"{out_dir}/quarantine"}
    ingest.typed_transactions(raw).write.mode("overwrite").partitionBy("source") \
        .parquet(paths["typed"])
    ingest.quarantine_lines(raw).write.mode("overwrite").partitionBy("source") \
        .parquet(paths["quarantine"])
    return paths


def ingest_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw files as one typed table of valid, distinct lines, written and read back."""
    paths = load_delivery(spark, data_dir, new_work_dir(spark, "delivery"))
    return spark.read.schema(ingest.TYPED_SCHEMA).parquet(paths["typed"]).select(ingest.TYPED_COLUMNS)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines the load sets aside, one row per invalid field with its raw text."""
    paths = load_delivery(spark, data_dir, new_work_dir(spark, "delivery"))
    return spark.read.schema(ingest.QUARANTINE_SCHEMA).parquet(paths["quarantine"]).select(
        "source", "line_no", "trans_num", "field", "raw_value")


_TYPED_SELECT = ("source, rownum AS line_no, trans_num, ts AS trans_ts, cc_num, merchant, "
                 "category, amt, first, last, gender, street, city, state, zip, lat, long, "
                 "city_pop, job, dob_d AS dob, unix_time, merch_lat, merch_long, is_fraud")

INGEST_TRANSACTION_FILES_SQL = f"""
SELECT {_TYPED_SELECT} FROM {q.both_lines()} WHERE dob IS NULL OR dob_d IS NOT NULL
"""

_BOTH_RAW_LINES = (f"(SELECT 'train' AS source, * FROM {q.raw_lines('txn_train')} "
                   f"UNION ALL BY NAME SELECT 'test' AS source, * FROM {q.raw_lines('txn_test')})")

QUARANTINE_BAD_LINES_SQL = f"""
WITH c AS (SELECT source, rownum, trans_num, trans_date_trans_time, dob,
                  ({q.VALID_TS}) IS NOT NULL AS time_ok,
                  dob IS NULL OR ({q.VALID_DOB}) IS NOT NULL AS dob_ok
           FROM {_BOTH_RAW_LINES})
SELECT source, rownum AS line_no, trans_num, 'trans_date_trans_time' AS field,
       trans_date_trans_time AS raw_value FROM c WHERE NOT time_ok
UNION ALL
SELECT source, rownum AS line_no, trans_num, 'dob' AS field, dob AS raw_value
FROM c WHERE NOT dob_ok
"""

# --- load checks and development cut -------------------------------------------


def file_row_and_fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, distinct lines, transactions, frauds and invalid times."""
    return ingest.file_counts(read_both(spark, data_dir))


FILE_ROW_AND_FRAUD_COUNTS_SQL = f"""
WITH r AS (SELECT 'train' AS source, * FROM txn_train
           UNION ALL BY NAME SELECT 'test' AS source, * FROM txn_test),
n AS (SELECT source, count(*) AS n_lines FROM r GROUP BY source),
m AS (SELECT source, count(*) AS n_distinct_lines, count(DISTINCT trans_num) AS n_transactions,
             coalesce(sum(is_fraud), 0) AS n_frauds,
             count(*) FILTER (WHERE ({q.VALID_TS}) IS NULL) AS n_invalid_time
      FROM {_BOTH_RAW_LINES} GROUP BY source)
SELECT m.source, CAST(n.n_lines AS BIGINT) AS n_lines,
       CAST(m.n_distinct_lines AS BIGINT) AS n_distinct_lines,
       CAST(m.n_transactions AS BIGINT) AS n_transactions,
       CAST(m.n_frauds AS BIGINT) AS n_frauds, CAST(m.n_invalid_time AS BIGINT) AS n_invalid_time
FROM m JOIN n ON m.source = n.source
"""


def development_subset_of(raw: DataFrame, n: int = 100_000) -> DataFrame:
    """Per source, the lines with the n smallest line numbers, copied as delivered.

    The cut is exact without sorting a file in one task: line numbers are
    bucketed over their per-source range, and only the bucket holding the n-th
    line is ranked row by row.
    """
    lines = distinct_lines(raw, LINE_KEY)
    # One row per source: the line-number range that the buckets slice.
    bounds = lines.groupBy("source").agg(F.min("rownum").alias("_low"),
                                         F.max("rownum").alias("_high"))
    with_bounds = lines.join(F.broadcast(bounds), "source")
    banded = rank_bands(with_bounds, range_bucket(F.col("rownum"), F.col("_low"), F.col("_high")),
                        [F.col("rownum")], [F.lit(n)], groups=["source"])
    return banded.where(F.col("band") == 0).select("source", *RAW_COLUMNS)


def write_development_subset(spark: SparkSession, data_dir: str, out_dir: str,
                             n: int = 100_000) -> None:
    """Writes the cut as a delivery of its own, which every job can read in place of the whole."""
    subset = development_subset_of(read_both(spark, data_dir), n).checkpoint(eager=True)
    for source, table in FILE_TABLES.items():
        subset.where(F.col("source") == source).drop("source").write.mode("overwrite").parquet(
            table_path(out_dir, table))


def development_subset(spark: SparkSession, data_dir: str, n: int = 100_000) -> DataFrame:
    """A written development copy of each file: its first n lines in file order."""
    folder = new_work_dir(spark, "development")
    write_development_subset(spark, data_dir, folder, n)
    return read_both(spark, folder).select("source", *RAW_COLUMNS)


DEVELOPMENT_SUBSET_SQL = f"""
SELECT source, {', '.join(RAW_COLUMNS)} FROM {_BOTH_RAW_LINES}
QUALIFY row_number() OVER (PARTITION BY source ORDER BY rownum) <= 100000
"""

# --- corrections -----------------------------------------------------------------


def merge_transaction_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per transaction number, the last recorded line winning.

    The train file starts the current-state table, and the test file is merged into it.
    """
    table = StateTable(new_work_dir(spark, "current-transactions"), "trans_num")
    for source in (TRAIN, TEST):
        lines = valid_lines(read_file(spark, data_dir, source).withColumn("source", F.lit(source)), LINE_KEY,
                            versions.LINE_COLUMNS)
        current = versions.merge_lines(table, lines)
    return current


MERGE_TRANSACTION_CORRECTIONS_SQL = f"""
WITH o AS (SELECT *,
   row_number() OVER (PARTITION BY trans_num ORDER BY unix_time DESC,
                      CAST(source = 'test' AS INTEGER) DESC, rownum DESC) AS rn,
   count(*) OVER (PARTITION BY trans_num) AS v,
   min(unix_time) OVER (PARTITION BY trans_num) AS fu
 FROM {q.both_lines()})
SELECT trans_num, source, rownum AS line_no, unix_time, ts AS trans_ts, amt, is_fraud,
       CAST(v AS INTEGER) AS versions, fu AS first_unix_time
FROM o WHERE rn = 1
"""

# --- prepared rows ---------------------------------------------------------------


def prepare_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed exploration rows of both files: parsed time, age and analysed columns."""
    return exploration_rows(both_valid_lines(spark, data_dir))


PREPARE_EXPLORATION_SQL = f"""
SELECT source, rownum AS line_no, trans_num, ts AS trans_date_trans_time, category, amt,
       gender, age_when_trans, city_pop, merch_lat, merch_long, merchant, is_fraud
FROM {q.both_lines()}
"""


def prepare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input rows of both files: age, hour, weekday, month and coordinates."""
    return model_rows(both_valid_lines(spark, data_dir))


_MODEL_SELECT = ("source, rownum AS line_no, category, amt, gender, age_when_trans, lat, long, "
                 "city_pop, merch_lat, merch_long, CAST(hour(ts) AS INTEGER) AS hour, "
                 "CAST(isodow(ts) - 1 AS INTEGER) AS wday, CAST(month(ts) AS INTEGER) AS month, "
                 "is_fraud")

PREPARE_MODEL_SQL = f"SELECT {_MODEL_SELECT} FROM {q.both_lines()}"

# --- dictionaries and encoded tables ----------------------------------------------


def shared_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes for category, gender and merchant, shared by both files."""
    return encode.value_dictionary(both_valid_lines(spark, data_dir),
                                   ["category", "gender", "merchant"])


def sorted_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted codes for category and gender, as used by the model features."""
    return encode.value_dictionary(both_valid_lines(spark, data_dir), ["category", "gender"])


def _dictionary_sql(columns: list[str]) -> str:
    parts = " UNION ALL ".join(
        f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM l WHERE {c} IS NOT NULL"
        for c in columns)
    return (f"WITH l AS {q.both_lines()}, v AS ({parts}) "
            "SELECT column_name, value, CAST(row_number() OVER "
            "(PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code FROM v")


SHARED_DICTIONARY_SQL = _dictionary_sql(["category", "gender", "merchant"])
SORTED_DICTIONARY_SQL = _dictionary_sql(["category", "gender"])

ENCODED_COLUMNS = ["category", "gender", "merchant"]


def exploration_tables_of(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Exploration rows with category, gender and merchant replaced by shared codes."""
    return encode.encode_columns(rows, dictionary, ENCODED_COLUMNS)


def write_exploration_tables(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Writes the dictionary, then the encoded tables coded with that written dictionary."""
    lines = both_valid_lines(spark, data_dir)
    encode.value_dictionary(lines, ENCODED_COLUMNS).write.mode("overwrite") \
        .parquet(f"{out_dir}/dictionary")
    dictionary = spark.read.parquet(f"{out_dir}/dictionary")
    (exploration_tables_of(exploration_rows(lines), dictionary)
     .write.mode("overwrite").parquet(f"{out_dir}/exploration"))


def exploration_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written encoded train and test exploration tables, told apart by ``source``."""
    folder = new_work_dir(spark, "exploration")
    write_exploration_tables(spark, data_dir, folder)
    return spark.read.parquet(f"{folder}/exploration")


EXPLORATION_TABLES_SQL = f"""
WITH d AS ({SHARED_DICTIONARY_SQL})
SELECT p.source, p.line_no, p.trans_num, p.trans_date_trans_time, c.code AS category, p.amt,
       g.code AS gender, p.age_when_trans, p.city_pop, p.merch_lat, p.merch_long,
       m.code AS merchant, p.is_fraud
FROM ({PREPARE_EXPLORATION_SQL}) p
JOIN d c ON c.column_name = 'category' AND c.value = p.category
JOIN d g ON g.column_name = 'gender' AND g.value = p.gender
JOIN d m ON m.column_name = 'merchant' AND m.value = p.merchant
"""

# --- numeric model table --------------------------------------------------------

MODEL_TABLE_COLUMNS = ["source", "line_no", *encode.NUMERIC_FEATURES, "category_onehot",
                       "gender_onehot", "is_fraud"]


def complete_model_rows(rows: DataFrame) -> DataFrame:
    """Model rows with no null category, gender or numeric feature."""
    cond = F.col("category").isNotNull() & F.col("gender").isNotNull()
    for c in encode.NUMERIC_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return rows.where(cond)


def model_feature_table_of(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The numeric model table and the category/gender dictionary it used."""
    complete = complete_model_rows(rows)
    dictionary = stored(encode.value_dictionary(complete, ["category", "gender"]), "dictionary")
    levels = encode.dictionary_levels(dictionary, ["category", "gender"])
    cats, genders = levels["category"], levels["gender"]
    table = complete.select(
        "source", "line_no", *encode.NUMERIC_FEATURES,
        encode.one_hot(F.col("category"), cats).alias("category_onehot"),
        encode.one_hot(F.col("gender"), genders).alias("gender_onehot"), "is_fraud")
    return table, dictionary


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the model table, before encoding: no one-hot, no dictionary job."""
    return complete_model_rows(prepare_model(spark, data_dir))


def write_model_table(rows: DataFrame, out_dir: str) -> DataFrame:
    """Writes the numeric model table and the dictionary it used; returns the table."""
    table, dictionary = model_feature_table_of(rows)
    dictionary.write.mode("overwrite").parquet(f"{out_dir}/dictionary")
    table.write.mode("overwrite").parquet(f"{out_dir}/model")
    return rows.sparkSession.read.parquet(f"{out_dir}/model")


def model_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten numeric features plus one-hot category and gender, with the label; written."""
    return write_model_table(prepare_model(spark, data_dir), new_work_dir(spark, "model-table"))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model row's features packed into one array beside its label."""
    table = model_feature_table_of(prepare_model(spark, data_dir))[0]
    return table.select("source", "line_no", encode.feature_array(table).alias("features"),
                        "is_fraud")


_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in
                         ["category", "gender", *encode.NUMERIC_FEATURES])

MODEL_FEATURE_TABLE_ROWS_SQL = f"SELECT * FROM ({PREPARE_MODEL_SQL}) WHERE {_COMPLETE}"

MODEL_FEATURE_TABLE_SQL = f"""
WITH m AS ({MODEL_FEATURE_TABLE_ROWS_SQL}),
cl AS (SELECT DISTINCT category AS v FROM m), gl AS (SELECT DISTINCT gender AS v FROM m)
SELECT source, line_no, {', '.join(encode.NUMERIC_FEATURES)},
  (SELECT list(CAST(CASE WHEN cl.v = m.category THEN 1 ELSE 0 END AS DOUBLE) ORDER BY cl.v)
   FROM cl) AS category_onehot,
  (SELECT list(CAST(CASE WHEN gl.v = m.gender THEN 1 ELSE 0 END AS DOUBLE) ORDER BY gl.v)
   FROM gl) AS gender_onehot,
  is_fraud
FROM m
"""

FEATURE_VECTORS_SQL = f"""
SELECT source, line_no,
  list_concat([{', '.join(f'CAST({c} AS DOUBLE)' for c in encode.NUMERIC_FEATURES)}],
              category_onehot, gender_onehot) AS features, is_fraud
FROM ({MODEL_FEATURE_TABLE_SQL})
"""
