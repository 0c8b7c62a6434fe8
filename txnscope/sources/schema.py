"""The declared layout of the tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw layout of a transaction file, as delivered. Times and birth dates stay text
# here; parsing and validation happen in the jobs so that bad text can be set aside.
RAW_SCHEMA = T.StructType([
    T.StructField("rownum", T.LongType()),
    T.StructField("trans_date_trans_time", T.StringType()),
    T.StructField("cc_num", T.LongType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amt", T.DoubleType()),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("city_pop", T.LongType()),
    T.StructField("job", T.StringType()),
    T.StructField("dob", T.StringType()),
    T.StructField("trans_num", T.StringType()),
    T.StructField("unix_time", T.LongType()),
    T.StructField("merch_lat", T.DoubleType()),
    T.StructField("merch_long", T.DoubleType()),
    T.StructField("is_fraud", T.IntegerType()),
])
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

STATE_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("outline", T.ArrayType(T.StructType([
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType())]))),
    T.StructField("srid", T.IntegerType()),
])
