"""Archive web pages as WARC records, each payload once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.storage import written
from txnscope.llm.warc import read_warc, write_warc
from txnscope.session import new_work_dir

PAGE_URN = "urn:x-page:"
# A payload of more than this share of all pages goes to the join by broadcast. There can
# be no more such payloads than the share's inverse, whatever the number of pages.
FREQUENT_SHARE = 0.001


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32, as WARC headers state it."""
    digest = F.sha1(payload)
    # 15 of the 40 hex digits are 60 bits, or 12 base32 digits.
    parts = [F.lpad(F.conv(F.substring(digest, at, size), 16, 32), size * 4 // 5, "0")
             for at, size in ((1, 15), (16, 15), (31, 10))]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """The rows to archive: one per page (page_id, url, html), as ``write_warc`` takes them.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest page_id
    keeps the payload; the others become revisits that refer to it. A null html is an empty
    payload. Rows that repeat the largest page_id all keep their payload; a row without a
    page_id never is the one that others refer to.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"),
                        base32_sha1(payload).alias("payload_digest"))
    groups = written(
        rows.groupBy("payload_digest").agg(
            F.max("page_id").alias("original"), F.count("*").alias("copies"),
            F.first("payload_bytes").alias("size")), "payload-groups")
    pages_seen = groups.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    shared = groups.where((F.col("copies") > 1) & (F.col("size") >= least_bytes)
                          & F.col("original").isNotNull()).select("payload_digest", "original", "copies")
    frequent = shared.where(F.col("copies") > FREQUENT_SHARE * pages_seen)
    rare = shared.where(F.col("copies") <= FREQUENT_SHARE * pages_seen)
    rows = rows.join(F.broadcast(frequent.select("payload_digest", F.col("original").alias("often"))),
                     "payload_digest", "left")
    # Rows that are settled get a key of their own, so that they spread over all tasks.
    key = F.when(F.col("often").isNull(), F.col("payload_digest")).otherwise(
        F.concat(F.lit("*"), F.xxhash64("page_id").cast("string")))
    rows = (rows.withColumn("key", key)
            .join(rare.select(F.col("payload_digest").alias("key"), F.col("original").alias("seldom")),
                  "key", "left")
            .withColumn("original", F.coalesce("often", "seldom")))
    revisits = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    return rows.select(
        F.concat(F.lit(PAGE_URN), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
        .alias("record_id"),
        F.when(revisits, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(revisits, F.concat(F.lit(PAGE_URN), F.col("original").cast("string"))).alias("refers_to"), "payload_digest",
        "payload_bytes", F.when(~revisits, F.col("payload")).alias("payload"))


def page_of(urn: str) -> Column:
    """The page_id in a record's URN; null where it has none."""
    return F.substring(urn, len(PAGE_URN) + 1, 20).try_cast("long")


def archived_pages(archives: DataFrame) -> DataFrame:
    """One row per archived page: its payload's size and digest, its type and what it refers to.

    Size and digest of a response are those of the payload read, of a revisit those that
    its headers state.
    """
    is_response = F.col("record_type") == "response"
    return archives.select(
        page_of("record_id").alias("page_id"),
        F.when(is_response, F.octet_length("payload")).otherwise(F.col("payload_bytes"))
        .cast("long").alias("payload_bytes"),
        F.when(is_response, base32_sha1(F.col("payload"))).otherwise(F.col("payload_digest"))
        .alias("payload_digest"),
        "record_type", page_of("refers_to").alias("refers_to"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared folder, and list what the archives hold."""
    path = new_work_dir(spark, "page-archives")
    write_warc(page_records(spark.read.parquet(f"{data_dir}/pages.parquet")), path)
    return archived_pages(read_warc(spark, path, ["record_id", "record_type", "refers_to",
                                                  "payload_digest", "payload_bytes", "payload"]))
