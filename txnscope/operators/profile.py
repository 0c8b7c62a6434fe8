"""Fraud profiles: how the fraud share changes with amount, age, place, time and category.

Every operator here is one scan and one aggregation. The group keys are small
(buckets, hours, categories), so map-side partial aggregation collapses each
partition to a handful of rows before the shuffle; skew on a hot merchant or
card does not reach the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.functions.numeric import floor_bucket, percent, whole_text
from txnscope.functions.parsing import hour_of, month_of, weekday_of
from txnscope.operators.prepare import with_age


def _fraud_measures() -> list[Column]:
    return [F.count(F.lit(1)).alias("n_lines"),
            F.sum("is_fraud").cast("bigint").alias("fraud_count")]


def fraud_by(lines: DataFrame, key: Column, name: str) -> DataFrame:
    """Lines, fraud count and fraud percentage per value of ``key``.

    Lines whose key is null are left out; only occurring values appear.
    """
    return (lines.select(key.alias(name), "is_fraud")
            .where(F.col(name).isNotNull())
            .groupBy(name).agg(*_fraud_measures())
            .withColumn("fraud_pct", percent(F.col("fraud_count"), F.col("n_lines"))))


# The eight profile dimensions: name and bucket expression over a line with
# trans_ts and age_when_trans. Widths are those of the published analysis.
AMOUNT_WIDTH, AGE_WIDTH, CITY_POP_WIDTH = 500, 5, 50000


def profile_dimensions() -> dict[str, Column]:
    ts = F.col("trans_ts")
    return {
        "amount": floor_bucket(F.col("amt"), AMOUNT_WIDTH),
        "age": floor_bucket(F.col("age_when_trans"), AGE_WIDTH),
        "city_pop": floor_bucket(F.col("city_pop"), CITY_POP_WIDTH),
        "gender": F.col("gender"),
        "hour": hour_of(ts),
        "wday": weekday_of(ts),
        "month": month_of(ts),
        "category": F.col("category"),
    }


def fraud_by_dimension(lines: DataFrame, dimension: str, name: str) -> DataFrame:
    """One of the eight single-dimension profiles, keyed by ``name``."""
    aged = with_age(lines) if dimension == "age" else lines
    return fraud_by(aged, profile_dimensions()[dimension], name)


def fraud_profile(lines: DataFrame) -> DataFrame:
    """All eight profiles as one long table ``(dimension, bucket, ...)`` from one scan.

    Each line is expanded into its eight (dimension, bucket) pairs in the same
    stage as the scan; partial aggregation then folds them to at most a few
    hundred rows per partition. A line null in one dimension only leaves that one.
    """
    dims = profile_dimensions()
    pairs = []
    for name, expr in dims.items():
        text = expr if name in ("gender", "category") else whole_text(expr)
        pairs.append(F.struct(F.lit(name).alias("dimension"), text.alias("bucket")))
    return (with_age(lines)
            .select(F.inline(F.array(*pairs)), "is_fraud")
            .where(F.col("bucket").isNotNull())
            .groupBy("dimension", "bucket").agg(*_fraud_measures())
            .withColumn("fraud_pct", percent(F.col("fraud_count"), F.col("n_lines"))))


def amount_histogram(lines: DataFrame, width: int = 25, bins: int = 60) -> DataFrame:
    """Fraud count and share in ``bins`` amount bins of ``width`` dollars from 0.

    Every bin appears, empty ones with zeros and ``Perc`` 0. Amounts below 0 or
    from ``width * bins`` up are left out. The bin number comes from one floor,
    corrected by a comparison so that the edge test is exactly
    ``edge <= amt < edge + width``; then one aggregation replaces a pass per bin.
    """
    spark = lines.sparkSession
    w = float(width)
    amt = F.col("amt")
    guess = F.floor(amt / F.lit(w))
    b = (F.when(amt < guess * F.lit(w), guess - 1)
         .when(amt >= (guess + 1) * F.lit(w), guess + 1)
         .otherwise(guess))
    counted = (lines.where((amt >= 0) & (amt < F.lit(w * bins)))
               .select(b.cast("int").alias("bin"), "is_fraud")
               .groupBy("bin")
               .agg(F.count(F.lit(1)).alias("Total_trans"),
                    F.sum("is_fraud").cast("bigint").alias("Total_fraud")))
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (edges.join(counted, "bin", "left")
            .select((F.col("bin") * F.lit(width)).cast("int").alias("Amount_bins"),
                    F.coalesce("Total_trans", F.lit(0)).cast("bigint").alias("Total_trans"),
                    F.coalesce("Total_fraud", F.lit(0)).cast("bigint").alias("Total_fraud"))
            .withColumn("Perc", F.coalesce(percent(F.col("Total_fraud"), F.col("Total_trans")),
                                           F.lit(0.0))))


def amount_fraud_share(histogram: DataFrame) -> DataFrame:
    """Per histogram bin, the fraud and non-fraud percentages, adding up to 100."""
    return histogram.select("Amount_bins", F.col("Perc").alias("Fraud"),
                            (F.lit(100.0) - F.col("Perc")).alias("No fraud"))


def category_rate_in_band(lines: DataFrame, low: float = 250, high: float = 1300) -> DataFrame:
    """Fraud fraction per category among lines with low <= amt <= high."""
    return (lines.where(F.col("amt").between(low, high) & F.col("category").isNotNull())
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.avg("is_fraud").cast("double").alias("fraud_rate")))


def fraud_rate_by_state(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Fraud fraction per cardholder state, named from the map layer.

    The join runs after the aggregation, on at most one row per state code.
    """
    rates = (lines.where(F.col("state").isNotNull()).groupBy("state")
             .agg(F.count(F.lit(1)).alias("n_lines"),
                  F.avg("is_fraud").cast("double").alias("fraud_rate")))
    names = states.select("state", "state_name").dropDuplicates(["state"])
    return (rates.join(names, "state", "left")
            .select("state", "state_name", "n_lines", "fraud_rate"))


def fraud_by_state_outline(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Every state of the map layer with its outline ring and its fraud rate.

    The data of a filled state map: a state without payments keeps its outline,
    with 0 lines and a null rate. Lines are aggregated per state code first, so
    the join meets one row per state on each side.
    """
    rates = (lines.where(F.col("state").isNotNull()).groupBy("state")
             .agg(F.count(F.lit(1)).alias("n_lines"),
                  F.avg("is_fraud").cast("double").alias("fraud_rate")))
    return (states.join(rates, "state", "left")
            .select("state", "state_name", "srid", "outline",
                    F.coalesce("n_lines", F.lit(0)).alias("n_lines"), "fraud_rate"))


def fraud_by_category_hour(lines: DataFrame) -> DataFrame:
    """Lines and fraud count per occurring (category, hour of payment) pair."""
    return (lines.where(F.col("category").isNotNull())
            .select("category", hour_of(F.col("trans_ts")).alias("hour"), "is_fraud")
            .groupBy("category", "hour").agg(*_fraud_measures()))


def merchant_points(lines: DataFrame) -> DataFrame:
    """Each line's merchant location as a WGS 84 point, null without both coordinates."""
    point = F.when(F.col("merch_long").isNotNull() & F.col("merch_lat").isNotNull(),
                   F.struct(F.col("merch_long").alias("lon"), F.col("merch_lat").alias("lat"),
                            F.lit(4326).alias("srid")))
    return lines.select(F.col("rownum").alias("line_no"), "trans_num",
                        point.alias("point"), "is_fraud")


def merchant_density(lines: DataFrame, cell: float = 0.5) -> DataFrame:
    """Lines and frauds per map cell of merchant location, the data of the fraud map.

    A cell is ``cell`` degrees square, keyed by its south-west corner.
    """
    return (lines.where(F.col("merch_long").isNotNull() & F.col("merch_lat").isNotNull())
            .select(floor_bucket(F.col("merch_long"), cell).alias("cell_lon"),
                    floor_bucket(F.col("merch_lat"), cell).alias("cell_lat"), "is_fraud")
            .groupBy("cell_lon", "cell_lat")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum("is_fraud").cast("bigint").alias("n_frauds")))


def fraud_by_merchant(lines: DataFrame) -> DataFrame:
    """Lines, frauds and fraud rate per merchant, with its share of all lines and frauds.

    One aggregation keyed by merchant: partial aggregation folds a hot merchant's
    rows inside each partition, so the exchange carries one row per merchant and
    partition. The totals come from the small per-merchant table, persisted once.
    """
    per = (lines.where(F.col("merchant").isNotNull())
           .groupBy("merchant").agg(*_fraud_measures())
           .checkpoint(eager=True))
    total_lines, total_frauds = per.agg(F.sum("n_lines"), F.sum("fraud_count")).first()
    return per.select(
        "merchant", "n_lines", "fraud_count",
        (F.col("fraud_count") / F.col("n_lines")).alias("fraud_rate"),
        (F.col("n_lines") / F.lit(total_lines or 0)).alias("line_share"),
        (F.when(F.lit(total_frauds or 0) > 0, F.col("fraud_count") / F.lit(total_frauds or 0))
         .alias("fraud_share")))


def night_of(ts: Column) -> Column:
    """The evening date of a night payment (22:00 to 04:59 belongs to the night that
    began at 22:00), null for a day-time payment."""
    day = F.to_date(ts)
    h = F.hour(ts)
    return (F.when(h >= 22, day).when(h <= 4, F.date_sub(day, 1)))


def card_night_bursts(lines: DataFrame, min_payments: int = 2) -> DataFrame:
    """Per card and night, the runs of at least ``min_payments`` night payments.

    Frauds tend to come in bursts on one card within a night. Each run reports
    its payments, frauds and fraud share, first and last payment time and total
    amount. Grouping by (card, night) rather than a window over each card keeps a
    card with a third of all payments spread over partial aggregations.
    """
    ts = F.col("trans_ts")
    return (lines.where(F.col("cc_num").isNotNull())
            .select("cc_num", night_of(ts).alias("night"), ts.alias("trans_ts"), "amt",
                    "is_fraud")
            .where(F.col("night").isNotNull())
            .groupBy("cc_num", "night")
            .agg(F.count(F.lit(1)).alias("n_payments"),
                 F.sum("is_fraud").cast("bigint").alias("fraud_count"),
                 F.min("trans_ts").alias("first_payment"),
                 F.max("trans_ts").alias("last_payment"),
                 F.sum("amt").alias("total_amt"))
            .where(F.col("n_payments") >= min_payments)
            .withColumn("fraud_share", F.col("fraud_count") / F.col("n_payments"))
            .select("cc_num", "night", "n_payments", "fraud_count", "fraud_share",
                    "first_payment", "last_payment", "total_amt"))
