"""What a card did before each payment, however busy the card is.

Payments are first added up per card and second. A card's time is cut into periods as long
as the longest window, and each period also sees the payments of the one before. A payment
adds to the running sums when it happens and takes itself off when a window has passed, so
one ordered pass per period gives every window, and no period holds more than its seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY, WEEK = 86_400, 604_800


def wall_seconds(ts: Column) -> Column:
    """Seconds of a wall-clock time since 1970, whatever the session's time zone."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), ts)


def history_features(payments: DataFrame, card: str = "cc_num", time: str = "trans_ts",
                     amount: str = "amt") -> DataFrame:
    """``payments`` with n_1d, amt_1d, n_7d, amt_7d and seconds_since_previous.

    They count and sum the card's payments of the last day and week (bounds included), all
    strictly before the payment, and give the time since the latest one ever, or null.
    """
    rows = payments.withColumn("_at", wall_seconds(F.col(time)))
    seconds = rows.groupBy(F.col(card).alias("_card"), F.col("_at").alias("at")).agg(
        F.count("*").alias("n"), F.sum(F.col(amount).cast("decimal(20,6)")).alias("amt"))
    seconds = seconds.withColumn("period", F.floor(F.col("at") / WEEK)).checkpoint(eager=True)

    def event(later: int, after: int, day: int, week: int, own: bool = False) -> Column:
        return F.struct((F.col("period") + later).alias("period"), (F.col("at") + after).alias("time"),
                        *[(F.col(value) * times).alias(f"{value}_{window}") for window, times in
                          (("1d", day), ("7d", week)) for value in ("n", "amt")],
                        F.lit(own).alias("own"), (F.lit(after) == 0).alias("paid"))

    events = seconds.select("_card", F.inline(F.array(
        event(0, 0, 1, 1, own=True), event(0, DAY, -1, 0),
        event(1, 0, 1, 1), event(1, DAY, -1, 0), event(1, WEEK, 0, -1))))
    before = (Window.partitionBy("_card", "period").orderBy("time")
              .rangeBetween(Window.unboundedPreceding, -1))
    sums = [F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name)
            for name in ("n_1d", "amt_1d", "n_7d", "amt_7d")]
    running = events.where(F.col("time") < (F.col("period") + 1) * WEEK).select(
        "_card", "period", "time", "own", *sums,
        F.max(F.when(F.col("paid"), F.col("time"))).over(before).alias("near")).where("own")
    # The latest payment may lie further back than the period before: one row per period.
    earlier = Window.partitionBy("_card").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    last = seconds.groupBy("_card", "period").agg(F.max("at").alias("last")).select(
        "_card", "period", F.max("last").over(earlier).alias("far"))
    found = running.join(last, ["_card", "period"]).select(
        F.col("_card").alias(card), F.col("time").alias("_at"), F.col("n_1d").cast("long"),
        F.round("amt_1d", 2).cast("double").alias("amt_1d"), F.col("n_7d").cast("long"),
        F.round("amt_7d", 2).cast("double").alias("amt_7d"),
        (F.col("time") - F.coalesce("near", "far")).alias("seconds_since_previous"))
    return rows.join(found, [card, "_at"]).drop("_at")


def purchase_points(payments: DataFrame) -> DataFrame:
    """Per merchant: its cards, and those that paid there before their first fraud.

    Names count without case and outer spaces. A card's visits to a merchant shrink to the
    first one before anything is joined, so busy cards and merchants cost no more.
    """
    first_fraud = payments.where("is_fraud = 1").groupBy("cc_num").agg(F.min("trans_ts").alias("fraud"))
    visits = payments.groupBy(F.lower(F.trim("merchant")).alias("merchant"), "cc_num").agg(
        F.min("trans_ts").alias("visit"))
    counts = visits.join(first_fraud, "cc_num", "left").groupBy("merchant").agg(
        F.count("*").alias("n_cards"), F.count_if(F.col("visit") < F.col("fraud")).alias("n_cards_hit_later"))
    return counts.withColumn("hit_share", F.col("n_cards_hit_later") / F.col("n_cards"))
