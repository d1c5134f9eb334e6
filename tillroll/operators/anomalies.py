"""Business days whose receipt count or takings depart from the usual pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import dates
from tillroll.functions.keys import null_safe_join

KEYS = ["business_abn", "business_name"]


def receipt_volume_anomalies(docs: DataFrame, threshold: float = 3.5, least_days: int = 8) -> DataFrame:
    """Days of each business whose receipt count or takings are far from that
    business's usual level for the same weekday.

    A day without receipts counts only where that weekday has sales on at least
    nine days in ten; takings are compared among days with sales.  Weekdays with
    fewer than ``least_days`` days of sales have no usual level and are left out.

    Every calendar day between a business's first and last sale is a business
    day, so a day with no receipts at all (lost files, a dead till) shows as
    zero.  The usual level is the weekday's median and its spread the median
    absolute deviation, both from percentile sketches; a day is flagged when
    its robust z-score (0.6745 x deviation / MAD) exceeds ``threshold``.  Only
    flagged days are returned, with the reason.
    """
    dated = docs.where(F.col("Date").isNotNull()).select(
        F.col("Business.ABN").alias("business_abn"),
        F.col("Business.Name").alias("business_name"),
        dates.sale_date(F.col("Date")).alias("sale_date"), "Total")
    daily = dated.groupBy(*KEYS, "sale_date").agg(
        F.count(F.lit(1)).alias("num_receipts"),
        F.coalesce(F.sum("Total"), F.lit(0)).cast("double").alias("takings"))
    span = daily.groupBy(*KEYS).agg(F.min("sale_date").alias("first_day"),
                                     F.max("sale_date").alias("last_day"))
    calendar = span.select(*KEYS, F.explode(F.sequence("first_day", "last_day"))
                           .alias("sale_date"))
    days = null_safe_join(calendar, daily, KEYS + ["sale_date"], "left").select(
        *KEYS, "sale_date",
        F.coalesce("num_receipts", F.lit(0)).alias("num_receipts"),
        F.coalesce("takings", F.lit(0.0)).alias("takings"),
        F.when(F.col("num_receipts") > 0, F.col("takings")).alias("takings_if_open"),
        F.dayofweek("sale_date").alias("weekday"))
    group = KEYS + ["weekday"]
    usual = days.groupBy(*group).agg(
        F.percentile_approx("num_receipts", 0.5, 1000).cast("double").alias("usual_receipts"),
        F.percentile_approx("takings_if_open", 0.5, 1000).alias("usual_takings"),
        F.avg((F.col("num_receipts") > 0).cast("int")).alias("open_share"),
        F.count("takings_if_open").alias("open_days")).where(F.col("open_days") >= least_days)
    days = null_safe_join(days, usual, group)
    spread = days.groupBy(*group).agg(
        F.percentile_approx(F.abs(F.col("num_receipts") - F.col("usual_receipts")), 0.5, 1000)
        .alias("mad_receipts"),
        F.percentile_approx(F.abs(F.col("takings_if_open") - F.col("usual_takings")), 0.5, 1000)
        .alias("mad_takings"))
    days = null_safe_join(days, spread, group)

    def robust_z(value: str, centre: str, mad: str, floor: F.Column) -> F.Column:
        # A spread below ``floor`` (a quiet business often has MAD 0) is raised
        # to it, so a single extra sale is not an infinite deviation.
        spread = F.greatest(F.col(mad), floor)
        return 0.6745 * (F.col(value) - F.col(centre)) / spread

    scored = (days
              .withColumn("receipts_z", robust_z("num_receipts", "usual_receipts",
                                                 "mad_receipts", F.lit(1.0)))
              .withColumn("takings_z", robust_z("takings_if_open", "usual_takings", "mad_takings",
                                                F.greatest(F.lit(1.0),
                                                           0.25 * F.abs("usual_takings")))))
    reason = F.concat_ws(", ",
                         F.when((F.col("num_receipts") == 0) & (F.col("open_share") >= 0.9),
                                F.lit("no receipts")),
                         F.when(F.abs("receipts_z") > threshold, F.lit("receipt count")),
                         F.when(F.abs("takings_z") > threshold, F.lit("takings")))
    flagged = scored.withColumn("reason", reason).where(F.col("reason") != "")
    return flagged.select(*KEYS, "sale_date", "num_receipts", "takings", "usual_receipts",
                          "usual_takings", "receipts_z", "takings_z", "reason")

