"""Employee turnover per financial year (July to June).

Opening headcount is July's, closing headcount the following June's; the rate
is leavers over their average, times 100.  Leavers are either computed from
departures or supplied by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import dates
from tillroll.functions.keys import null_safe_join

HEADCOUNT_COLUMNS = ["business_name", "fiscal_year", "year_period", "opening_employees",
                     "closing_employees", "annual_avg_employee"]


def boundary_headcounts(stats: DataFrame) -> DataFrame:
    """Headcounts of the first and last month of financial years (July, June)."""
    return (stats.where(F.col("month").isin(6, 7))
            .withColumn("month_year", dates.month_year_label(F.col("month"), F.col("year"))))


def fiscal_periods(boundary: DataFrame) -> DataFrame:
    """Financial year, its label and a per-business period number counted on the
    calendar (a missing year is skipped, not renumbered)."""
    fy = dates.fiscal_year(F.col("year"), F.col("month"))
    first = F.min("fiscal_year").over(Window.partitionBy("business_name"))
    return (boundary.withColumn("fiscal_year", fy)
            .withColumn("period", (F.col("fiscal_year") - first + 1).cast("int"))
            .withColumn("year_period", dates.year_period_label(F.col("fiscal_year"))))


def annual_headcounts(periods: DataFrame) -> DataFrame:
    """Opening (July), closing (June) and average headcount per financial year."""
    opening = F.max(F.when(F.col("month") == 7, F.col("num_employees")))
    closing = F.max(F.when(F.col("month") == 6, F.col("num_employees")))
    return (periods.groupBy("business_name", "fiscal_year")
            .agg(opening.alias("opening_employees"), closing.alias("closing_employees"))
            .withColumn("year_period", dates.year_period_label(F.col("fiscal_year")))
            .withColumn("annual_avg_employee",
                        (F.col("opening_employees") + F.col("closing_employees")) / 2.0)
            .select(*HEADCOUNT_COLUMNS))


def annual_leavers(headcounts: DataFrame, departures: DataFrame) -> DataFrame:
    """Headcounts with the number of computed departures in the year (0 if none)."""
    counts = departures.groupBy("business_name", "fiscal_year").agg(
        F.count(F.lit(1)).alias("num_employee_left"))
    return (null_safe_join(headcounts, counts, ["business_name", "fiscal_year"], "left")
            .withColumn("num_employee_left", F.coalesce("num_employee_left", F.lit(0)))
            .select(*HEADCOUNT_COLUMNS, "num_employee_left"))


def annual_leavers_supplied(headcounts: DataFrame, supplied: DataFrame) -> DataFrame:
    """Headcounts with hand-supplied leaver counts matched on the exact business
    name and year label.  Repeated identical supplied rows count once; a year
    without a supplied count gets null, not 0."""
    counts = supplied.select("business_name", "year_period",
                             F.col("num_employee_left").cast("bigint")).distinct()
    return headcounts.join(counts, ["business_name", "year_period"], "left").select(
        *HEADCOUNT_COLUMNS, "num_employee_left")


def annual_turnover(leavers: DataFrame) -> DataFrame:
    """Leavers over average headcount times 100, unrounded; null for a zero average."""
    rate = F.when(F.col("annual_avg_employee") != 0,
                  F.col("num_employee_left") / F.col("annual_avg_employee") * 100)
    return leavers.withColumn("annual_turnover_rate", rate)


def turnover_summary(turnover: DataFrame) -> DataFrame:
    """Mean (2 places, halves to even) and exact median of the annual rates."""
    return turnover.groupBy("business_name").agg(
        F.bround(F.avg("annual_turnover_rate"), 2).alias("avg_turnover_rate"),
        F.median("annual_turnover_rate").alias("median_turnover_rate"))
