"""One yearly row per business on profit, loyalty and staff turnover together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import dates
from tillroll.functions.keys import null_safe_join
from tillroll.functions.pricing import RECEIPT_AMOUNT


def annual_business_scorecard(monthly: DataFrame, top_customers: DataFrame,
                              turnover: DataFrame) -> DataFrame:
    """Profit, best month, most loyal customer and turnover rate per financial year.

    Takes the monthly profits, the top customer per year and the annual
    turnover.  A business is known by its name, so its ABNs are added together
    first.  Years come from ``monthly``; what the others lack is null.
    """
    keys = ["business_name", "fiscal_year"]
    months = (monthly.where(F.col("year").isNotNull() & F.col("month").isNotNull())
              .groupBy("business_name", "year", "month")
              .agg(F.sum("total_monthly_profit").cast(RECEIPT_AMOUNT).alias("profit"))
              .select("business_name", "profit",
                      dates.fiscal_year(F.col("year"), F.col("month")).alias("fiscal_year"),
                      dates.month_start(F.col("year"), F.col("month")).alias("first_day")))
    best = F.min_by(F.when(F.col("profit").isNotNull(), F.struct("first_day", "profit")),
                    F.when(F.col("profit").isNotNull(),
                           F.struct((-F.col("profit")).alias("loss"), "first_day")))
    years = (months.groupBy(*keys)
             .agg(F.sum("profit").cast(RECEIPT_AMOUNT).alias("total_profit"), best.alias("best"))
             .select(*keys, "total_profit", F.col("best.first_day").alias("best_month"),
                     F.col("best.profit").alias("best_month_profit")))
    rates = turnover.select(*keys, "annual_turnover_rate")
    return null_safe_join(null_safe_join(years, top_customers, keys, "left"), rates, keys, "left")
