"""Forecasts: monthly profit for the coming financial year, weekly demand per product."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import dates
from tillroll.functions.keys import null_safe_join

KEYS = ["business_abn", "business_name"]


def monthly_profit_forecast(monthly: DataFrame, level_months: int = 12) -> DataFrame:
    """Seasonal forecast of each business's profit for the twelve months of the
    financial year after the last month with sales of any business.

    forecast = level x seasonal index, where the level is the business's mean profit
    in the last ``level_months`` calendar months of all businesses, or since its
    first sale if these are fewer (months without sales count as 0, so a shop that
    has closed is forecast at 0), and the index of a calendar month is its mean profit over the
    history divided by the mean of all the business's months (1 when the
    history has no such month or the mean is 0).  Everything is grouped per
    business; the history of one business is at most a few hundred months.
    """
    history = (monthly.where(F.col("year").isNotNull() & F.col("month").isNotNull()
                             & F.col("total_monthly_profit").isNotNull())
               .select(*KEYS, "month",
                       dates.month_index(F.col("year"), F.col("month")).alias("idx"),
                       F.col("total_monthly_profit").cast("double").alias("profit")))
    business = Window.partitionBy(*KEYS)
    newest = monthly.agg(F.max(dates.month_index(F.col("year"), F.col("month")))).first()[0]
    history = (history.withColumn("first_idx", F.min("idx").over(business))
               .withColumn("overall_mean", F.avg("profit").over(business)))
    level = (history.where(F.col("idx") > F.lit(newest) - level_months)
             .groupBy(*KEYS).agg((F.sum("profit") / F.least(
                 F.lit(level_months), F.lit(newest) - F.min("first_idx") + 1)).alias("level")))
    season = history.groupBy(*KEYS, "month").agg(
        F.avg("profit").alias("month_mean"), F.first("overall_mean").alias("overall_mean"))
    season = season.withColumn(
        "seasonal_index",
        F.when(F.col("overall_mean") != 0, F.col("month_mean") / F.col("overall_mean")))
    last = history.select(*KEYS).distinct().withColumn("last_idx", F.lit(newest))
    last_year = F.floor(F.col("last_idx") / 12).cast("int")
    last_month = (F.col("last_idx") % 12 + 1).cast("int")
    next_fy = (dates.fiscal_year(last_year, last_month) + 1).cast("int")
    horizon = last.withColumn("fiscal_year", next_fy).select(
        *KEYS, "fiscal_year", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("step"))
    horizon = horizon.select(
        *KEYS, "fiscal_year",
        F.when(F.col("step") < 6, F.col("fiscal_year")).otherwise(F.col("fiscal_year") + 1)
        .alias("year"),
        ((F.col("step") + 6) % 12 + 1).alias("month"))
    forecast = null_safe_join(horizon, level, KEYS, "left")
    forecast = null_safe_join(forecast, season.select(*KEYS, "month", "seasonal_index"),
                              KEYS + ["month"], "left")
    return forecast.select(
        *KEYS, "fiscal_year", F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.coalesce("level", F.lit(0.0)).alias("level"),
        F.coalesce("seasonal_index", F.lit(1.0)).alias("seasonal_index"),
        (F.coalesce("level", F.lit(0.0)) * F.coalesce("seasonal_index", F.lit(1.0)))
        .alias("forecast_profit"))


def weekly_demand_forecast(docs: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """Units of each product that every business will sell in each of the four weeks
    from ``cutoff`` on (by default the last four weeks of the receipts, so that
    the forecast stands beside what was sold).

    The forecast is the mean week of the 364 days before ``cutoff``; nothing
    later is used.  Single products sell so few units a week that weighting
    recent weeks more only adds noise.  ``actual_units`` is null for a week not yet over.
    """
    sale_date = dates.sale_date(F.col("Date"))
    latest = docs.agg(F.max(sale_date)).first()[0]
    if cutoff is None and latest is not None:
        cutoff = latest - dt.timedelta(days=27)
    days = F.datediff("sale_date", F.lit(cutoff).cast("date"))
    sales = (docs.where(F.col("Date").isNotNull())
             .select(F.col("Business.Name").alias("business_name"), sale_date.alias("sale_date"),
                     F.explode("Products").alias("line"))
             .where(F.col("line.Name").isNotNull() & F.col("line.Quantity").isNotNull())
             .select("business_name", F.col("line.Name").alias("product_name"),
                     F.col("line.Quantity").alias("units"), days.alias("day"))
             .where(F.col("day").between(-364, 27)))

    def units_between(first: int, last: int) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("day").between(first, last), F.col("units"))),
                          F.lit(0)).cast("decimal(38,3)")

    mean_week = units_between(-364, -1).cast("double") / 52
    weeks = F.array(*[F.struct(F.lit(7 * week).alias("offset"),
                               units_between(7 * week, 7 * week + 6).alias("units"))
                      for week in range(4)])
    products = (sales.groupBy("business_name", "product_name")
                .agg(F.count_if(F.col("day") < 0).alias("earlier_sales"),
                     F.greatest(mean_week, F.lit(0.0)).alias("forecast_units"), weeks.alias("weeks"))
                .where(F.col("earlier_sales") > 0))
    week_start = F.date_add(F.lit(cutoff).cast("date"), F.col("week.offset"))
    over = F.date_add("week_start", 6) <= F.lit(latest).cast("date")
    return (products.select("business_name", "product_name", "forecast_units",
                            F.explode("weeks").alias("week"))
            .withColumn("week_start", week_start)
            .select("business_name", "product_name", "week_start", "forecast_units",
                    F.when(over, F.col("week.units")).alias("actual_units")))
