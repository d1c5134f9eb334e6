"""Staffing: who worked when, headcounts, rosters, arrivals, departures, tenure.

A cashier is active in a month when they issued at least one receipt in it.
Cashiers are identified by name within a business name (exact text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import dates
from tillroll.functions.keys import null_safe_join
from tillroll.operators import profit
from tillroll.operators.normalize import dated_rows

MONTH_KEYS = ["business_name", "year", "month", "month_name"]


def receipt_shifts(docs: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Distinct (month, business, cashier) of each Reference.

    The join pairs the date, business and cashier of every row sharing a
    Reference.  One scan makes the (Reference, month, business, cashier)
    values distinct (map-side first, so copies never crowd a task); after one
    shuffle by Reference, each side is made distinct and the sides are joined
    without further shuffles, so the join only meets distinct values however
    many copies a Reference has.  With ``repeated``
    (:func:`~tillroll.operators.profit.repeated_references` of ``docs``) only
    those are joined.
    """
    sale_date = dates.sale_date(F.col("Date"))
    if repeated is not None:
        shared = receipt_shifts(profit.shared_rows(docs, repeated, ["Date", "Business", "Cashier"]))
        return profit.single_receipts(docs, repeated).select(
            F.col("Reference").alias("receipt_ref"), F.col("Business.Name").alias("business_name"),
            *[part.alias(name) for name, part in dates.calendar_parts(sale_date).items()],
            F.col("Cashier").alias("cashier_name")).select(*shared.columns).unionByName(shared)
    values = (docs.select(
        F.col("Reference").alias("receipt_ref"),
        *[c.alias(n) for n, c in dates.calendar_parts(sale_date).items()],
        F.col("Business.Name").alias("business_name"),
        F.col("Cashier").alias("cashier_name")).distinct().repartition("receipt_ref"))
    months = values.select("receipt_ref", "year", "month", "month_name").distinct()
    businesses = values.select("receipt_ref", "business_name").distinct()
    cashiers = values.select("receipt_ref", "cashier_name").distinct()
    return (months.join(businesses, "receipt_ref").join(cashiers, "receipt_ref")
            .select("receipt_ref", *MONTH_KEYS, "cashier_name"))


def business_employees(docs: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Distinct (business, month, cashier) over receipts joined on their Reference.

    With ``repeated`` (:func:`~tillroll.operators.profit.repeated_references` of
    ``docs``) only those are joined.
    """
    columns = [*MONTH_KEYS, "cashier_name"]
    return receipt_shifts(docs, repeated).select(*columns).distinct()


def business_employee_stats(employees: DataFrame) -> DataFrame:
    """Monthly headcount: cashiers with a name who were active."""
    return employees.groupBy(*MONTH_KEYS).agg(
        F.count("cashier_name").alias("num_employees"))


def employee_attendances(employees: DataFrame) -> DataFrame:
    """Monthly roster as the sorted, comma-separated names of active cashiers."""
    names = F.array_sort(F.collect_set("cashier_name"))
    return employees.groupBy(*MONTH_KEYS).agg(
        F.when(F.size(names) > 0, F.array_join(names, ", ")).alias("unique_employees"))


def _trading(employees: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(trading months of each business with previous and next trading month,
    active cashier-months), both keyed by a month index."""
    dated = (employees.where(F.col("year").isNotNull() & F.col("month").isNotNull())
             .withColumn("idx", dates.month_index(F.col("year"), F.col("month"))))
    order = Window.partitionBy("business_name").orderBy("idx")
    months = (dated.select("business_name", "idx").distinct()
              .withColumn("prev_idx", F.lag("idx").over(order))
              .withColumn("next_idx", F.lead("idx").over(order)))
    active = (dated.where(F.col("cashier_name").isNotNull())
              .select("business_name", "cashier_name", "year", "month", "idx").distinct())
    return months, active


def _with_fiscal_year(df: DataFrame, label: bool = True) -> DataFrame:
    df = df.withColumn("fiscal_year", dates.fiscal_year(F.col("year"), F.col("month")))
    if label:
        df = df.withColumn("year_period", dates.year_period_label(F.col("fiscal_year")))
    return df


def employee_departures(employees: DataFrame, rule: str = "gap") -> DataFrame:
    """Cashier departures by trading month (months with any receipt).

    ``gap``: active in a trading month and absent in the business's next one;
    a cashier who returns can leave again.  ``final``: only the cashier's last
    active month counts.  The business's last trading month gives none, as
    what follows it is unknown.
    """
    months, active = _trading(employees)
    if rule == "gap":
        candidates = null_safe_join(active, months.select("business_name", "idx", "next_idx"),
                                    ["business_name", "idx"]).where(F.col("next_idx").isNotNull())
        stayed = active.select("business_name", "cashier_name",
                               F.col("idx").alias("next_idx"))
        left = null_safe_join(candidates, stayed,
                              ["business_name", "cashier_name", "next_idx"], "left_anti")
    elif rule == "final":
        last = Window.partitionBy("business_name", "cashier_name")
        latest = (active.withColumn("last_idx", F.max("idx").over(last))
                  .where(F.col("idx") == F.col("last_idx")))
        closing = months.groupBy("business_name").agg(F.max("idx").alias("business_last"))
        left = (null_safe_join(latest, closing, ["business_name"])
                .where(F.col("idx") < F.col("business_last")))
    else:
        raise ValueError(f"rule must be 'gap' or 'final', not {rule!r}")
    return _with_fiscal_year(left).select("business_name", "cashier_name", "year", "month",
                                          "fiscal_year", "year_period")


def employee_joiners(employees: DataFrame) -> DataFrame:
    """Cashiers active in a trading month but not in the business's previous one;
    the first trading month gives none."""
    months, active = _trading(employees)
    candidates = null_safe_join(active, months.select("business_name", "idx", "prev_idx"),
                                ["business_name", "idx"]).where(F.col("prev_idx").isNotNull())
    before = active.select("business_name", "cashier_name", F.col("idx").alias("prev_idx"))
    joined = null_safe_join(candidates, before,
                            ["business_name", "cashier_name", "prev_idx"], "left_anti")
    return _with_fiscal_year(joined, label=False).select(
        "business_name", "cashier_name", "year", "month", "fiscal_year")


def monthly_staff_changes(stats: DataFrame, joiners: DataFrame,
                          departures: DataFrame) -> DataFrame:
    """Headcount, joiners and leavers per business per trading month."""
    keys = ["business_name", "year", "month"]
    joined = joiners.groupBy(*keys).agg(F.count(F.lit(1)).alias("joiners"))
    left = departures.groupBy(*keys).agg(F.count(F.lit(1)).alias("leavers"))
    rows = stats.where(F.col("year").isNotNull() & F.col("month").isNotNull()).select(
        *keys, "num_employees")
    rows = null_safe_join(null_safe_join(rows, joined, keys, "left"), left, keys, "left")
    return rows.select(*keys, "num_employees",
                       F.coalesce("joiners", F.lit(0)).alias("joiners"),
                       F.coalesce("leavers", F.lit(0)).alias("leavers"))


def cashier_tenure(employees: DataFrame) -> DataFrame:
    """First and last active month and number of active months per cashier."""
    rows = employees.where(F.col("year").isNotNull() & F.col("month").isNotNull()
                           & F.col("cashier_name").isNotNull())
    start = dates.month_start(F.col("year"), F.col("month"))
    return rows.groupBy("business_name", "cashier_name").agg(
        F.min(start).alias("first_month"), F.max(start).alias("last_month"),
        F.count_distinct(start).alias("active_months"))


def cashier_monthly_sales(docs: DataFrame) -> DataFrame:
    """Receipts issued and takings per cashier per business per month."""
    return dated_rows(docs).groupBy(
        F.col("Business.Name").alias("business_name"), F.col("Cashier").alias("cashier_name"),
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("num_receipts"),
        F.sum("Total").cast("decimal(38,2)").alias("total_sales"))


def terminal_daily_activity(docs: DataFrame) -> DataFrame:
    """Receipts, takings and receipt-number range per till per business per day."""
    return dated_rows(docs).groupBy(
        F.col("Business.ABN").alias("business_abn"), F.col("Terminal").alias("terminal_num"),
        "sale_date").agg(
        F.count(F.lit(1)).alias("num_receipts"),
        F.sum("Total").cast("decimal(38,2)").alias("total_sales"),
        F.min("Sequence").alias("first_sequence"),
        F.max("Sequence").alias("last_sequence"))


def cashier_refund_rate(docs: DataFrame) -> DataFrame:
    """Refunds and zero-value sales among each cashier's receipts per business per
    month, with their share of the cashier's receipts, to spot till misuse.

    Rows with a sale date count, repeats kept; business and cashier names are
    taken exactly as written, nulls as their own group.  A receipt without a
    total counts as a receipt but neither as a refund nor as a zero sale.
    """
    refund = F.col("Total") < 0
    zero = F.col("Total") == 0
    counts = dated_rows(docs).groupBy(
        F.col("Business.Name").alias("business_name"), F.col("Cashier").alias("cashier_name"),
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("num_receipts"),
        F.count_if(refund).alias("num_refunds"),
        F.coalesce(F.sum(F.when(refund, F.col("Total"))), F.lit(0))
        .cast("decimal(38,2)").alias("refund_amount"),
        F.count_if(zero).alias("num_zero"))
    return counts.withColumn(
        "refund_rate", F.col("num_refunds") / F.col("num_receipts")).withColumn(
        "zero_rate", F.col("num_zero") / F.col("num_receipts"))
