"""Customer loyalty: spend and visits per customer, rankings and cohorts.

Customers and businesses are identified by name as written on the receipt
(exact text; namesakes merge and a null name is one group), because the
receipts carry no better key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import dates
from tillroll.functions.keys import null_safe_join

SPEND = "decimal(38,2)"


def business_customers(docs: DataFrame) -> DataFrame:
    """Receipts of identified customers with a positive total (refunds and
    zero sales are left out of loyalty)."""
    return _loyalty_rows(docs).select(
        F.col("Reference").alias("receipt_ref"),
        F.col("Customer.Name").alias("customer_name"),
        F.col("Business.Name").alias("business_name"),
        F.col("Total").alias("amount_spent"))


def _loyalty_rows(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("Customer").isNotNull() & F.col("Business").isNotNull()
                      & (F.col("Total") > 0))


def business_customers_summary(customers: DataFrame) -> DataFrame:
    """Exact total spend and number of purchases per customer per business."""
    return customers.groupBy("business_name", "customer_name").agg(
        F.sum("amount_spent").cast(SPEND).alias("amount_spent"),
        F.count(F.lit(1)).alias("num_purchases"))


def _ranked(summary: DataFrame, order: list, k: int) -> DataFrame:
    # row_number with a literal bound lets Spark cut each partition to its top k
    # before the shuffle (a partial WindowGroupLimit), so a business with very
    # many customers never sends them all to one task.
    window = Window.partitionBy("business_name").orderBy(
        *order, F.col("customer_name").asc_nulls_last())
    return (summary.withColumn("ranking", F.row_number().over(window))
            .where(F.col("ranking") <= k)
            .withColumn("amount_spent", F.round("amount_spent", 2).cast(SPEND)))


def top_customers_by_spend(summary: DataFrame, k: int = 10) -> DataFrame:
    """Top k customers of each business by spend, then purchases, then name."""
    return _ranked(summary, [F.col("amount_spent").desc(), F.col("num_purchases").desc()],
                   k).select("business_name", "customer_name", "amount_spent",
                             "num_purchases", "ranking")


def top_customers_by_purchases(summary: DataFrame, k: int = 10) -> DataFrame:
    """Top k customers of each business by purchases, then spend, then name."""
    return _ranked(summary, [F.col("num_purchases").desc(), F.col("amount_spent").desc()],
                   k).select("business_name", "customer_name", "num_purchases",
                             "amount_spent", "ranking")


def loyalty_leaderboard(top: DataFrame, metric: str = "spend",
                        business: str | None = None) -> DataFrame:
    """One measure of a top-customers table, optionally for one business.

    ``top`` is the ranking of :func:`top_customers_by_spend` for ``spend`` or of
    :func:`top_customers_by_purchases` for ``purchases``.
    """
    measures = {"spend": "amount_spent", "purchases": "num_purchases"}
    if metric not in measures:
        raise ValueError(f"metric must be one of {sorted(measures)}, not {metric!r}")
    board = top.select("business_name", "customer_name", "ranking",
                       F.col(measures[metric]).cast(SPEND).alias("value"))
    if business is not None:
        board = board.where(F.col("business_name") == F.lit(business))
    return board


def loyal_vs_one_off_spend(summary: DataFrame) -> DataFrame:
    """Customers and spend of repeat against one-off customers per business."""
    repeat = F.col("num_purchases") > 1
    once = F.col("num_purchases") == 1
    zero = F.lit(0).cast(SPEND)
    return summary.groupBy("business_name").agg(
        F.count_if(repeat).alias("repeat_customers"),
        F.coalesce(F.sum(F.when(repeat, F.col("amount_spent"))), zero)
        .cast(SPEND).alias("repeat_spend"),
        F.count_if(once).alias("one_off_customers"),
        F.coalesce(F.sum(F.when(once, F.col("amount_spent"))), zero)
        .cast(SPEND).alias("one_off_spend"))


def customer_points_summary(docs: DataFrame) -> DataFrame:
    """Points earned, receipts and first and last visit per customer per business."""
    rows = docs.where(F.col("Customer").isNotNull() & F.col("Business").isNotNull())
    visited = dates.sale_date(F.col("Date"))
    return rows.groupBy(F.col("Business.Name").alias("business_name"),
                        F.col("Customer.Name").alias("customer_name")).agg(
        F.sum("Customer.Points_Earnt").cast("bigint").alias("total_points"),
        F.count(F.lit(1)).alias("num_receipts"),
        F.min(visited).alias("first_date"),
        F.max(visited).alias("last_date"))


def customer_cohort_retention(docs: DataFrame) -> DataFrame:
    """Customers of each first-purchase month still buying n months later.

    Active months are made distinct per customer first (a partial aggregate),
    so the per-customer window only sees one row per month.
    """
    rows = _loyalty_rows(docs).where(F.col("Date").isNotNull())
    active = rows.select(
        F.col("Business.Name").alias("business_name"),
        F.col("Customer.Name").alias("customer_name"),
        F.trunc(dates.sale_date(F.col("Date")), "month").alias("active_month")).distinct()
    first = F.min("active_month").over(Window.partitionBy("business_name", "customer_name"))
    since = (active.withColumn("cohort_month", first)
             .withColumn("months_since",
                         F.months_between("active_month", "cohort_month").cast("int")))
    counts = since.groupBy("business_name", "cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"))
    # Every customer is active in their cohort month, so its count is the cohort size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("business_name", "cohort_month"))
    return counts.withColumn("cohort_size", size)


def anonymous_sales_share(docs: DataFrame) -> DataFrame:
    """Share of sales without an identified customer per business per month."""
    dated = docs.where(F.col("Date").isNotNull()).withColumn(
        "sale_date", dates.sale_date(F.col("Date")))
    return dated.groupBy(
        F.col("Business.ABN").alias("business_abn"),
        F.col("Business.Name").alias("business_name"),
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("num_receipts"),
        F.count_if(F.col("Customer").isNull()).alias("num_anonymous"),
    ).withColumn("anonymous_share", F.col("num_anonymous") / F.col("num_receipts"))


def approx_distinct_customers(docs: DataFrame, method: str = "exact",
                              relative_sd: float = 0.01) -> DataFrame:
    """Distinct identified customers per business per month.

    ``exact`` (the default) counts the distinct (business, month, customer)
    tuples, made distinct map-side before the shuffle, so memory never grows
    with a group; its answer is always within any allowed error.  ``sketch``
    uses a HyperLogLog++ sketch per group (``relative_sd`` standard error),
    which keeps a fixed-size buffer per group but can miss by one on small
    groups when two names share a register.
    """
    rows = _loyalty_rows(docs).where(F.col("Date").isNotNull()).select(
        F.col("Business.Name").alias("business_name"),
        F.col("Customer.Name").alias("customer_name"),
        dates.sale_date(F.col("Date")).alias("sale_date"))
    rows = rows.select("business_name", "customer_name", F.year("sale_date").alias("year"),
                       F.month("sale_date").alias("month"))
    keys = ["business_name", "year", "month"]
    if method == "sketch":
        return rows.groupBy(*keys).agg(
            F.approx_count_distinct("customer_name", relative_sd).cast("double")
            .alias("approx_customers"))
    if method != "exact":
        raise ValueError(f"method must be 'exact' or 'sketch', not {method!r}")
    distinct = rows.groupBy(*keys, "customer_name").agg(F.lit(1).alias("seen"))
    return distinct.groupBy(*keys).agg(
        F.count("customer_name").cast("double").alias("approx_customers"))


def customer_spend_segments(docs: DataFrame, as_of: str | None = None) -> DataFrame:
    """Recency, frequency and spend segments of each business's loyalty customers.

    Each customer gets a 1-4 score per measure from the business's approximate
    quartiles (percentile sketches, so a large business is never sorted in one
    task), and a segment name from the scores:

    - champion: recent, frequent and high-spending (all scores 4 or 3+);
    - loyal: frequent buyers (frequency 3 or 4);
    - big_spender: high spend (4) without high frequency;
    - at_risk: used to buy often but not recently (recency 1, frequency 3+);
    - new: first bought recently with one purchase;
    - lapsed: not seen for a long time (recency 1);
    - regular: everyone else.

    Recency is measured from ``as_of`` (a date) or, by default, from each
    business's latest sale date.
    """
    rows = _loyalty_rows(docs).where(F.col("Date").isNotNull()).select(
        F.col("Business.Name").alias("business_name"),
        F.col("Customer.Name").alias("customer_name"),
        F.col("Total").alias("amount"),
        dates.sale_date(F.col("Date")).alias("sale_date"))
    customers = rows.groupBy("business_name", "customer_name").agg(
        F.sum("amount").cast(SPEND).alias("amount_spent"),
        F.count(F.lit(1)).alias("num_purchases"),
        F.max("sale_date").alias("last_purchase"))
    if as_of:
        customers = customers.withColumn("as_of", F.lit(as_of).cast("date"))
    else:
        latest = customers.groupBy("business_name").agg(F.max("last_purchase").alias("as_of"))
        customers = null_safe_join(customers, latest, ["business_name"])
    customers = customers.withColumn(
        "recency_days", F.datediff(F.col("as_of"), F.col("last_purchase"))).drop("as_of")
    cuts = customers.groupBy("business_name").agg(
        F.percentile_approx("recency_days", [0.25, 0.5, 0.75], 1000).alias("r_cut"),
        F.percentile_approx("num_purchases", [0.25, 0.5, 0.75], 1000).alias("f_cut"),
        F.percentile_approx("amount_spent", [0.25, 0.5, 0.75], 1000).alias("m_cut"))

    def score(value: str, cut: str, higher_is_better: bool = True):
        rank = (1 + (F.col(value) > F.col(cut)[0]).cast("int")
                + (F.col(value) > F.col(cut)[1]).cast("int")
                + (F.col(value) > F.col(cut)[2]).cast("int"))
        return rank if higher_is_better else 5 - rank

    scored = null_safe_join(customers, cuts, ["business_name"], "left").select(
        "business_name", "customer_name", "amount_spent", "num_purchases", "last_purchase",
        "recency_days",
        score("recency_days", "r_cut", higher_is_better=False).alias("recency_score"),
        score("num_purchases", "f_cut").alias("frequency_score"),
        score("amount_spent", "m_cut").alias("monetary_score"))
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    segment = (F.when((r >= 3) & (f >= 3) & (m >= 3), "champion")
               .when((r == 1) & (f >= 3), "at_risk")
               .when(f >= 3, "loyal")
               .when(m == 4, "big_spender")
               .when((r == 4) & (F.col("num_purchases") == 1), "new")
               .when(r == 1, "lapsed")
               .otherwise("regular"))
    return scored.withColumn("segment", segment)


def customer_lifetime_value(docs: DataFrame, months: int = 12) -> DataFrame:
    """Spend of each business's loyalty customers in their first ``months`` months,
    by the month of their first purchase (their cohort).

    A customer's window runs from their first purchase date up to, not
    including, the same day ``months`` months later.  ``complete`` is true when
    every customer of the cohort has had the whole window before the
    business's latest sale of any kind, so the figures will not grow any more.
    First dates and latest sales are aggregates joined back, so no customer
    or business is gathered into one task.
    """
    rows = _loyalty_rows(docs).where(F.col("Date").isNotNull()).select(
        F.col("Business.Name").alias("business_name"),
        F.col("Customer.Name").alias("customer_name"),
        F.col("Total").alias("amount"),
        dates.sale_date(F.col("Date")).alias("sale_date"))
    keys = ["business_name", "customer_name"]
    first = rows.groupBy(*keys).agg(F.min("sale_date").alias("first_date"))
    windowed = null_safe_join(rows, first, keys).where(
        F.col("sale_date") < F.add_months("first_date", months))
    per_customer = windowed.groupBy(*keys, "first_date").agg(
        F.sum("amount").alias("window_spend"))
    cohorts = per_customer.groupBy(
        "business_name", F.trunc("first_date", "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.sum("window_spend").cast(SPEND).alias("window_spend"),
        F.max("first_date").alias("last_first_date"))
    sales = docs.where(F.col("Business").isNotNull() & F.col("Date").isNotNull()).select(
        F.col("Business.Name").alias("business_name"),
        dates.sale_date(F.col("Date")).alias("sale_date"))
    latest = sales.groupBy("business_name").agg(F.max("sale_date").alias("latest_sale"))
    return null_safe_join(cohorts, latest, ["business_name"]).select(
        "business_name", "cohort_month", "num_customers", "window_spend",
        (F.col("window_spend").cast("double") / F.col("num_customers"))
        .alias("avg_window_spend"),
        (F.add_months("last_first_date", months) <= F.col("latest_sale")).alias("complete"))


def lapsed_loyal_customers(docs: DataFrame, factor: float = 3) -> DataFrame:
    """Returning customers absent for more than ``factor`` times their usual gap
    between visits, counted to the business's latest receipt.

    Several purchases on one day are one visit, so a customer needs two
    different days to have a rhythm at all.
    """
    sale_date = dates.sale_date(F.col("Date"))
    visits = (_loyalty_rows(docs)
              .where(F.col("Customer.Name").isNotNull() & F.col("Date").isNotNull())
              .groupBy(F.col("Business.Name").alias("business_name"),
                       F.col("Customer.Name").alias("customer_name"), sale_date.alias("day"))
              .agg(F.sum("Total").alias("spent")))
    customers = (visits.groupBy("business_name", "customer_name")
                 .agg(F.count(F.lit(1)).alias("num_visits"), F.min("day").alias("first_visit"),
                      F.max("day").alias("last_visit"),
                      F.sum("spent").cast(SPEND).alias("amount_spent"))
                 .where(F.col("num_visits") > 1))
    latest = (docs.groupBy(F.col("Business.Name").alias("business_name"))
              .agg(F.max(sale_date).alias("latest_day")))
    gaps = F.col("num_visits") - 1
    span = F.datediff("last_visit", "first_visit")
    absent = F.datediff("latest_day", "last_visit")
    # Compared without dividing, so that an absence of exactly the limit never counts.
    return (null_safe_join(customers, latest, ["business_name"])
            .where(absent * gaps > F.lit(factor) * span)
            .select("business_name", "customer_name", "num_visits", "last_visit",
                    (span / gaps).alias("usual_gap_days"), absent.alias("days_absent"),
                    "amount_spent"))


def top_customer_per_year(docs: DataFrame) -> DataFrame:
    """The customer who spent most at each business in each financial year (of
    equals, the first by name)."""
    sale_date = dates.sale_date(F.col("Date"))
    spend = (_loyalty_rows(docs)
             .where(F.col("Customer.Name").isNotNull() & F.col("Date").isNotNull())
             .groupBy(F.col("Business.Name").alias("business_name"),
                      dates.fiscal_year(F.year(sale_date), F.month(sale_date)).alias("fiscal_year"),
                      F.col("Customer.Name").alias("customer_name"))
             .agg(F.sum("Total").cast(SPEND).alias("spent")))
    top = F.min_by(F.struct("customer_name", "spent"), F.struct(-F.col("spent"), "customer_name"))
    return (spend.groupBy("business_name", "fiscal_year").agg(top.alias("top"))
            .select("business_name", "fiscal_year", F.col("top.customer_name").alias("top_customer"),
                    F.col("top.spent").alias("top_customer_spend")))
