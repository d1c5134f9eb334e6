"""Named jobs over a data folder holding ``receipt_docs.parquet`` and friends.

Each job takes ``(spark, data_dir)``, reads the tables it needs from that
folder and returns the result DataFrame without running it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import dates
from tillroll.operators import (anomalies, approx, forecast, loyalty, normalize, products, profit,
                                quality, scorecard, sketches, turnover, versions, workforce)
from tillroll.plans import loading, publish, refresh
from tillroll.session import checkpoint_root, job_folder
from tillroll.sources import landing, tables
from tillroll.sources.docs import read_leaver_counts, read_receipt_docs
from tillroll.streaming import daily_sales, ingest, monthly_profits
from tillroll.streaming import sources as stream_sources


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_receipt_docs(spark, f"{data_dir.rstrip('/')}/receipt_docs.parquet")


def _by_reference(build: Callable[..., DataFrame], spark: SparkSession, data_dir: str) -> DataFrame:
    """What ``build`` makes of the documents, joining only those that share a Reference."""
    docs = _docs(spark, data_dir)
    return build(docs, repeated=profit.repeated_references(docs))


def _materialized(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` computed once and saved to the shared checkpoint folder, for
    small intermediate tables that a job reads several times (each read would
    otherwise recompute it from the receipts)."""
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def _shared_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return _materialized(spark, _by_reference(workforce.business_employees, spark, data_dir))


# Normalised tables.

def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt headers: one flat row per delivered receipt with parsed date, tax, till and total."""
    return normalize.receipts(_docs(spark, data_dir))


def receipt_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller ABN and name of every delivered receipt."""
    return normalize.receipt_businesses(_docs(spark, data_dir))


def receipt_cashiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cashier of every delivered receipt."""
    return normalize.receipt_cashiers(_docs(spark, data_dir))


def receipt_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyalty customer of every receipt; anonymous sales keep a row of nulls."""
    return normalize.receipt_customers(_docs(spark, data_dir))


def receipt_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tender on each delivered receipt."""
    return normalize.receipt_payments(_docs(spark, data_dir))


def receipt_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product line on each delivered receipt."""
    return normalize.receipt_products(_docs(spark, data_dir))


def receipt_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per promotion printed on each delivered receipt."""
    return normalize.receipt_promotions(_docs(spark, data_dir))


# Sales and profit.

def business_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt headers with their business and calendar year, month and month name."""
    return _by_reference(profit.business_sales, spark, data_dir)


def line_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product line priced under each promotion for it: cost, price, discount and profit."""
    return _by_reference(profit.line_profits, spark, data_dir)


def product_promotion_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product lines with the discount and step of each promotion for them, 0 when none."""
    return _by_reference(profit.product_promotion_terms, spark, data_dir)


def sale_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost, price, discounted price and profit per receipt, rounded to cents."""
    return _by_reference(profit.sale_profits, spark, data_dir)


def business_sales_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt-level profit fact: each business sale with date parts, total, tax and profit."""
    return _by_reference(profit.business_sales_profits, spark, data_dir)


def business_monthly_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and number of sales of each business in each calendar month with sales."""
    return _by_reference(profit.business_monthly_profits, spark, data_dir)


def sales_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-level sales fact with business, sale date and a month-year label."""
    return _by_reference(profit.sales_details, spark, data_dir)


def monthly_profit_series(spark: SparkSession, data_dir: str,
                          business: str | None = None) -> DataFrame:
    """Monthly profits labelled month-year, in chronological order per business
    (or of the business named)."""
    return profit.monthly_profit_series(business_monthly_profits(spark, data_dir), business)


def distinct_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses that have a monthly profit series."""
    return profit.distinct_businesses(business_monthly_profits(spark, data_dir))


def most_profitable_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's month or months with the highest profit."""
    return profit.most_profitable_months(business_monthly_profits(spark, data_dir))


def yearly_business_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and number of sales per business per calendar year."""
    return profit.yearly_business_profit(business_monthly_profits(spark, data_dir))


def seasonal_profit_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average profit of each calendar month relative to the business's average month."""
    return profit.seasonal_profit_index(business_monthly_profits(spark, data_dir))


def trailing_three_month_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit over each month and the two calendar months before it."""
    return profit.trailing_three_month_profit(business_monthly_profits(spark, data_dir))


def month_over_month_profit_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit change against the immediately preceding calendar month."""
    return profit.month_over_month_profit_change(business_monthly_profits(spark, data_dir))


# Product analytics.

def top_product_by_profit_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most profitable product of each business in each year."""
    return products.top_product_by_profit_per_year(_docs(spark, data_dir))


def top_product_by_quantity_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sold in the largest quantity by each business in each year."""
    return products.top_product_by_quantity_per_year(_docs(spark, data_dir))


def promotion_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines each promotion's terms met, lines that qualified, and the discount given."""
    return products.promotion_usage(_docs(spark, data_dir))


def yearly_unit_margin_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly average unit cost, price and margin per product, with the price change."""
    return products.yearly_unit_margin_trend(_docs(spark, data_dir))


def basket_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and items per receipt per business per month."""
    return products.basket_size_stats(_docs(spark, data_dir))


def product_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts of each business holding each pair of different products."""
    return products.product_pair_counts(_docs(spark, data_dir))


def promotion_fanout_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with two or more promotions on one receipt row."""
    return products.promotion_fanout_lines(_docs(spark, data_dir))


def orphan_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotions for a product the same receipt does not contain."""
    return products.orphan_promotions(_docs(spark, data_dir))


def below_cost_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product lines sold at a loss after promotions."""
    return products.below_cost_lines(_docs(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly range of unit prices and costs per product per business."""
    return products.product_price_history(_docs(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the most lines per business."""
    return approx.approx_top_products(_docs(spark, data_dir))


def approx_receipt_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile receipt total per ABN."""
    return approx.approx_receipt_total_quantiles(_docs(spark, data_dir))


def monthly_profit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal profit forecast of each business for its next financial year."""
    monthly = _materialized(spark, business_monthly_profits(spark, data_dir))
    return forecast.monthly_profit_forecast(monthly)


# Customer loyalty.

def business_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts of identified customers with a positive total."""
    return loyalty.business_customers(_docs(spark, data_dir))


def business_customers_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend and number of purchases per customer per business."""
    return loyalty.business_customers_summary(business_customers(spark, data_dir))


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten customers of each business by spend, then purchases."""
    return loyalty.top_customers_by_spend(business_customers_summary(spark, data_dir))


def top_customers_by_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten customers of each business by purchases, then spend."""
    return loyalty.top_customers_by_purchases(business_customers_summary(spark, data_dir))


def loyalty_leaderboard(spark: SparkSession, data_dir: str, metric: str = "spend",
                        business: str | None = None) -> DataFrame:
    """Leaderboard of top customers by ``spend`` or ``purchases``, for every
    business or the one named."""
    top = top_customers_by_purchases if metric == "purchases" else top_customers_by_spend
    return loyalty.loyalty_leaderboard(top(spark, data_dir), metric, business)


def loyal_vs_one_off_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and spend of repeat against one-off customers per business."""
    return loyalty.loyal_vs_one_off_spend(business_customers_summary(spark, data_dir))


def customer_points_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points earned, receipts and first and last visit per customer per business."""
    return loyalty.customer_points_summary(_docs(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of each first-purchase month still buying n months later."""
    return loyalty.customer_cohort_retention(_docs(spark, data_dir))


def anonymous_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sales without an identified customer per business per month."""
    return loyalty.anonymous_sales_share(_docs(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct identified customers per business per month."""
    return loyalty.approx_distinct_customers(_docs(spark, data_dir))


def yearly_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many customers each business had per financial year, and its typical totals.

    Sketches of each month are saved first; years are merged from them alone.
    """
    folder = job_folder(spark, "yearly_customer_reach", data_dir)
    monthly = spark.read.parquet(tables.write_table(
        sketches.monthly_sketches(_docs(spark, data_dir)), folder, "monthly_sketches"))
    year = dates.fiscal_year(F.col("year"), F.col("month")).alias("fiscal_year")
    return sketches.sketch_estimates(sketches.merge_sketches(monthly, ["business_name", year]))


def customer_spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend segments of each business's loyalty customers."""
    return loyalty.customer_spend_segments(_docs(spark, data_dir))


# Workforce and turnover.

def business_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cashiers active for each business in each month."""
    return _by_reference(workforce.business_employees, spark, data_dir)


def business_employee_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly headcount of active cashiers per business."""
    return workforce.business_employee_stats(business_employees(spark, data_dir))


def employee_attendances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly roster per business as one comma-separated string of names."""
    return workforce.employee_attendances(business_employees(spark, data_dir))


def employee_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cashier departures by the gap rule (absent in the next trading month)."""
    return workforce.employee_departures(_shared_employees(spark, data_dir), "gap")


def employee_departures_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cashier departures by the final rule (last active trading month only)."""
    return workforce.employee_departures(_shared_employees(spark, data_dir), "final")


def employee_joiners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cashiers active in a trading month but not in the previous one."""
    return workforce.employee_joiners(_shared_employees(spark, data_dir))


def monthly_staff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, joiners and leavers per business per trading month."""
    employees = _shared_employees(spark, data_dir)
    return workforce.monthly_staff_changes(workforce.business_employee_stats(employees),
                                           workforce.employee_joiners(employees),
                                           workforce.employee_departures(employees, "gap"))


def cashier_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last active month and number of active months per cashier."""
    return workforce.cashier_tenure(business_employees(spark, data_dir))


def cashier_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts and takings per cashier per business per month."""
    return workforce.cashier_monthly_sales(_docs(spark, data_dir))


def terminal_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts, takings and receipt-number range per till per day."""
    return workforce.terminal_daily_activity(_docs(spark, data_dir))


def _headcounts(employees: DataFrame) -> DataFrame:
    stats = workforce.business_employee_stats(employees)
    return turnover.annual_headcounts(turnover.fiscal_periods(turnover.boundary_headcounts(stats)))


def boundary_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcounts of July and June, the ends of each financial year."""
    return turnover.boundary_headcounts(business_employee_stats(spark, data_dir))


def fiscal_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """July and June headcounts labelled with their financial year and period number."""
    return turnover.fiscal_periods(boundary_headcounts(spark, data_dir))


def annual_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening, closing and average headcount per business per financial year."""
    return turnover.annual_headcounts(fiscal_periods(spark, data_dir))


def annual_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Financial-year headcounts with the number of computed departures."""
    employees = _shared_employees(spark, data_dir)
    return turnover.annual_leavers(_headcounts(employees),
                                   workforce.employee_departures(employees, "gap"))


def annual_leavers_supplied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Financial-year headcounts with hand-supplied leaver counts."""
    supplied = read_leaver_counts(spark, f"{data_dir.rstrip('/')}/leaver_counts.parquet")
    return turnover.annual_leavers_supplied(annual_headcounts(spark, data_dir), supplied)


def annual_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnover rate per business per financial year from computed departures."""
    return turnover.annual_turnover(annual_leavers(spark, data_dir))


def annual_turnover_supplied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnover rate per business per financial year from supplied leaver counts."""
    return turnover.annual_turnover(annual_leavers_supplied(spark, data_dir))


def turnover_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median annual turnover per business from computed departures."""
    return turnover.turnover_summary(annual_turnover(spark, data_dir))


def turnover_summary_supplied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median annual turnover per business from supplied leaver counts."""
    return turnover.turnover_summary(annual_turnover_supplied(spark, data_dir))


# Data quality and repeated deliveries.

def check_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every normalised column declared never null."""
    return quality.check_contracts(_docs(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts whose payments do not add up to the amount charged."""
    return quality.payment_reconciliation(_docs(spark, data_dir))


def gst_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """GST collected against a eleventh of takings, per business per month."""
    return quality.gst_reconciliation(_docs(spark, data_dir))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and amount of payments by cleaned tender name per business per month."""
    return quality.payment_method_mix(_docs(spark, data_dir))


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in each business's receipt numbers that suggest receipts never delivered."""
    return quality.sequence_gaps(_docs(spark, data_dir))


def duplicate_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """References delivered more than once, their versions, files and arrival span."""
    return quality.duplicate_reference_report(_docs(spark, data_dir))


def business_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABNs with several names and names with several ABNs."""
    return quality.business_identity_conflicts(_docs(spark, data_dir))


def late_receipts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late deliveries per business and sale month."""
    return quality.late_receipts_report(_docs(spark, data_dir))


def receipt_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts whose charged total differs from their own priced lines."""
    return quality.receipt_total_mismatch(_docs(spark, data_dir))


def refund_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds and zero-value sales per business per month."""
    return quality.refund_summary(_docs(spark, data_dir))


def receipt_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business days whose receipt count or takings depart from the usual pattern."""
    return anomalies.receipt_volume_anomalies(_docs(spark, data_dir))


def dedupe_receipt_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows with exact copies removed."""
    return versions.dedupe_receipt_docs(_docs(spark, data_dir))


# Landing files, staging and saved tables.

def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.read_landing_table(spark, f"{data_dir.rstrip('/')}/receipt_files.parquet")


def scan_receipt_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict scan of the landing JSON files; a malformed file fails the job."""
    files = landing.read_landing_table(
        spark, f"{data_dir.rstrip('/')}/intact_receipt_files.parquet")
    return landing.scan_receipt_json(files)


def scan_receipt_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the landing CSV files as text, before any typing or checks."""
    return landing.scan_receipt_csv(_files(spark, data_dir))


def merge_receipt_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level keys of the landing JSON documents and the files carrying each."""
    return landing.merge_receipt_schemas(_files(spark, data_dir))


def load_receipt_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing JSON and CSV files into staging, quarantining bad files."""
    folder = job_folder(spark, "load_receipt_files", data_dir)
    return loading.load_receipt_files(spark, _files(spark, data_dir), folder)


def refresh_receipt_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily full rebuild of staging and the twenty derived tables; row counts."""
    folder = job_folder(spark, "refresh_receipt_analytics", data_dir)
    return refresh.refresh_receipt_analytics(spark, _docs(spark, data_dir), folder)


def read_saved_table(spark: SparkSession, data_dir: str, table: str = "business_employees",
                     columns: list[str] | None = None, order_by: list[str] | None = None) -> DataFrame:
    """A saved receipt table, with chosen columns in a chosen order (``-column`` for falling)."""
    if order_by is None and table == "business_employees":
        order_by = ["business_name", "year", "month", "cashier_name"]
    folder = job_folder(spark, "refresh_receipt_analytics", data_dir)
    return refresh.read_saved_table(spark, _docs(spark, data_dir), folder, table, columns, order_by)


def load_receipts_with_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files, keeping what the schema has no room for beside the typed fields."""
    folder = job_folder(spark, "load_receipts_with_rescue", data_dir)
    return loading.load_receipts_with_rescue(spark, _files(spark, data_dir), folder)


def ingest_new_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in landing files not seen before and bring the derived tables up to date; staged rows."""
    folder = job_folder(spark, "ingest_new_receipts", data_dir)
    stream = stream_sources.landing_table_stream(spark, f"{data_dir.rstrip('/')}/receipt_files.parquet")
    return ingest.ingest_new_receipts(spark, stream, f"{folder}/staging", f"{folder}/_checkpoint",
                                      f"{folder}/derived")


def upsert_receipt_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries into staging so the latest version of each receipt wins."""
    folder = job_folder(spark, "upsert_receipt_versions", data_dir)
    return loading.upsert_receipt_versions(spark, _docs(spark, data_dir), folder)


def reprocess_late_months(spark: SparkSession, data_dir: str,
                          cutoff: str = "2036-06-01 00:00:00") -> DataFrame:
    """Reprocess the saved monthly profit table for rows arrived since ``cutoff``.

    The first run saves the table as it stood before the cutoff (from the
    rows that had arrived by then); every run then rewrites the touched months.
    """
    folder = job_folder(spark, "reprocess_late_months", data_dir)
    docs = _docs(spark, data_dir)
    if not tables.table_exists(spark, folder, "business_monthly_profits"):
        earlier = docs.where(F.col("arrived_at") < F.lit(dates.utc_instant(cutoff)))
        loading.save_monthly_profits(earlier, folder)
    return loading.reprocess_late_months(spark, docs, folder, cutoff)


# Streams over the delivered documents.

def streaming_monthly_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly profit per business kept current by a stream over the documents."""
    folder = job_folder(spark, "streaming_monthly_profits", data_dir)
    stream = stream_sources.receipt_doc_stream(spark, f"{data_dir}/receipt_docs.parquet")
    return monthly_profits.run_monthly_profits(spark, stream, folder, f"{folder}/_checkpoint")


def streaming_daily_sales_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily takings from a stream with a three-day grace for late rows."""
    folder = job_folder(spark, "streaming_daily_sales_with_lateness", data_dir)
    stream = stream_sources.receipt_doc_stream(spark, f"{data_dir}/receipt_docs.parquet")
    return daily_sales.run_daily_sales(spark, stream, folder, f"{folder}/_checkpoint")


def cashier_refund_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund and zero-sale rates of each cashier's receipts per business per month."""
    return workforce.cashier_refund_rate(_docs(spark, data_dir))


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per line under a qualifying promotion against full-price lines."""
    return products.promotion_lift(_docs(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend of each first-purchase cohort of loyalty customers in their first year."""
    return loyalty.customer_lifetime_value(_docs(spark, data_dir))


def receipt_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each receipt with the time span in which it was valid."""
    folder = job_folder(spark, "receipt_version_history", data_dir)
    return loading.save_version_history(spark, _docs(spark, data_dir), folder)


def publish_receipt_database(spark: SparkSession, data_dir: str, database: str | None = None,
                             drop: tuple[str, ...] = ()) -> DataFrame:
    """Save all receipt tables under names in a database; rows and nulls per column."""
    folder = job_folder(spark, "publish_receipt_database", data_dir)
    return publish.publish_receipt_database(spark, _docs(spark, data_dir), folder, database, drop)


def corrected_monthly_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly profit with each receipt and line counted once, beside the reported profit."""
    docs = _docs(spark, data_dir)
    return profit.corrected_monthly_profits(versions.latest_versions(docs),
                                            business_monthly_profits(spark, data_dir))


def profit_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly profit change split into prices, costs, volume and product range."""
    return profit.profit_change_drivers(_docs(spark, data_dir))


def lapsed_loyal_customers(spark: SparkSession, data_dir: str, factor: float = 3) -> DataFrame:
    """Returning customers who have stayed away far longer than they used to."""
    return loyalty.lapsed_loyal_customers(_docs(spark, data_dir), factor)


def annual_business_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit, best month, top customer and staff turnover per business and year."""
    return scorecard.annual_business_scorecard(
        business_monthly_profits(spark, data_dir),
        loyalty.top_customer_per_year(_docs(spark, data_dir)), annual_turnover(spark, data_dir))


def weekly_demand_forecast(spark: SparkSession, data_dir: str,
                           cutoff: str | None = None) -> DataFrame:
    """Units of each product every business will sell in the four weeks from ``cutoff``
    (as ``2036-06-03``) on, beside the actual units."""
    return forecast.weekly_demand_forecast(
        _docs(spark, data_dir), dt.date.fromisoformat(cutoff) if cutoff else None)
