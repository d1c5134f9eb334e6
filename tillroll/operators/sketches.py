"""Monthly sketches of each business's customers and takings that add up to any period.

Distinct customers and medians can't be summed over months, but their sketches
can be merged, so questions about any period are answered from a small saved
table instead of the receipts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.normalize import dated_rows

PRECISION = 14  # of the customer sketches: the standard error is 1.04 / sqrt(2^14), or 0.8%
MONTH_KEYS = ["business_name", "year", "month"]


def monthly_sketches(docs: DataFrame) -> DataFrame:
    """Sketches per business and calendar month of the customers named on receipts and of
    the totals charged, with the number of receipts; receipts without a date are left out."""
    rows = dated_rows(docs).select(
        F.col("Business.Name").alias("business_name"), "year", "month",
        F.col("Customer.Name").alias("customer"), F.col("Total").cast("double").alias("total"))
    return rows.groupBy(*MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("num_receipts"),
        F.hll_sketch_agg("customer", PRECISION).alias("customers"),
        F.kll_sketch_agg_double("total").alias("totals"))


def merge_sketches(sketches: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Sketches of coarser groups, as if made from all their receipts."""
    return sketches.groupBy(*keys).agg(
        F.sum("num_receipts").alias("num_receipts"), F.hll_union_agg("customers").alias("customers"),
        F.kll_merge_agg_double("totals").alias("totals"))


def sketch_estimates(sketches: DataFrame) -> DataFrame:
    """What sketches tell: distinct customers (mostly within 2%), and the median and 90th percentile
    of the totals (mostly within 2% of the ranks; null without any total)."""
    quantile = lambda share: F.when(F.kll_sketch_get_n_double("totals") > 0,
                                    F.kll_sketch_get_quantile_double("totals", F.lit(share)))
    kept = [name for name in sketches.columns if name not in ("customers", "totals")]
    return sketches.select(*kept, F.hll_sketch_estimate("customers").alias("approx_customers"),
                           quantile(0.5).alias("approx_median_total"),
                           quantile(0.9).alias("approx_p90_total"))
