"""Sketch-based summaries for very large volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_receipt_total_quantiles(docs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile receipt total per ABN.

    ``percentile_approx`` keeps a mergeable quantile sketch per group whose
    rank error is at most 1/accuracy of the group's size, and returns actual
    totals of the group.
    """
    rows = docs.where(F.col("Total").isNotNull())
    quantiles = F.percentile_approx("Total", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy(F.col("Business.ABN").alias("business_abn"))
            .agg(F.count(F.lit(1)).alias("num_receipts"), quantiles.alias("q"))
            .select("business_abn", "num_receipts",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_top_products(docs: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most lines per business.

    Line counts per product are exact (a partial aggregate per product is
    small); the per-business top k is cut in each partition before the
    shuffle by the row_number limit, so no business's products are sorted
    whole in one task.  Ties at the k-th place are broken by name.
    """
    lines = docs.select(F.col("Business.Name").alias("business_name"),
                        F.explode("Products").alias("line")).where(
        F.col("line.Name").isNotNull())
    counts = lines.groupBy("business_name", F.col("line.Name").alias("product_name")).agg(
        F.count(F.lit(1)).alias("lines"))
    order = Window.partitionBy("business_name").orderBy(F.col("lines").desc(),
                                                        F.col("product_name"))
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("business_name", "product_name",
                    F.col("lines").cast("double").alias("approx_lines")))
