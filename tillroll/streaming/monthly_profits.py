"""Monthly profit per business kept up to date as receipt documents arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import dates
from tillroll.functions.pricing import RECEIPT_AMOUNT, array_length, row_total
from tillroll.sources.tables import table_path


def monthly_profits(docs: DataFrame) -> DataFrame:
    """Monthly profit and number of sales per business, each row priced on its
    own; rows without product lines or without a date do not count.  Works on
    a batch or a streaming DataFrame."""
    rows = docs.where(F.col("Date").isNotNull() & (array_length(F.col("Products")) > 0))
    sale_date = dates.sale_date(F.col("Date"))
    return rows.groupBy(
        F.col("Business.ABN").alias("business_abn"),
        F.col("Business.Name").alias("business_name"),
        F.year(sale_date).alias("year"), F.month(sale_date).alias("month")).agg(
        F.sum(row_total(F.col("Products"), F.col("Promotions"), "profit"))
        .cast(RECEIPT_AMOUNT).alias("total_monthly_profit"),
        F.count(F.lit(1)).alias("num_of_sales"))


def run_monthly_profits(spark: SparkSession, docs_stream: DataFrame, folder: str,
                        checkpoint: str) -> DataFrame:
    """Run the monthly profit stream over every document available now.

    The aggregate's state lives in the checkpoint, so a restart continues
    from the last finished batch without counting any row twice.  After each
    batch the complete result replaces the ``monthly_profits`` table of
    ``folder`` (an idempotent overwrite).  Returns that table.
    """
    target = table_path(folder, "monthly_profits")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    query = (monthly_profits(docs_stream).writeStream.outputMode("complete")
             .foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(target)
