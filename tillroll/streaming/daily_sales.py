"""Daily takings per business from a stream, with a grace period for late rows.

A row counts for its sale day if it arrives before midnight UTC at the start
of the sale date plus ``grace_days``; later rows and rows without a date go
unchanged to a late-row table.  Whether a row counts depends on that row alone,
so each batch saves its own partial sums and the totals are their sum: there
is no state to keep, no row is lost for reaching the stream out of order, and
a busy business is summed within tasks before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import dates
from tillroll.sources.tables import table_path

DAY_MICROS = 86_400_000_000


def deadline_micros(sale_date: Column, grace_days: int = 3) -> Column:
    """End of a sale day's grace in microseconds since 1970, UTC whatever the session's zone."""
    return (F.unix_date(sale_date) + grace_days).cast("long") * DAY_MICROS


def _in_time(grace_days: int) -> Column:
    deadline = deadline_micros(dates.sale_date(F.col("Date")), grace_days)
    return F.coalesce(F.unix_micros("arrived_at") < deadline, F.lit(False))


def late_rows(docs: DataFrame, grace_days: int = 3) -> DataFrame:
    """Rows that arrive after their day's deadline, or have no date, unchanged."""
    return docs.where(~_in_time(grace_days))


def daily_sales(docs: DataFrame, grace_days: int = 3) -> DataFrame:
    """Receipts and takings of the accepted rows per business ABN and sale day."""
    return docs.where(_in_time(grace_days)).groupBy(
        F.col("Business.ABN").alias("business_abn"),
        dates.sale_date(F.col("Date")).alias("sale_date")).agg(
        F.count(F.lit(1)).alias("num_receipts"),
        F.sum("Total").cast("decimal(38,2)").alias("total_sales"))


def total_daily_sales(parts: DataFrame) -> DataFrame:
    """Daily totals from the partial sums of all batches."""
    return parts.groupBy("business_abn", "sale_date").agg(
        F.sum("num_receipts").alias("num_receipts"),
        F.sum("total_sales").cast("decimal(38,2)").alias("total_sales"))


def closing_days(parts: DataFrame, after: int | None, until: int | None,
                 grace_days: int = 3) -> DataFrame:
    """Totals of the days whose grace ends after ``after`` and no later than ``until``
    (microseconds since 1970; None: no limit before, none closed)."""
    deadline = deadline_micros(F.col("sale_date"), grace_days)
    closing = F.coalesce(deadline <= F.lit(until), F.lit(False)) & (F.lit(after).isNull() | (deadline > F.lit(after)))
    return total_daily_sales(parts.where(closing))


def run_daily_sales(spark: SparkSession, docs_stream: DataFrame, folder: str,
                    checkpoint: str, grace_days: int = 3) -> DataFrame:
    """Take in every document available now and return the daily totals so far.

    Partial sums go to ``daily_parts`` and late rows to ``late_rows``.  A day is
    written to ``final_days`` once, with the batch that holds the first arrival after its
    grace: documents arrive in order, so it can no longer change.  (Should one
    come out of order after all, it counts in the totals returned, but the day
    isn't written again.)  Each table has one partition per batch that is overwritten
    if the batch is replayed.  A later call with the same checkpoint goes on
    with new documents only.
    """
    parts, late, final, arrivals = (
        table_path(folder, name) for name in ("daily_parts", "late_rows", "final_days", "arrivals"))

    def write(batch: DataFrame, batch_id: int) -> None:
        def save(rows: DataFrame, path: str) -> None:
            rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

        save(daily_sales(batch, grace_days), parts)
        save(late_rows(batch, grace_days), late)
        save(batch.agg(F.max(F.unix_micros("arrived_at")).alias("latest")), arrivals)
        after, until = spark.read.parquet(arrivals).agg(
            F.max(F.when(F.col("batch_id") < batch_id, F.col("latest"))),
            F.max(F.when(F.col("batch_id") <= batch_id, F.col("latest")))).first()
        so_far = spark.read.parquet(parts).where(F.col("batch_id") <= batch_id)
        save(closing_days(so_far, after, until, grace_days), final)

    query = (docs_stream.writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{checkpoint}/days")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return total_daily_sales(spark.read.parquet(parts))
