"""Loading jobs: landing files into staging, and keeping staging current."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.functions import dates
from tillroll.functions.keys import null_safe_join
from tillroll.functions.references import written_month
from tillroll.operators import profit, versions
from tillroll.schema import DELIVERED
from tillroll.session import checkpoint_root
from tillroll.sources import landing, rescue
from tillroll.sources.tables import table_exists, table_path, write_table

log = logging.getLogger("tillroll")


def load_receipt_files(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """Parse landing files into the staging table ``receipts`` of ``folder``.

    Files that cannot be loaded go whole to the ``quarantine`` table with the
    reason.  Both tables are overwritten; the loaded and quarantined file
    counts are logged.  Returns the staged rows.
    """
    parsed = landing.parse_landing_files(files).persist()
    try:
        write_table(landing.loaded_receipts(parsed), folder, "receipts")
        write_table(landing.quarantined_files(parsed), folder, "quarantine")
    finally:
        parsed.unpersist()
    staged = spark.read.parquet(table_path(folder, "receipts"))
    quarantined = spark.read.parquet(table_path(folder, "quarantine"))
    log.info("loaded %s files, quarantined %s", staged.select("path").distinct().count(),
             quarantined.count())
    return staged


def load_receipts_with_rescue(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """Parse landing files into the table ``rescued_receipts`` of ``folder``, losing nothing.

    What the schema has no room for stays beside the typed fields.  Files that
    aren't one JSON object go to ``quarantine`` by path, and ``place_types`` tells
    which JSON types each place of the documents held, and in how many files.
    The three tables are overwritten.  Returns the staged rows.
    """
    checkpoint_root(spark)
    parsed = rescue.parse_with_rescue(files).checkpoint()
    write_table(parsed.where("document is null").select("path"), folder, "quarantine")
    write_table(rescue.place_types(parsed), folder, "place_types")
    return spark.read.parquet(write_table(rescue.rescued_receipts(parsed), folder, "rescued_receipts"))


def upsert_receipt_versions(spark: SparkSession, deliveries: DataFrame,
                            folder: str) -> DataFrame:
    """Merge deliveries into the table ``latest_receipts`` of ``folder`` by Reference.

    The newest arrival of each receipt (then the greatest file name) replaces
    older versions; applying the same deliveries again changes nothing.  The
    table is partitioned by the month written in the Reference.  Only months
    that the deliveries hold are read and rewritten, and the old files stay
    until the new ones are complete.
    """
    path = table_path(folder, "latest_receipts")
    schema = StructType([*DELIVERED.fields, StructField("written_month", StringType())])
    if table_exists(spark, folder, "latest_receipts"):
        months = [row[0] for row in
                  deliveries.select(written_month(F.col("Reference"))).distinct().collect()]
        current = spark.read.schema(schema).parquet(path).where(F.col("written_month").isin(months))
        merged = versions.merge_receipt_versions(current, deliveries)
    else:
        merged = versions.latest_versions(deliveries)
    _replace_partitions(merged.withColumn("written_month", written_month(F.col("Reference"))),
                        path, ["written_month"])
    return spark.read.schema(schema).parquet(path).drop("written_month")


def _replace_partitions(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Write ``rows`` in place of the partitions they belong to; others stay untouched."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


def reprocess_late_months(spark: SparkSession, docs: DataFrame, folder: str,
                          cutoff: str = "2036-06-01 00:00:00") -> DataFrame:
    """Recompute only the months of the saved monthly profit table that rows
    arrived at or after ``cutoff`` (UTC) feed, and overwrite just those.

    The saved table ``business_monthly_profits`` is partitioned by year and
    month; only partitions holding a touched month are rewritten, with every
    business of that month recomputed.  Of the other months, only receipts
    that share a Reference are priced.  Returns the saved rows of the touched
    business months.
    """
    repeated = profit.repeated_references(docs)
    touched = profit.touched_month_keys(
        docs, F.col("arrived_at") >= F.lit(dates.utc_instant(cutoff)), repeated).checkpoint()
    months = [row[0] for row in  # at most one for each calendar month
              touched.select(dates.month_index(F.col("year"), F.col("month"))).distinct().collect()]
    monthly = profit.business_monthly_profits(
        profit.rows_feeding(docs, months, repeated), repeated=repeated)
    path = table_path(folder, "business_monthly_profits")
    _replace_partitions(monthly.where(profit.in_months(F.col("year"), F.col("month"), months)),
                        path, ["year", "month"])
    saved = spark.read.schema(monthly.schema).parquet(path).select(*monthly.columns)
    return null_safe_join(saved, touched, profit.MONTH_KEYS, "left_semi")


def save_monthly_profits(docs: DataFrame, folder: str) -> None:
    """Save the full monthly profit table, partitioned by year and month."""
    (profit.business_monthly_profits(docs).write.mode("overwrite")
     .partitionBy("year", "month").parquet(table_path(folder, "business_monthly_profits")))


def save_version_history(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Save the table ``receipt_version_history`` of all deliveries and return it.

    It depends on the distinct deliveries alone, so delivering a file again
    gives the same table.
    """
    history = versions.receipt_version_history(docs, profit.repeated_references(docs))
    path = write_table(history, folder, "receipt_version_history")
    return spark.read.parquet(path)
