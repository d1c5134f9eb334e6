"""Streaming readers of delivered documents and landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import DELIVERED, LANDING_FILE


def receipt_doc_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Delivered documents saved as Parquet files under ``folder`` (subfolders
    included), read as they land, oldest file first."""
    reader = spark.readStream.schema(DELIVERED).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def landing_table_stream(spark: SparkSession, folder: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Landing-file rows dropped as Parquet files below ``folder``, oldest first."""
    reader = spark.readStream.schema(LANDING_FILE).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def landing_folder_stream(spark: SparkSession, folder: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Raw landing files below ``folder`` (one row per file, whole text), oldest
    first, as landing-file rows."""
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(folder)
    return files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("body"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_modification_time").alias("modified_at"))
