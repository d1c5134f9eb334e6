"""Readers of staged receipt documents and hand-supplied tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import DELIVERED, LEAVER_COUNTS


def read_receipt_docs(spark: SparkSession, path: str) -> DataFrame:
    """Delivered receipt documents saved as Parquet, one row per document.

    The fixed schema is applied rather than inferred, so a key that no file
    carries still appears as a null column with its declared type.
    """
    return spark.read.schema(DELIVERED).parquet(path)


def read_leaver_counts(spark: SparkSession, path: str) -> DataFrame:
    """Hand-tallied leavers per business and financial-year label."""
    return spark.read.schema(LEAVER_COUNTS).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``name`` in ``folder`` (as ``<name>.parquet``), schema as saved."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
