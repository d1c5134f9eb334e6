"""Publish the receipt tables under names in a database, for plain SQL."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import refresh
from tillroll.sources.tables import publish_table, unpublish_table

COLUMN_NULLS = "table_name string, column_name string, num_rows bigint, num_nulls bigint"


def publish_receipt_database(spark: SparkSession, docs: DataFrame, folder: str,
                             database: str | None = None, drop: Iterable[str] = ()) -> DataFrame:
    """Rebuild staging and the twenty derived tables below ``folder`` and name them in
    ``database`` (by default the current one), in place of those of an earlier run.

    The names move to the new tables once all are complete.  If a run stops before
    that, they still lead to the tables of the run before.

    The names in ``drop`` are dropped afterwards.  Returns the rows and nulls of
    each column, as read back by name.
    """
    database = database or spark.catalog.currentDatabase()
    folder = refresh.rebuild_tables(spark, docs, folder)
    names = [refresh.STAGING_TABLE, *refresh.DERIVED_TABLES]
    for name in names:
        publish_table(spark, folder, name, database)
    dropped = set(drop)
    for name in dropped:
        unpublish_table(spark, name, database)
    kept = [_column_nulls(spark, name, database) for name in names if name not in dropped]
    return reduce(DataFrame.unionByName, kept, spark.createDataFrame([], COLUMN_NULLS))


def _column_nulls(spark: SparkSession, name: str, database: str) -> DataFrame:
    """Rows and nulls of each column of a named table, counted in one pass."""
    table = spark.table(f"{database}.{name}")
    counts = table.agg(F.count(F.lit(1)).alias("num_rows"),
                       F.array(*[F.struct(F.lit(column).alias("column_name"),
                                          F.count_if(F.col(column).isNull()).alias("num_nulls"))
                                 for column in table.columns]).alias("columns"))
    return (counts.select("num_rows", F.explode("columns").alias("column"))
            .select(F.lit(name).alias("table_name"), "column.column_name", "num_rows",
                    "column.num_nulls"))
