"""Saved tables: overwrite, read back, drop and count Parquet tables in a folder."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("tillroll")


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}"


def write_table(df: DataFrame, folder: str, name: str,
                partition_by: list[str] | None = None) -> str:
    """Replace table ``name`` in ``folder`` with the rows of ``df``."""
    path = table_path(folder, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def scan_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None,
               order_by: list[str] | None = None) -> DataFrame:
    """Read a saved table, optionally some of its columns and in order.

    ``order_by`` names columns, returned or not, those after a ``-`` in falling
    order.  Text sorts by code point and nulls come last either way.
    """
    df = spark.read.parquet(table_path(folder, name))
    if order_by:
        df = df.orderBy(*[F.desc_nulls_last(key[1:]) if key.startswith("-") else F.asc_nulls_last(key)
                          for key in order_by])
    return df.select(*columns) if columns else df


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether table ``name`` has been saved in ``folder``.

    False only if its path is missing; a damaged table raises its read error,
    so no job takes it for a new one and starts over.
    """
    try:
        spark.read.parquet(table_path(folder, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def current_tables(spark: SparkSession, folder: str) -> str | None:
    """Folder of the newest complete set of tables that :func:`next_tables` and
    :func:`switch_tables` keep below ``folder``; None before the first."""
    turn = _last_turn(spark, folder)
    return None if turn is None else _turn_folder(folder, turn)


def next_tables(spark: SparkSession, folder: str) -> str:
    """Folder to write a new set of tables to, while readers keep the current one."""
    return _turn_folder(folder, (_last_turn(spark, folder) or 0) + 1)


def switch_tables(spark: SparkSession, folder: str) -> None:
    """Make the set of tables just written the current one.

    Two sets take turns, so the one before stays whole until the next but one is written.
    """
    turn = (_last_turn(spark, folder) or 0) + 1
    spark.range(turn, turn + 1, 1, 1).toDF("turn").write.mode("append").parquet(table_path(folder, "turns"))


def _last_turn(spark: SparkSession, folder: str) -> int | None:
    if not table_exists(spark, folder, "turns"):
        return None
    return spark.read.parquet(table_path(folder, "turns")).agg(F.max("turn")).first()[0]


def _turn_folder(folder: str, turn: int) -> str:
    return table_path(folder, f"set-{turn % 2}")


def drop_table(spark: SparkSession, folder: str, name: str) -> None:
    """Remove a saved table if it exists; dropping a missing table is not an error.

    The table is replaced by an empty one with its schema, so readers keep
    working and no path is deleted.
    """
    if table_exists(spark, folder, name):
        schema = spark.read.parquet(table_path(folder, name)).schema
        empty = spark.createDataFrame([], schema)
        empty.write.mode("overwrite").parquet(table_path(folder, name))


def count_rows(spark: SparkSession, folder: str, name: str) -> int:
    """Row count of a saved table, answered from Parquet footers."""
    return spark.read.parquet(table_path(folder, name)).count()


def publish_table(spark: SparkSession, folder: str, name: str, database: str) -> None:
    """Give the saved table ``name`` of ``folder`` its name in ``database``, in place
    of an earlier one, so that SQL can read it without a path."""
    unpublish_table(spark, name, database)
    spark.catalog.createTable(f"{database}.{name}", table_path(folder, name), "parquet")


def unpublish_table(spark: SparkSession, name: str, database: str) -> None:
    """Drop ``name`` from ``database``; a name that doesn't exist is no error.

    Only names given to saved files are dropped, and the files stay.  A table
    whose rows the database keeps itself is left alone with an error, since
    dropping it would delete them.
    """
    full_name = f"{database}.{name}"
    if not spark.catalog.tableExists(full_name):
        return
    if spark.catalog.getTable(full_name).tableType == "MANAGED":
        raise ValueError(f"{full_name} was not published from saved files")
    spark.sql(f"DROP TABLE {full_name}")
