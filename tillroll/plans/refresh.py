"""Daily full rebuild: stage the delivered documents, then rewrite every derived table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import loyalty, normalize, profit, workforce
from tillroll.sources.tables import (current_tables, next_tables, scan_table, switch_tables, table_path,
                                     write_table)

log = logging.getLogger("tillroll")

STAGING_TABLE = "stg_receipts"
TABLES_AT_ONCE = 4


Saved = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Staged:
    """Staged rows and their :func:`~tillroll.operators.profit.repeated_references`."""

    rows: DataFrame
    repeated: DataFrame | None


# The derived tables in the order they are written.  Facts come from the staged
# rows, joining only receipts that share a Reference; summaries from the table
# they sum up, as already saved in the same run.
DERIVED_TABLES: dict[str, Callable[[Staged, Saved], DataFrame]] = {
    "receipts": lambda stg, saved: normalize.receipts(stg.rows),
    "receipt_businesses": lambda stg, saved: normalize.receipt_businesses(stg.rows),
    "receipt_cashiers": lambda stg, saved: normalize.receipt_cashiers(stg.rows),
    "receipt_customers": lambda stg, saved: normalize.receipt_customers(stg.rows),
    "receipt_payments": lambda stg, saved: normalize.receipt_payments(stg.rows),
    "receipt_products": lambda stg, saved: normalize.receipt_products(stg.rows),
    "receipt_promotions": lambda stg, saved: normalize.receipt_promotions(stg.rows),
    "business_sales": lambda stg, saved: profit.business_sales(stg.rows, repeated=stg.repeated),
    "sale_profits": lambda stg, saved: profit.sale_profits(stg.rows, repeated=stg.repeated),
    "business_sales_profits": lambda stg, saved: profit.business_sales_profits(
        stg.rows, repeated=stg.repeated),
    "business_monthly_profits": lambda stg, saved: profit.business_monthly_profits(
        stg.rows, repeated=stg.repeated),
    "product_promotion_terms": lambda stg, saved: profit.product_promotion_terms(stg.rows, repeated=stg.repeated),
    "sales_details": lambda stg, saved: profit.sales_details(stg.rows, repeated=stg.repeated),
    "business_customers": lambda stg, saved: loyalty.business_customers(stg.rows),
    "business_customers_summary": lambda stg, saved: loyalty.business_customers_summary(
        saved("business_customers")),
    "top_customers_by_spend": lambda stg, saved: loyalty.top_customers_by_spend(
        saved("business_customers_summary")),
    "top_customers_by_purchases": lambda stg, saved: loyalty.top_customers_by_purchases(
        saved("business_customers_summary")),
    "business_employees": lambda stg, saved: workforce.business_employees(stg.rows, repeated=stg.repeated),
    "business_employee_stats": lambda stg, saved: workforce.business_employee_stats(
        saved("business_employees")),
    "employee_attendances": lambda stg, saved: workforce.employee_attendances(
        saved("business_employees")),
}


def stage_receipts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Overwrite the staging table with every delivered row (nesting and repeats
    kept), log how many rows were staged, and return the staged table."""
    staged = Observation("staged")
    write_table(docs.observe(staged, F.count(F.lit(1)).alias("rows")), folder, STAGING_TABLE)
    log.info("staged %s receipt rows into %s", staged.get["rows"],
             table_path(folder, STAGING_TABLE))
    return spark.read.parquet(table_path(folder, STAGING_TABLE))


def materialize_tables(spark: SparkSession, stg: DataFrame, folder: str) -> list[str]:
    """Write every derived table from the staged rows, replacing older versions.

    Several tables are written at the same time, so that the last tasks of one
    leave no executor idle; a table that extends another waits for it.
    """
    staged = Staged(stg, profit.repeated_references(stg))
    written: dict[str, Future] = {}

    def saved(name: str) -> DataFrame:
        written[name].result()
        return spark.read.parquet(table_path(folder, name))

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        for name, build in DERIVED_TABLES.items():
            written[name] = pool.submit(
                lambda name=name, build=build: write_table(build(staged, saved), folder, name))
    for table in written.values():
        table.result()
    return list(DERIVED_TABLES)


def table_row_counts(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """(table_name, num_rows) of saved tables, counted by Spark from the files."""
    counts = [spark.read.parquet(table_path(folder, name))
              .agg(F.count(F.lit(1)).alias("num_rows"))
              .select(F.lit(name).alias("table_name"), "num_rows")
              for name in names]
    return reduce(DataFrame.unionByName, counts)


def rebuild_tables(spark: SparkSession, docs: DataFrame, folder: str) -> str:
    """Stage all documents and write the twenty derived tables below ``folder``.

    The derived tables are computed from the staged copy, not from the
    original input, so each reads only the Parquet columns it needs and the
    lineage starts at the staging table.  The tables of the run before stay as they
    are and current until all new ones are complete.  Returns the folder that
    holds the new ones.
    """
    written = next_tables(spark, folder)
    materialize_tables(spark, stage_receipts(spark, docs, written), written)
    switch_tables(spark, folder)
    return written


def refresh_receipt_analytics(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """:func:`rebuild_tables`, returning one row per written table with its row count.

    Running it again leaves the same tables.
    """
    written = rebuild_tables(spark, docs, folder)
    return table_row_counts(spark, written, [STAGING_TABLE, *DERIVED_TABLES])


def read_saved_table(spark: SparkSession, docs: DataFrame, folder: str, table: str,
                     columns: list[str] | None = None, order_by: list[str] | None = None) -> DataFrame:
    """Read staging or one of the derived tables below ``folder``, which are first built if there are none.

    See :func:`~tillroll.sources.tables.scan_table` for ``columns`` and
    ``order_by``; an unknown table or column is an error.
    """
    names = [STAGING_TABLE, *DERIVED_TABLES]
    if table not in names:
        raise ValueError(f"no table {table!r}; saved are {', '.join(names)}")
    saved = current_tables(spark, folder) or rebuild_tables(spark, docs, folder)
    return scan_table(spark, saved, table, columns, order_by)
