"""Keeps staging and the derived receipt tables current without rebuilding them.

A delivery can only change rows of the References it holds.  Those receipts are
taken from staging as they were and as they are now, and each table is built
from both; the difference is what the table loses and gains.  Tables that sum
over many receipts follow from saved totals, to which the differences are added.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.keys import null_safe_join
from tillroll.functions.pricing import RECEIPT_AMOUNT
from tillroll.functions.references import written_month
from tillroll.operators import loyalty, normalize, profit, workforce
from tillroll.plans.refresh import STAGING_TABLE, TABLES_AT_ONCE
from tillroll.session import checkpoint_root
from tillroll.sources.snapshots import SavedTable, TableSet, difference

log = logging.getLogger("tillroll")

BUSINESS_PARTS = 64

# Tables whose rows depend on the receipts of one Reference alone, first those that join them on it.
JOINED: dict[str, Callable[..., DataFrame]] = {
    "business_sales": profit.business_sales,
    "sale_profits": profit.sale_profits,
    "business_sales_profits": profit.business_sales_profits,
    "product_promotion_terms": profit.product_promotion_terms,
    "sales_details": profit.sales_details,
}
BY_REFERENCE: dict[str, Callable[[DataFrame], DataFrame]] = {
    "receipts": normalize.receipts,
    "receipt_businesses": normalize.receipt_businesses,
    "receipt_cashiers": normalize.receipt_cashiers,
    "receipt_customers": normalize.receipt_customers,
    "receipt_payments": normalize.receipt_payments,
    "receipt_products": normalize.receipt_products,
    "receipt_promotions": normalize.receipt_promotions,
    "business_customers": loyalty.business_customers,
    **JOINED,
}


@dataclass(frozen=True)
class Totals:
    """Sums over the rows of a by-Reference result, and the tables that follow from them.

    ``tables`` need all totals of a ``group``.  ``num_rows`` counts the rows
    behind each total, which goes once there are none.
    """

    rows: Callable[[DataFrame], DataFrame]
    group: list[str]
    keys: list[str]
    sums: dict[str, str]
    tables: dict[str, Callable[[DataFrame], DataFrame]]


def _monthly_profits(totals: DataFrame) -> DataFrame:
    profits = F.when(F.col("num_priced") > 0, F.col("profit"))
    return totals.select(*profit.MONTH_KEYS, profits.alias("total_monthly_profit"),
                         F.col("num_rows").alias("num_of_sales"))


def _customer_summary(totals: DataFrame) -> DataFrame:
    return totals.select("business_name", "customer_name", F.col("spend").alias("amount_spent"),
                         F.col("num_rows").alias("num_purchases"))


def _employees(totals: DataFrame) -> DataFrame:
    return totals.select(*workforce.MONTH_KEYS, "cashier_name")


TOTALS = {
    "month_totals": Totals(
        profit.business_sales_profits, profit.MONTH_KEYS, profit.MONTH_KEYS,
        {"profit": "coalesce(total_profit, 0)", "num_priced": "int(total_profit is not null)"},
        {"business_monthly_profits": _monthly_profits}),
    "customer_totals": Totals(
        loyalty.business_customers, ["business_name"], ["business_name", "customer_name"],
        {"spend": "amount_spent"},
        {"business_customers_summary": _customer_summary,
         "top_customers_by_spend":
             lambda totals: loyalty.top_customers_by_spend(_customer_summary(totals)),
         "top_customers_by_purchases":
             lambda totals: loyalty.top_customers_by_purchases(_customer_summary(totals))}),
    "staff_totals": Totals(
        workforce.receipt_shifts, workforce.MONTH_KEYS, [*workforce.MONTH_KEYS, "cashier_name"], {},
        {"business_employees": _employees,
         "business_employee_stats":
             lambda totals: workforce.business_employee_stats(_employees(totals)),
         "employee_attendances":
             lambda totals: workforce.employee_attendances(_employees(totals))}),
}


def _part(columns: Iterable[str]) -> Column:
    """Part of a table that a row is saved in: the month written in its Reference, else its
    calendar month, else a group of businesses."""
    reference = next((name for name in columns if name in ("Reference", "receipt_ref")), None)
    if reference:
        return written_month(F.col(reference))
    if "month" in columns:
        return F.concat(F.lit("m"), F.coalesce(
            F.date_format(F.make_date("year", "month", F.lit(1)), "yyyyMM"), F.lit("")))
    return F.concat(F.lit("b"), F.pmod(F.xxhash64("business_name"), F.lit(BUSINESS_PARTS)).cast("string"))


def _add_totals(totals: Totals, parts: list[DataFrame]) -> DataFrame:
    """Sum totals, leaving out those that no rows are left for."""
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    sums = [F.sum(name).cast(both.schema[name].dataType).alias(name) for name in [*totals.sums, "num_rows"]]
    return both.groupBy(*totals.keys).agg(*sums)


def _summed(totals: Totals, rows: DataFrame) -> DataFrame:
    """Totals of rows with their ``copies``, computed once."""
    added = rows.select(*totals.keys, F.col("copies").alias("num_rows"), *(
        (F.expr(value).cast(RECEIPT_AMOUNT) * F.col("copies").cast("decimal(20,0)"))
        .cast(RECEIPT_AMOUNT).alias(key) for key, value in totals.sums.items()))
    return _add_totals(totals, [added]).checkpoint()


def _change_totals(saved: TableSet, name: str, before: DataFrame,
                   after: DataFrame) -> dict[str, SavedTable]:
    """Bring saved totals and the tables that follow from them up to date."""
    totals = TOTALS[name]
    added = _summed(totals, difference(totals.rows(before), totals.rows(after)))
    parts = [row[0] for row in added.select(_part(totals.keys)).distinct().collect()]
    old = null_safe_join(saved.read(name, parts), added.select(*totals.group).distinct(),
                         totals.group, "left_semi").checkpoint()
    now = _add_totals(totals, [old, added.select(*old.columns)]).where("num_rows != 0").checkpoint()
    changes = {name: difference(old, now),
               **{table: difference(build(old), build(now)) for table, build in totals.tables.items()}}
    return {table: saved.change(table, rows, _part(rows.columns)) for table, rows in changes.items()}


def _first_tables(saved: TableSet, docs: DataFrame) -> dict[str, SavedTable]:
    """Write all tables of a first delivery.

    Staging brings the receipts of a month together, so the tables made from it
    are written as they come, and only receipts that share a Reference are joined.
    """
    staged = saved.fill(STAGING_TABLE, docs, _part(docs.columns), gather=True)
    rows = saved.read(STAGING_TABLE, table=staged)
    repeated = profit.repeated_references(rows)

    def write(name: str) -> dict[str, SavedTable]:
        if name not in TOTALS:
            table = JOINED[name](rows, repeated=repeated) if name in JOINED else BY_REFERENCE[name](rows)
            return {name: saved.fill(name, table, _part(table.columns))}
        totals = TOTALS[name]
        facts = totals.rows(rows) if totals.rows is loyalty.business_customers \
            else totals.rows(rows, repeated=repeated)
        now = _summed(totals, facts.withColumn("copies", F.lit(1).cast("bigint")))
        tables = {name: now, **{table: build(now) for table, build in totals.tables.items()}}
        return {table: saved.fill(table, rows, _part(rows.columns), gather=True)
                for table, rows in tables.items()}

    tables = {STAGING_TABLE: staged}
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        for written in pool.map(write, [*TOTALS, *BY_REFERENCE]):
            tables |= written
    return tables


def apply_delivery(spark: SparkSession, docs: DataFrame, folder: str, delivery: str) -> DataFrame:
    """Add delivered documents to the tables saved in ``folder`` and bring all of them up to date.

    The first delivery saves the tables as a full rebuild would; each later one
    reads only the months that its References were written in, and rewrites
    only the parts of a table that lose rows.  The tables then equal a full
    rebuild from all deliveries.  All change at once, when the last is written;
    a run that stops earlier leaves the old ones.  A ``delivery`` (any name that
    tells it from others) that was applied before changes nothing.

    Returns ``table_name``, ``rows_before``, ``rows_removed``, ``rows_added`` and
    ``rows_after`` of staging and the twenty derived tables.
    """
    checkpoint_root(spark)
    saved = TableSet(spark, folder)
    if delivery in saved.deliveries:
        log.info("delivery %s was applied before", delivery)
        return _report(spark, {name: SavedTable(table.schema, table.pieces)
                               for name, table in saved.tables.items()})
    if not saved.version:
        return _report(spark, saved.commit(delivery, _first_tables(saved, docs)).tables)
    references = docs.select("Reference").distinct().checkpoint()
    months = [row[0] for row in references.select(written_month(F.col("Reference"))).distinct().collect()]
    before = null_safe_join(saved.read(STAGING_TABLE, months), references, ["Reference"],
                            "left_semi").checkpoint()
    after = before.unionByName(docs.select(*before.columns)).checkpoint()

    def change(name: str) -> dict[str, SavedTable]:
        if name in TOTALS:
            return _change_totals(saved, name, before, after)
        rows = docs.withColumn("copies", F.lit(1).cast("bigint")) if name == STAGING_TABLE \
            else difference(BY_REFERENCE[name](before), BY_REFERENCE[name](after))
        return {name: saved.change(name, rows, _part(rows.columns))}

    tables: dict[str, SavedTable] = {}
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        for changed in pool.map(change, [*TOTALS, STAGING_TABLE, *BY_REFERENCE]):
            tables |= changed
    return _report(spark, saved.commit(delivery, tables).tables)


def _report(spark: SparkSession, tables: dict[str, SavedTable]) -> DataFrame:
    return spark.createDataFrame(
        [(name, table.num_rows + table.rows_removed - table.rows_added, table.rows_removed,
          table.rows_added, table.num_rows) for name, table in tables.items() if name not in TOTALS],
        "table_name string, rows_before bigint, rows_removed bigint, rows_added bigint, rows_after bigint")
