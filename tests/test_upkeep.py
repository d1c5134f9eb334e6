"""Derived tables kept current by deliveries, against a full rebuild from all of them."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from tests.receipts import golden_rows
from tillroll.plans import refresh, upkeep
from tillroll.schema import DELIVERED
from tillroll.sources import snapshots
from tillroll.sources.snapshots import TableSet
from tillroll.sources.tables import current_tables, scan_table

TABLES = [refresh.STAGING_TABLE, *refresh.DERIVED_TABLES]


def dated_reference(row):
    """A golden receipt under a reference of the usual form."""
    return (f"{row[3][0].replace(' ', '')}:{row[2].replace('/', '')[2:]}:{row[1]:05d}", *row[1:])


@pytest.fixture(scope="module")
def deliveries():
    rows = [dated_reference(row) for row in golden_rows()]
    nameless = (None, *rows[0][1:])
    undated = (rows[3][0], rows[3][1], None, *rows[3][3:])
    corrected = (*rows[1][:11], Decimal("8.00"), "corrected.json", rows[1][13] + dt.timedelta(days=40))
    moved = (*rows[6][:2], "2031/09/01", *rows[6][3:])  # a second date for one reference
    unpriced = ("11111111111:310701:00099", 99, "2031/07/09", rows[6][3], None, 1, None,
                [("Tea", None, None, Decimal(1))], [], [], None, None, "odd.json", None)
    return [rows[:9] + [nameless, unpriced],
            [*rows[9:], corrected, corrected, moved, nameless, nameless],
            [undated, rows[12]]]


def contents(rows):
    return Counter(map(str, rows.collect()))


def pieces(saved):
    return {(name, *piece) for name, table in saved.tables.items() for piece in table.pieces}


def test_deliveries_leave_what_a_full_rebuild_makes(spark, tmp_path, monkeypatch, deliveries):
    monkeypatch.setattr(snapshots, "MOST_PIECES", 2)
    monkeypatch.setattr(snapshots, "COPIES_AT_ONCE", 2)
    kept, rebuilt, before = str(tmp_path / "kept"), str(tmp_path / "rebuilt"), {}
    for number, rows in enumerate(deliveries):
        report = {row.table_name: row for row in upkeep.apply_delivery(
            spark, spark.createDataFrame(rows, DELIVERED), kept, f"delivery {number}").collect()}
        everything = spark.createDataFrame(sum(deliveries[:number + 1], []), DELIVERED)
        refresh.refresh_receipt_analytics(spark, everything, rebuilt)
        saved, now = TableSet(spark, kept), {}
        assert set(report) == set(TABLES)
        for name in TABLES:
            now[name] = contents(scan_table(spark, current_tables(spark, rebuilt), name))
            assert contents(saved.read(name)) == now[name], (number, name)
            old = before.get(name, Counter())
            assert tuple(report[name])[1:] == (
                old.total(), (old - now[name]).total(), (now[name] - old).total(), now[name].total()), name
        before = now

    again = upkeep.apply_delivery(spark, spark.createDataFrame(deliveries[2], DELIVERED), kept, "delivery 2")
    assert all(row.rows_removed == row.rows_added == 0 and row.rows_before == row.rows_after
               for row in again.collect())
    assert pieces(TableSet(spark, kept)) == pieces(saved)


def test_only_parts_that_change_are_written_and_a_stopped_run_changes_nothing(
        spark, tmp_path, monkeypatch, deliveries):
    folder = str(tmp_path)
    upkeep.apply_delivery(spark, spark.createDataFrame(deliveries[0], DELIVERED), folder, "first")
    first = TableSet(spark, folder)
    late = dated_reference(golden_rows()[0])
    delivery = spark.createDataFrame([(late[0][:-1] + "7", *late[1:])], DELIVERED)

    change = TableSet.change

    def stop(self, name, *more):
        if name == "sales_details":
            raise OSError("stopped for the test")
        return change(self, name, *more)

    monkeypatch.setattr(TableSet, "change", stop)
    with pytest.raises(OSError, match="stopped"):
        upkeep.apply_delivery(spark, delivery, folder, "second")
    assert pieces(TableSet(spark, folder)) == pieces(first)
    monkeypatch.setattr(TableSet, "change", change)

    upkeep.apply_delivery(spark, delivery, folder, "second")
    second = TableSet(spark, folder)
    gone = {(name, part) for name, part, *_ in pieces(first) - pieces(second)}
    # One more receipt changes sums of its month, business and customer, and rewrites no receipts.
    assert {name for name, _ in gone} <= {
        *upkeep.TOTALS, "business_monthly_profits", "business_customers_summary", "top_customers_by_spend",
        "top_customers_by_purchases"}
    assert {part for name, part in gone if name == "business_monthly_profits"} == {"m203007"}
    assert {part for name, part, *_ in pieces(second) - pieces(first) if name in upkeep.BY_REFERENCE} == {"m3007"}
    # The version before stays readable.
    assert contents(first.read("receipts")).total() == len(deliveries[0])
