"""Hand-worked results of the version history, corrected profit, profit drivers,
lapsed customers, scorecard, demand forecast and published tables.

All receipts, names and files are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from tillroll.operators import forecast, loyalty, profit, scorecard, versions
from tillroll.plans import loading, publish, refresh, upkeep
from tillroll.schema import DELIVERED
from tillroll.sources import tables

CAFE = ("11 111 111 111", "Alder Cafe")


def receipt(ref, date, products=(), promotions=(), customer=None, total="1.00", business=CAFE,
            arrived=1, source=None):
    lines = [(name, D(cost), D(price), D(quantity)) for name, cost, price, quantity in products]
    offers = [(name, D(discount), step) for name, discount, step in promotions]
    return (ref, 1, date, business, "Ann", 1, (customer, 1) if customer else None, lines, offers,
            [], None, D(total), source or f"{ref}-{arrived}.json", dt.datetime(2036, 7, arrived))


def docs_of(spark, rows):
    return spark.createDataFrame(rows, DELIVERED)


def test_version_history(spark, tmp_path):
    rows = [receipt("R", "2031/07/01", total=total, arrived=day)
            for day, total in [(1, "5"), (2, "5"), (3, "6"), (4, "5")]]
    rows += [receipt("S", None, arrived=9)]
    expected = [("R", D("5.00"), 1, 1, 3), ("R", D("6.00"), 2, 3, 4), ("R", D("5.00"), 3, 4, None),
                ("S", D("1.00"), 1, 9, None)]

    def found(history):
        return sorted((r.Reference, r.Total, r.version_num, r.valid_from.day,
                       r.valid_to and r.valid_to.day) for r in history.collect())

    key = lambda row: row[:1] + row[2:3]
    first = found(loading.save_version_history(spark, docs_of(spark, rows), str(tmp_path)))
    again = found(loading.save_version_history(spark, docs_of(spark, rows + rows), str(tmp_path)))
    assert sorted(first, key=key) == expected
    assert again == first


def seen_references(monkeypatch, module, name):
    """References of the rows that a function of ``module`` is given, one set a call."""
    plain, seen = getattr(module, name), []

    def watched(docs):
        seen.append({row.Reference for row in docs.select("Reference").collect()})
        return plain(docs)

    monkeypatch.setattr(module, name, watched)
    return seen


def test_only_shared_references_are_put_in_order(spark, tmp_path, monkeypatch):
    seen = seen_references(monkeypatch, versions, "dedupe_receipt_docs")
    rows = [receipt("R", None, arrived=1), receipt("R", None, arrived=2), receipt("S", None)]
    assert loading.save_version_history(spark, docs_of(spark, rows), str(tmp_path)).count() == 2
    assert seen == [{"R"}]


@pytest.mark.parametrize("save", [
    lambda spark, docs, folder: refresh.refresh_receipt_analytics(spark, docs, folder),
    lambda spark, docs, folder: upkeep.apply_delivery(spark, docs, folder, "first")])
def test_saving_all_tables_joins_only_shared_references(spark, tmp_path, monkeypatch, save):
    seen = seen_references(monkeypatch, profit, "dated_receipts")
    rows = [receipt(ref, "2031/07/01", products=[("Cake", "2", "6", "2")], arrived=day)
            for ref, day in [("R", 1), ("R", 2), ("S", 3)]]
    save(spark, docs_of(spark, rows), str(tmp_path))
    assert seen and all(references == {"R"} for references in seen)


def test_corrected_profit_counts_each_receipt_and_line_once(spark):
    cake = dict(products=[("Cake", "2", "6", "2")],
                promotions=[("Cake", "0.10", 1), ("Cake", "0.25", 2), ("Cake", "0.90", 3)])
    docs = docs_of(spark, [receipt("R", "2031/07/01", **cake, arrived=1),
                           receipt("R", "2031/07/01", **cake, arrived=2),
                           receipt("N", None, **cake)])
    result = profit.corrected_monthly_profits(versions.latest_versions(docs),
                                              profit.business_monthly_profits(docs))
    # Best offer: 12 * 0.75 - 4. Reported: (6.80 + 5.00 + 8.00), for 2 x 6 line and
    # promotion pairs, then once for each of the 2 x 2 header and business pairs.
    assert [tuple(r) for r in result.collect()] == [
        (CAFE[0], 2031, 7, 1, D("5.00"), D("316.80"), D("311.80"))]


def test_profit_drivers_add_up(spark):
    docs = docs_of(spark, [
        receipt("A", "2031/06/30", [("Tea", "1", "2", "10")]),
        receipt("B", "2031/07/01", [("Tea", "1.50", "3", "20"), ("Cake", "2", "5", "1")]),
        receipt("C", "2033/07/01", [("Tea", "1", "2", "10")])])
    assert [tuple(r) for r in profit.profit_change_drivers(docs).collect()] == [
        ("Alder Cafe", 2031, 23.0, 20.0, -10.0, 10.0, 3.0)]


def test_customer_at_exactly_the_limit_has_not_lapsed(spark):
    docs = docs_of(spark, [
        receipt("A", "2031/07/01", customer="Kim"), receipt("B", "2031/07/11", customer="Kim"),
        receipt("C", "2031-07-11", customer="Kim"), receipt("D", "2031/07/02", customer="Lee"),
        receipt("E", "2031/07/12", customer="Lee"), receipt("F", "2031/07/01", customer="Once"),
        receipt("G", "2031/08/11")])
    assert [tuple(r) for r in loyalty.lapsed_loyal_customers(docs).collect()] == [
        ("Alder Cafe", "Kim", 2, dt.date(2031, 7, 11), 10.0, 31, D("3.00"))]


def test_scorecard(spark):
    monthly = spark.createDataFrame(
        [("1", "Alder Cafe", 2031, 7, D("5")), ("2", "Alder Cafe", 2031, 7, D("4")),
         ("1", "Alder Cafe", 2032, 6, D("9")), ("1", "Alder Cafe", 2032, 7, None),
         ("1", None, 2031, 8, D("-1")), ("1", "Alder Cafe", None, None, D("70"))],
        "business_abn string, business_name string, year int, month int, "
        "total_monthly_profit decimal(38,2)")
    docs = docs_of(spark, [
        receipt("A", "2031/07/01", customer="Lee", total="4"),
        receipt("B", "2032/06/01", customer="Kim", total="4"),
        receipt("C", "2031/08/01", customer="Ann", total="3", business=("1", None))])
    turnover = spark.createDataFrame([("Alder Cafe", 2031, 50.0)],
                                     "business_name string, fiscal_year int, "
                                     "annual_turnover_rate double")
    result = scorecard.annual_business_scorecard(monthly, loyalty.top_customer_per_year(docs),
                                                 turnover)
    assert {tuple(r) for r in result.collect()} == {
        ("Alder Cafe", 2031, D("18.00"), dt.date(2031, 7, 1), D("9.00"), "Kim", D("4.00"), 50.0),
        ("Alder Cafe", 2032, None, None, None, None, None, None),
        (None, 2031, D("-1.00"), dt.date(2031, 8, 1), D("-1.00"), "Ann", D("3.00"), None)}


def test_demand_forecast_uses_only_earlier_sales(spark):
    docs = docs_of(spark, [
        receipt("A", "2031/01/01", [("Tea", "1", "2", "104"), ("Old", "1", "2", "-52")]),
        receipt("B", "2031/07/01", [("Tea", "1", "2", "3"), ("New", "1", "2", "9")]),
        receipt("C", "2031/07/20", [])])
    rows = forecast.weekly_demand_forecast(docs, dt.date(2031, 7, 1)).collect()
    tea = sorted(tuple(r)[2:] for r in rows if r.product_name == "Tea")
    assert {r.product_name for r in rows} == {"Tea", "Old"}
    assert {r.forecast_units for r in rows if r.product_name == "Old"} == {0.0}
    assert tea == [(dt.date(2031, 7, 1), 2.0, D("3.000")), (dt.date(2031, 7, 8), 2.0, D("0.000")),
                   (dt.date(2031, 7, 15), 2.0, None), (dt.date(2031, 7, 22), 2.0, None)]


def test_tables_are_published_and_dropped_by_name(spark, tmp_path):
    docs = docs_of(spark, [receipt("A", None, [("Tea", "1", "2", "1")], total="2")])
    first = publish.publish_receipt_database(spark, docs, str(tmp_path)).collect()
    assert spark.sql("SELECT product_name FROM receipt_products").first()[0] == "Tea"
    counts = {(r.table_name, r.column_name): (r.num_rows, r.num_nulls) for r in first}
    assert counts["stg_receipts", "Date"] == (1, 1)
    assert counts["stg_receipts", "Customer"] == (1, 1)
    assert counts["stg_receipts", "Payments"] == (1, 0)
    assert counts["receipt_payments", "receipt_ref"] == (0, 0)
    again = publish.publish_receipt_database(spark, docs, str(tmp_path),
                                             drop=["receipts", "no_such_table"]).collect()
    assert set(again) == {r for r in first if r.table_name != "receipts"}
    assert not spark.catalog.tableExists("receipts")


def test_a_stopped_run_leaves_the_published_tables(spark, tmp_path, monkeypatch):
    line = lambda name: docs_of(spark, [receipt("A", None, [(name, "1", "2", "1")], total="2")])
    publish.publish_receipt_database(spark, line("Tea"), str(tmp_path))

    def stop(*tables):
        raise OSError("stopped for the test")

    monkeypatch.setitem(publish.refresh.DERIVED_TABLES, "employee_attendances", stop)
    with pytest.raises(OSError, match="stopped"):
        publish.publish_receipt_database(spark, line("Cake"), str(tmp_path))
    assert spark.table("receipt_products").first().product_name == "Tea"
    assert spark.table("stg_receipts").first().Products[0].Name == "Tea"


def test_table_kept_by_the_database_is_not_dropped(spark):
    spark.sql("CREATE TABLE IF NOT EXISTS kept_by_database (a INT) USING parquet")
    with pytest.raises(ValueError, match="not published"):
        tables.unpublish_table(spark, "kept_by_database", "default")
    spark.sql("DROP TABLE kept_by_database")
