"""Reports on the hand-made receipts, each value worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.receipts import A, B, golden_docs, golden_rows
from tillroll.operators import loyalty, normalize, products, profit, quality, workforce
from tillroll.schema import DELIVERED, DELIVERED_FIELDS


@pytest.fixture(scope="module")
def docs(spark):
    return golden_docs(spark).cache()


def changed(number, **fields):
    """The receipt with this number, some of its fields replaced."""
    row = dict(zip(DELIVERED_FIELDS, golden_rows()[number - 1]))
    return tuple({**row, **fields}.values())


def with_rows(spark, *rows):
    return spark.createDataFrame([*golden_rows(), *rows], DELIVERED)


def tuples(df, *columns):
    return {tuple(row) for row in df.select(*columns).collect()}


def test_totals_that_differ_from_their_lines(docs):
    # Receipt 7 has two promotions for its one line: 10.80 and 9.00.
    assert tuples(quality.receipt_total_mismatch(docs), "receipt_ref", "total", "computed_total", "difference") == {
        ("R07", D("9.00"), D("19.80"), D("-10.80"))}


@pytest.mark.parametrize("bits", [1, 2, 16])
def test_gaps_in_receipt_numbers(docs, bits):
    assert tuples(quality.sequence_gaps(docs, bits), "business_abn", "after_sequence", "before_sequence",
                  "missing_count") == {(A[0], 8, 12, 3)}


def test_nulls_in_columns_that_allow_none(spark, docs):
    assert quality.check_contracts(docs).where("null_count > 0").count() == 0
    odd = with_rows(spark, changed(1, Reference=None, Products=[(None, D(1), None, D(1))] * 2))
    assert tuples(quality.check_contracts(odd).where("null_count > 0"), "table_name", "column_name", "null_count") == {
        *((f"receipt_{table}", "receipt_ref", 1) for table in ("businesses", "cashiers", "customers", "payments")),
        ("receipts", "receipt_ref", 1), ("receipt_products", "receipt_ref", 2),
        ("receipt_products", "product_name", 2), ("receipt_products", "product_price", 2)}


def test_late_receipts_count_whole_days_from_midnight(spark):
    utc = dt.timezone.utc
    late = changed(1, arrived_at=dt.datetime(2030, 7, 8, tzinfo=utc))  # sold on the 1st: 7 days
    early = changed(2, arrived_at=dt.datetime(2030, 7, 21, 23, 59, 59, tzinfo=utc))  # the 15th: 6 days
    found = quality.late_receipts_report(spark.createDataFrame([late, early], DELIVERED))
    assert tuples(found, "year", "month", "num_receipts", "num_late", "late_total", "max_lateness_days") == {
        (2030, 7, 2, 1, D("5.00"), 7)}


def test_repeated_references(spark):
    again = changed(1, source_file="again.json", arrived_at=dt.datetime(2030, 7, 3))
    fixed = changed(1, source_file="again.json", arrived_at=dt.datetime(2030, 7, 9), Total=D("6.00"))
    (row,) = quality.duplicate_reference_report(with_rows(spark, again, fixed)).collect()
    assert tuple(row) == ("R01", 3, 2, 2, dt.datetime(2030, 7, 1, 20), dt.datetime(2030, 7, 9))


def test_business_numbers_with_two_names(spark):
    found = quality.business_identity_conflicts(with_rows(spark, changed(1, Business=(A[0], "Alder Kiosk"))))
    assert tuples(found, "business_abn", "business_name", "num_receipts", "abn_names", "name_abns") == {
        (*A, 10, 2, 1), (A[0], "Alder Kiosk", 1, 2, 1)}


def test_refunds_and_payments(spark, docs):
    refund = changed(5, Reference="R99", Total=D("-2.50"))
    found = quality.refund_summary(with_rows(spark, refund))
    assert tuples(found, "business_name", "year", "month", "num_refunds", "refund_amount", "num_zero") == {
        ("Alder Cafe", 2031, 6, 1, D("-2.50"), 1)}
    assert quality.payment_reconciliation(docs).count() == 0
    short = quality.payment_reconciliation(with_rows(spark, changed(2, Reference="R99", Total=D("11.50"))))
    assert tuples(short, "receipt_ref", "paid", "difference", "num_payments") == {("R99", D("10.00"), D("-1.50"), 2)}
    july = quality.payment_method_mix(docs).where(f"business_abn = '{A[0]}' and year = 2030 and month = 7")
    assert tuples(july, "num_payments", "amount") == {(3, D("26.00")), (1, D("4.00"))}


def test_tax_is_an_eleventh_of_each_total(spark):
    wrong = changed(3, GST=D("1.35"))  # a cent short of 15.00 / 11
    found = quality.gst_reconciliation(spark.createDataFrame([*golden_rows()[:2], wrong], DELIVERED))
    assert tuples(found, "total_sales", "gst_collected", "gst_expected", "num_mismatched") == {
        (D("30.00"), D("2.71"), D("2.72"), 1)}


def test_best_products_of_a_year(docs):
    best = products.top_product_by_profit_per_year(docs)
    assert tuples(best, "business_name", "year", "product_name", "total_profit") == {
        ("Alder Cafe", 2030, "Tea", D(10)), ("Alder Cafe", 2031, "Cake", D("11.8")),
        ("Alder Cafe", 2032, "Tea", D("2.5")), ("Alder Cafe", 2033, "Tea", D("1.5")),
        ("Birch Bakery", 2030, "Cap", D(6)), ("Birch Bakery", 2031, "Cap", D(6)), ("Birch Bakery", 2032, "Cap", D(16))}
    most = products.top_product_by_quantity_per_year(docs).where("year = 2030")
    assert tuples(most, "business_name", "product_name", "total_quantity") == {
        ("Alder Cafe", "Tea", D(8)), ("Birch Bakery", "Cap", D(1))}


def test_lines_baskets_and_losses(docs):
    lines = profit.sales_details(docs)
    assert lines.count() == 14
    assert tuples(lines.where("receipt_ref = 'R11'"), "business_name", "month_year", "product_quantity") == {
        (B[1], "6-2032", D(1)), (B[1], "6-2032", D(2))}
    (july,) = products.basket_size_stats(docs).where(f"business_abn = '{A[0]}' and year = 2030 and month = 7").collect()
    assert (july.num_receipts, july.max_lines) == (3, 2)
    assert (july.avg_lines, july.avg_items) == (pytest.approx(4 / 3), pytest.approx(10 / 3))
    assert tuples(products.below_cost_lines(docs), "receipt_ref", "product_name", "profit") == {("R05", "Tea", D(-2))}
    assert tuples(products.orphan_promotions(docs), "receipt_ref") == {("R06",)}


def test_customers_who_return_and_anonymous_sales(spark, docs):
    back = changed(1, Reference="R99", Date="2030/09/30")
    found = loyalty.customer_cohort_retention(with_rows(spark, back)).where(
        "business_name = 'Alder Cafe' and cohort_month = date'2030-07-01'")
    assert tuples(found, "months_since", "active_customers", "cohort_size") == {(0, 2, 2), (2, 1, 2)}
    share = loyalty.anonymous_sales_share(docs).where(f"business_abn = '{A[0]}' and year < 2032")
    assert tuples(share, "year", "month", "num_anonymous", "anonymous_share") == {
        (2030, 7, 0, 0.0), (2030, 12, 1, 1.0), (2031, 6, 0, 0.0), (2031, 7, 1, 1.0)}


def test_time_served_by_cashiers(docs):
    found = workforce.cashier_tenure(workforce.business_employees(docs)).where("business_name = 'Alder Cafe'")
    day = dt.date
    assert tuples(found, "cashier_name", "first_month", "last_month", "active_months") == {
        ("Ann", day(2030, 7, 1), day(2031, 7, 1), 4), ("Bob", day(2030, 7, 1), day(2031, 6, 1), 2),
        ("Cat", day(2030, 7, 1), day(2030, 7, 1), 1), ("Dan", day(2032, 6, 1), day(2033, 6, 1), 3)}


def test_flat_tables_of_payments_lines_and_promotions(docs):
    payments = tuples(normalize.receipt_payments(docs), "receipt_ref", "payment_method", "payment_amount")
    assert len(payments) == 13 and {row for row in payments if row[0] in ("R02", "R05", "R11")} == {
        ("R02", "Cash", D("4.00")), ("R02", "EFTPOS", D("6.00")), ("R11", "EFTPOS", D("28.00"))}
    lines = normalize.receipt_products(docs).where("receipt_ref in ('R03', 'R06', 'R11')").collect()
    assert sorted(map(tuple, lines)) == [
        ("R03", "Cake", D(2), D(6), D(2)), ("R03", "Tea", D(1), D(3), D(1)),
        ("R11", "Cap", D(4), D(10), D(1)), ("R11", "Cap", D(4), D(10), D(2))]
    assert sorted(map(tuple, normalize.receipt_promotions(docs).where("receipt_ref in ('R06', 'R07')").collect())) == [
        ("R06", "Tea", D("0.1"), 1), ("R07", "Cake", D("0.1"), 1), ("R07", "Cake", D("0.25"), 2)]


@pytest.mark.parametrize("only_repeated", [False, True])
def test_lines_with_their_promotion_terms(docs, only_repeated):
    repeated = profit.repeated_references(docs) if only_repeated else None
    found = tuples(profit.product_promotion_terms(docs, repeated), "receipt_ref", "product_name", "product_quantity",
                   "discount", "per_quantity")
    assert {row for row in found if row[0] in ("R03", "R06", "R07", "R08")} == {
        ("R03", "Cake", D(2), D("0.5"), 3), ("R03", "Tea", D(1), D(0), 0), ("R07", "Cake", D(2), D("0.1"), 1),
        ("R07", "Cake", D(2), D("0.25"), 2), ("R08", "Tea", D(1), D("0.2"), 0)}


def test_profit_by_month_and_year(docs):
    monthly = profit.business_monthly_profits(docs).cache()
    a, b = A[1], B[1]
    assert tuples(profit.distinct_businesses(monthly), "business_name") == {(a,), (b,)}
    assert tuples(profit.most_profitable_months(monthly), "business_name", "year", "month", "total_monthly_profit") == {
        (a, 2030, 7, D(18)), (b, 2032, 6, D(16))}
    assert tuples(profit.yearly_business_profit(monthly), "business_name", "year", "total_yearly_profit",
                  "num_of_sales") == {
        (a, 2030, D("18.51"), 4), (a, 2031, D("9.80"), 2), (a, 2032, D("2.50"), 2), (a, 2033, D("1.50"), 1),
        (b, 2030, D(6), 1), (b, 2031, D(6), 1), (b, 2032, D(16), 1)}
    # Alder Cafe sold in June and July of 2031 and of 2032; no other months follow each other.
    assert tuples(profit.trailing_three_month_profit(monthly).where("trailing_3m_profit != total_monthly_profit"),
                  "business_name", "year", "month", "trailing_3m_profit") == {
        (a, 2031, 7, D("9.80")), (a, 2032, 7, D("2.50"))}
    assert tuples(profit.month_over_month_profit_change(monthly).where("prev_month_profit is not null"),
                  "business_name", "year", "month", "prev_month_profit", "profit_change") == {
        (a, 2031, 7, D(-2), D("13.80")), (a, 2032, 7, D(1), D("0.50"))}
    index = {(row.business_name, row.month): row.seasonal_index for row in profit.seasonal_profit_index(monthly).collect()}
    assert index == pytest.approx({
        (a, 6): (0.5 / 3) / (32.31 / 7), (a, 7): (31.3 / 3) / (32.31 / 7), (a, 12): 0.51 / (32.31 / 7),
        (b, 6): 16 / (28 / 3), (b, 7): 6 / (28 / 3)})


def test_product_reports(docs):
    used = tuples(products.promotion_usage(docs), "product_name", "discount", "per_quantity", "matched_lines",
                  "qualifying_lines", "discount_given")
    assert used == {
        ("Tea", D("0.2"), 2, 1, 1, D("2.5")), ("Cake", D("0.5"), 3, 1, 0, D(0)), ("Mint", D("0.5"), 1, 1, 1, D("1.005")),
        ("Tea", D(1), 1, 1, 1, D(5)), ("Cake", D("0.1"), 1, 1, 1, D("1.2")), ("Cake", D("0.25"), 2, 1, 1, D(3)),
        ("Tea", D("0.2"), 0, 1, 1, D("0.5")), ("Cap", D("0.1"), 2, 2, 1, D(2))}
    assert tuples(products.promotion_fanout_lines(docs), "receipt_ref", "product_name", "num_promotions", "num_lines") == {
        ("R07", "Cake", 2, 1)}
    assert tuples(products.product_pair_counts(docs), "business_name", "product_a", "product_b", "num_receipts") == {
        (A[1], "Cake", "Tea", 1)}
    trend = {row.year: (row.avg_unit_price, row.avg_unit_margin, row.price_change_pct) for row in
             products.yearly_unit_margin_trend(docs).where("product_name = 'Tea'").collect()}
    assert trend[2030] == (pytest.approx(8 / 3), pytest.approx(5 / 3), None)
    assert trend[2031] == (2.5, 1.5, pytest.approx(-6.25)) and trend[2032] == trend[2033] == (2.5, 1.5, 0.0)
    assert tuples(products.product_price_history(docs).where("product_name = 'Tea' and year = 2030"), "month",
                  "num_lines", "min_price", "max_price", "min_cost", "max_cost") == {
        (7, 3, D("2.5"), D(3), D(1), D(1))}


def test_customer_reports(docs):
    summary = loyalty.business_customers_summary(loyalty.business_customers(docs)).cache()
    a, b = A[1], B[1]
    assert tuples(loyalty.loyal_vs_one_off_spend(summary), "business_name", "repeat_customers", "repeat_spend",
                  "one_off_customers", "one_off_spend") == {(a, 1, D(15), 2, D(18)), (b, 0, D(0), 2, D(20))}
    by_spend = loyalty.loyalty_leaderboard(loyalty.top_customers_by_spend(summary), "spend")
    assert tuples(by_spend, "business_name", "customer_name", "ranking", "value") == {
        (a, "Kim", 1, D(15)), (a, "Lee", 2, D(15)), (a, None, 3, D(3)), (b, "Joy", 1, D(10)), (b, "Kim", 2, D(10))}
    by_visits = loyalty.loyalty_leaderboard(loyalty.top_customers_by_purchases(summary), "purchases", a)
    assert tuples(by_visits, "business_name", "customer_name", "ranking", "value") == {
        (a, "Kim", 1, D(2)), (a, "Lee", 2, D(1)), (a, None, 3, D(1))}
    with pytest.raises(ValueError, match="metric"):
        loyalty.loyalty_leaderboard(summary, "age")
    day = dt.date
    assert tuples(loyalty.customer_points_summary(docs).where("business_name = 'Alder Cafe'"), "customer_name",
                  "total_points", "num_receipts", "first_date", "last_date") == {
        ("Kim", 15, 2, day(2030, 7, 1), day(2030, 7, 15)), ("Lee", 15, 1, day(2030, 7, 20), day(2030, 7, 20)),
        ("Max", 0, 1, day(2031, 6, 30), day(2031, 6, 30)), (None, 3, 1, day(2031, 6, 10), day(2031, 6, 10))}


def test_staff_reports(spark, docs):
    employees = workforce.business_employees(docs).cache()
    joiners = workforce.employee_joiners(employees)
    assert tuples(joiners, "business_name", "cashier_name", "year", "month") == {
        (A[1], "Bob", 2031, 6), (A[1], "Dan", 2032, 6), (B[1], "Eve", 2031, 7)}  # Bob came back
    changes = workforce.monthly_staff_changes(workforce.business_employee_stats(employees), joiners,
                                              workforce.employee_departures(employees))
    assert tuples(changes.where("business_name = 'Alder Cafe'"), "year", "month", "num_employees", "joiners", "leavers") == {
        (2030, 7, 3, 0, 2), (2030, 12, 1, 0, 0), (2031, 6, 2, 1, 1), (2031, 7, 1, 0, 1), (2032, 6, 1, 1, 0),
        (2032, 7, 1, 0, 0), (2033, 6, 1, 0, 0)}
    more = with_rows(spark, changed(1, Reference="R90", Sequence=90, Total=D("-5.50")), changed(1, Reference="R91", Total=D(0)),
                     changed(1, Reference="R92", Total=None))
    ann = "business_name = 'Alder Cafe' and cashier_name = 'Ann' and year = 2030 and month = 7"
    assert tuples(workforce.cashier_monthly_sales(more).where(ann), "num_receipts", "total_sales") == {(4, D("-0.50"))}
    row, = workforce.cashier_refund_rate(more).where(ann).collect()
    assert (row.num_receipts, row.num_refunds, abs(row.refund_amount), row.num_zero) == (4, 1, D("5.50"), 1)
    assert (row.refund_rate, row.zero_rate) == (0.25, 0.25)
    assert tuples(workforce.terminal_daily_activity(more).where("sale_date = '2030-07-01'"), "terminal_num",
                  "num_receipts", "total_sales", "first_sequence", "last_sequence") == {(1, 4, D("-0.50"), 1, 90)}
