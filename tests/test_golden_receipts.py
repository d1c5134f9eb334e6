"""The operators on thirteen hand-made receipts whose results were worked out by hand."""

from decimal import Decimal as D

import pytest

from tests.receipts import golden_docs
from tillroll.operators import loyalty, profit, turnover, workforce


@pytest.fixture(scope="module")
def docs(spark):
    return golden_docs(spark).cache()


def test_receipt_profits(docs):
    rows = {r.receipt_ref: r for r in profit.sale_profits(docs).collect()}
    expected = {
        "R01": ("2.00", "5.00", "5.00", "3.00"),
        "R02": ("5.00", "12.50", "10.00", "5.00"),
        "R03": ("5.00", "15.00", "15.00", "10.00"),
        "R04": ("0.50", "2.01", "1.01", "0.51"),
        "R05": ("2.00", "5.00", "0.00", "-2.00"),
        "R07": ("8.00", "24.00", "19.80", "11.80"),
        "R08": ("1.00", "2.50", "2.00", "1.00"),
        "R09": ("4.00", "10.00", "10.00", "6.00"),
        "R10": ("4.00", "10.00", "10.00", "6.00"),
        "R11": ("12.00", "30.00", "28.00", "16.00"),
        "R12": ("1.00", "2.50", "2.50", "1.50"),
        "R13": ("1.00", "2.50", "2.50", "1.50"),
    }
    assert set(rows) == set(expected)  # receipt 6 has no product lines
    for ref, values in expected.items():
        r = rows[ref]
        got = (r.total_cost, r.total_price, r.total_price_after_discount, r.total_profit)
        assert got == tuple(D(v) for v in values), ref


def test_two_promotions_double_the_line(docs):
    lines = profit.line_profits(docs).where("receipt_ref = 'R07'").collect()
    assert len(lines) == 2
    assert sorted(r.price_after_discount for r in lines) == [D("9.000000000"), D("10.800000000")]


def test_zero_step_always_qualifies(docs):
    (line,) = profit.line_profits(docs).where("receipt_ref = 'R08'").collect()
    assert line.discount_qlf_qty is None
    assert line.price_after_discount == D("2.000000000")


MONTHS = [
    ("Alder Cafe", 2030, 7, "18.00", 3, 3, "Ann, Bob, Cat"),
    ("Alder Cafe", 2030, 12, "0.51", 1, 1, "Ann"),
    ("Alder Cafe", 2031, 6, "-2.00", 1, 2, "Ann, Bob"),
    ("Alder Cafe", 2031, 7, "11.80", 1, 1, "Ann"),
    ("Alder Cafe", 2032, 6, "1.00", 1, 1, "Dan"),
    ("Alder Cafe", 2032, 7, "1.50", 1, 1, "Dan"),
    ("Alder Cafe", 2033, 6, "1.50", 1, 1, "Dan"),
    ("Birch Bakery", 2030, 7, "6.00", 1, 1, "Ann"),
    ("Birch Bakery", 2031, 7, "6.00", 1, 1, "Eve"),
    ("Birch Bakery", 2032, 6, "16.00", 1, 1, "Eve"),
]


def test_monthly_profits(docs):
    got = {(r.business_name, r.year, r.month): (r.total_monthly_profit, r.num_of_sales)
           for r in profit.business_monthly_profits(docs).collect()}
    assert got == {(b, y, m): (D(p), n) for b, y, m, p, n, _, _ in MONTHS}


def test_headcounts_and_rosters(docs):
    employees = workforce.business_employees(docs)
    stats = {(r.business_name, r.year, r.month): r.num_employees
             for r in workforce.business_employee_stats(employees).collect()}
    rosters = {(r.business_name, r.year, r.month): r.unique_employees
               for r in workforce.employee_attendances(employees).collect()}
    assert stats == {(b, y, m): e for b, y, m, _, _, e, _ in MONTHS}
    assert rosters == {(b, y, m): roster for b, y, m, _, _, _, roster in MONTHS}


def test_top_customers(docs):
    summary = loyalty.business_customers_summary(loyalty.business_customers(docs))
    for ranked in (loyalty.top_customers_by_spend(summary),
                   loyalty.top_customers_by_purchases(summary)):
        got = sorted((r.business_name, r.ranking, r.customer_name, r.amount_spent,
                      r.num_purchases) for r in ranked.collect())
        assert got == [
            ("Alder Cafe", 1, "Kim", D("15.00"), 2),
            ("Alder Cafe", 2, "Lee", D("15.00"), 1),
            ("Alder Cafe", 3, None, D("3.00"), 1),
            ("Birch Bakery", 1, "Joy", D("10.00"), 1),
            ("Birch Bakery", 2, "Kim", D("10.00"), 1),
        ]


@pytest.mark.parametrize("rule, leavers, rates, summary", [
    ("gap", {("Alder Cafe", 2030): 3, ("Alder Cafe", 2031): 1, ("Alder Cafe", 2032): 0,
             ("Birch Bakery", 2030): 1, ("Birch Bakery", 2031): 0},
     {("Alder Cafe", 2030): 120.0, ("Alder Cafe", 2031): 100.0, ("Alder Cafe", 2032): 0.0,
      ("Birch Bakery", 2030): None, ("Birch Bakery", 2031): 0.0},
     {"Alder Cafe": (73.33, 100.0), "Birch Bakery": (0.0, 0.0)}),
    ("final", {("Alder Cafe", 2030): 2, ("Alder Cafe", 2031): 1, ("Alder Cafe", 2032): 0,
               ("Birch Bakery", 2030): 1, ("Birch Bakery", 2031): 0},
     {("Alder Cafe", 2030): 80.0, ("Alder Cafe", 2031): 100.0, ("Alder Cafe", 2032): 0.0,
      ("Birch Bakery", 2030): None, ("Birch Bakery", 2031): 0.0},
     {"Alder Cafe": (60.0, 80.0), "Birch Bakery": (0.0, 0.0)}),
])
def test_turnover(docs, rule, leavers, rates, summary):
    employees = workforce.business_employees(docs)
    stats = workforce.business_employee_stats(employees)
    headcounts = turnover.annual_headcounts(
        turnover.fiscal_periods(turnover.boundary_headcounts(stats)))
    counts = {(r.business_name, r.fiscal_year): (r.opening_employees, r.closing_employees)
              for r in headcounts.collect()}
    assert counts == {("Alder Cafe", 2030): (3, 2), ("Alder Cafe", 2031): (1, 1),
                      ("Alder Cafe", 2032): (1, 1), ("Birch Bakery", 2030): (1, None),
                      ("Birch Bakery", 2031): (1, 1)}
    annual = turnover.annual_turnover(
        turnover.annual_leavers(headcounts, workforce.employee_departures(employees, rule)))
    rows = annual.collect()
    assert {(r.business_name, r.fiscal_year): r.num_employee_left for r in rows} == leavers
    assert {(r.business_name, r.fiscal_year): r.annual_turnover_rate for r in rows} == rates
    got = {r.business_name: (r.avg_turnover_rate, r.median_turnover_rate)
           for r in turnover.turnover_summary(annual).collect()}
    assert got == summary


def test_supplied_leavers_match_exact_labels(spark, docs):
    employees = workforce.business_employees(docs)
    headcounts = turnover.annual_headcounts(turnover.fiscal_periods(
        turnover.boundary_headcounts(workforce.business_employee_stats(employees))))
    supplied = spark.createDataFrame(
        [("Alder Cafe", "July 2030 - June 2031", 2), ("Alder Cafe", "July 2030 - June 2031", 2),
         ("Alder Cafe", "July 2031  -  June 2032", 5), ("Nowhere", "July 2030 - June 2031", 9),
         ("Birch Bakery", "July 2031 - June 2032", None)],
        "business_name string, year_period string, num_employee_left bigint")
    got = {(r.business_name, r.fiscal_year): r.num_employee_left
           for r in turnover.annual_leavers_supplied(headcounts, supplied).collect()}
    assert got == {("Alder Cafe", 2030): 2, ("Alder Cafe", 2031): None,
                   ("Alder Cafe", 2032): None, ("Birch Bakery", 2030): None,
                   ("Birch Bakery", 2031): None}


def test_promotion_lift(docs):
    from tillroll.operators import products

    rows = {(r.business_name, r.product_name, r.year): r
            for r in products.promotion_lift(docs).collect()}
    tea = rows[("Alder Cafe", "Tea", 2030)]
    assert (tea.promoted_lines, tea.promoted_units) == (1, D("5"))
    assert (tea.regular_lines, tea.regular_units) == (2, D("3"))
    assert abs(tea.quantity_lift - 5 / 1.5) < 1e-12
    cake = rows[("Alder Cafe", "Cake", 2031)]  # two promotions, both qualify: one line
    assert (cake.promoted_lines, cake.regular_lines, cake.quantity_lift) == (1, 0, None)


def test_customer_lifetime_value(docs):
    rows = {(r.business_name, r.cohort_month.isoformat()): r
            for r in loyalty.customer_lifetime_value(docs).collect()}
    july = rows[("Alder Cafe", "2030-07-01")]  # Kim (5 + 10) and Lee (15)
    assert (july.num_customers, july.window_spend, july.complete) == (2, D("30.00"), True)
    birch = rows[("Birch Bakery", "2031-07-01")]  # Joy, whose year ends after the last sale
    assert (birch.num_customers, birch.window_spend, birch.complete) == (1, D("10.00"), False)
