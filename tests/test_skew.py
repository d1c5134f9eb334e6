"""A Reference delivered thousands of times stays cheap and exact.

One receipt copied k = 2000 times (made-up data) would give k*k line and
promotion pairs (16 million here) and k*k*k*k header pairs in the monthly
fact; the aggregates must not build them, yet must count every one.
"""

import time
from decimal import Decimal as D

import pytest

from tests.receipts import golden_rows
from tillroll.operators import loyalty, profit, versions, workforce
from tillroll.schema import DELIVERED

COPIES = 2000


@pytest.fixture(scope="module")
def hot_docs(spark):
    rows = golden_rows()
    hot = rows[1]  # one Tea line with one promotion for it, profit 5.00
    df = spark.createDataFrame(rows, DELIVERED)
    copies = spark.range(COPIES).crossJoin(spark.createDataFrame([hot], DELIVERED)).drop("id")
    return df.unionByName(copies).repartition(8).cache()


def test_receipt_profit_counts_every_pair(hot_docs):
    start = time.perf_counter()
    got = {r.receipt_ref: r.total_profit for r in profit.sale_profits(hot_docs).collect()}
    k = COPIES + 1
    assert got["R02"] == D("5.00") * k * k
    assert time.perf_counter() - start < 60


def test_monthly_profit_counts_every_header_pair(hot_docs):
    k = COPIES + 1
    (row,) = profit.business_monthly_profits(hot_docs).where(
        "business_name = 'Alder Cafe' AND year = 2030 AND month = 7").collect()
    # receipts 1 and 3 once each, receipt 2 as k*k header pairs of k*k-priced profit
    assert row.num_of_sales == 2 + k * k
    assert row.total_monthly_profit == D("3.00") + D("10.00") + D("5.00") * k ** 4


def test_other_aggregates_stay_exact(hot_docs):
    k = COPIES + 1
    summary = {r.customer_name: (r.amount_spent, r.num_purchases) for r in
               loyalty.business_customers_summary(loyalty.business_customers(hot_docs))
               .where("business_name = 'Alder Cafe'").collect()}
    assert summary["Kim"] == (D("5.00") + D("10.00") * k, 1 + k)
    employees = workforce.business_employees(hot_docs).where("year = 2030 AND month = 7")
    assert employees.where("business_name = 'Alder Cafe'").count() == 3
    assert versions.latest_versions(hot_docs).count() == 13
    assert versions.dedupe_receipt_docs(hot_docs).count() == 13
