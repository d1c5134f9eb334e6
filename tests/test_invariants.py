"""Invariants: the factorised aggregates equal plain aggregation over the
row-level pair facts, results do not depend on partitioning, and nested and
flat paths agree."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.compare import differences
from tests.receipts import golden_rows
from tillroll.operators import normalize, products, profit, workforce
from tillroll.schema import DELIVERED
from tillroll.streaming.monthly_profits import monthly_profits


def _with_repeats(rows):
    """The golden receipts plus exact copies, a re-sent copy and a corrected
    version of some of them (made up for the test)."""
    extra = []
    for row in rows:
        number = row[1]
        if number in (2, 7):
            extra += [row, row]
        if number == 3:
            extra.append(row[:12] + ("resent.json", row[13] + dt.timedelta(days=9)))
        if number == 11:
            corrected = list(row)
            corrected[11] = D("27.50")
            corrected[6] = ("Zed", 1)
            corrected[4] = "Fay"
            corrected[2] = "2032/07/01"
            extra.append(tuple(corrected[:12]) + ("fix.json", row[13] + dt.timedelta(days=1)))
    return rows + extra


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_with_repeats(golden_rows()), DELIVERED).cache()


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_sale_profits_equal_sums_of_line_profits(docs):
    lines = profit.line_profits(docs)
    plain = lines.groupBy("receipt_ref").agg(
        *[F.round(F.sum(c), 2).cast("decimal(38,2)").alias(a) for c, a in [
            ("total_cost", "total_cost"), ("total_price", "total_price"),
            ("price_after_discount", "total_price_after_discount"),
            ("profit", "total_profit")]])
    assert not differences(_rows(plain), _rows(profit.sale_profits(docs)))


def test_monthly_profits_equal_sums_of_receipt_facts(docs):
    facts = profit.business_sales_profits(docs)
    plain = facts.groupBy("business_abn", "business_name", "year", "month", "month_name").agg(
        F.sum("total_profit").cast("decimal(38,2)").alias("total_monthly_profit"),
        F.count(F.lit(1)).alias("num_of_sales"))
    assert not differences(_rows(plain), _rows(profit.business_monthly_profits(docs)))


def test_employees_equal_distinct_of_the_three_way_join(docs):
    h = normalize.dated_receipts(docs).select("receipt_ref", "year", "month", "month_name")
    joined = (h.join(normalize.receipt_businesses(docs), "receipt_ref")
              .join(normalize.receipt_cashiers(docs), "receipt_ref")
              .select("business_name", "year", "month", "month_name", "cashier_name").distinct())
    assert not differences(_rows(joined), _rows(workforce.business_employees(docs)))


def test_repeated_reference_multiplies_pairs(docs):
    facts = profit.business_sales(docs).where("receipt_ref = 'R02'")
    assert facts.count() == 9  # three rows with one Reference pair with each other


def test_results_do_not_depend_on_partitioning(spark, docs):
    spread = docs.repartition(7)
    for build in (profit.business_monthly_profits, profit.sale_profits,
                  workforce.business_employees, products.product_pair_counts):
        assert not differences(_rows(build(docs.coalesce(1))), _rows(build(spread)))


def test_row_pricing_matches_join_pricing_for_unique_references(spark):
    """With unique References, pricing each row on its own (the streaming form)
    gives the same monthly profits as the join-based flagship."""
    unique = spark.createDataFrame(golden_rows(), DELIVERED)
    joined = profit.business_monthly_profits(unique).drop("month_name")
    assert not differences(_rows(joined), _rows(monthly_profits(unique)))


def test_line_pricing_against_plain_python(spark):
    """Random lines priced in Spark against the rule written out in Python."""
    import random

    rng = random.Random(7)
    rows = []
    for i in range(400):
        cost = D(rng.randint(0, 2000)) / 100
        price = D(rng.randint(0, 3000)) / 100
        qty = D(rng.randint(-3000, 9000)) / 1000
        discount = rng.choice([None, D(rng.randint(0, 10000)) / 10000])
        per = rng.choice([None, 0, 1, 2, 3, 5])
        rows.append((i, cost, price, qty, discount, per))
    df = spark.createDataFrame(
        rows, "id int, cost decimal(14,2), price decimal(14,2), qty decimal(9,3), "
              "discount decimal(5,4), per int")
    from tillroll.functions.pricing import priced_columns

    priced = priced_columns(F.col("cost"), F.col("price"), F.col("qty"), F.col("discount"),
                            F.col("per"))
    got = {r.id: (r.pad, r.profit, r.q) for r in df.select(
        "id", priced["price_after_discount"].alias("pad"), priced["profit"].alias("profit"),
        priced["discount_qlf_qty"].alias("q")).collect()}
    for i, cost, price, qty, discount, per in rows:
        gross = price * qty
        q = None if per in (None, 0) else (qty // per if qty >= 0 else -((-qty) // per)
                                           - (1 if (-qty) % per else 0)) * per
        applies = discount is not None and (per == 0 or (q is not None and q > 0))
        pad = gross * (1 - discount) if applies else gross
        assert got[i][0] == pad, (i, got[i], pad)
        assert got[i][1] == pad - cost * qty
        assert got[i][2] == q
