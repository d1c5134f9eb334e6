"""Sketch-based queries within their error bounds, and the forecast, segment and
anomaly jobs on inputs with known answers."""

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal as D

import duckdb
import pytest

from tests.receipts import A, golden_rows
from tillroll.operators import anomalies, approx, forecast, loyalty, profit
from tillroll.schema import DELIVERED
from tillroll.sources.docs import read_receipt_docs


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return read_receipt_docs(spark, f"{sf001}/receipt_docs.parquet")


def _duck(sf001, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW receipt_docs AS SELECT * FROM '{sf001}/receipt_docs.parquet'")
    return con.sql(sql).fetchall()


def test_distinct_customers_within_five_percent(docs, sf001):
    exact = {(b, y, m): n for b, y, m, n in _duck(sf001, """
        SELECT Business.Name, year(d), month(d), count(DISTINCT Customer.Name) FROM (
          SELECT *, coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d'))::DATE d
          FROM receipt_docs WHERE Customer IS NOT NULL AND Business IS NOT NULL AND Total > 0
            AND Date IS NOT NULL) GROUP BY ALL""")}
    got = {(r.business_name, r.year, r.month): r.approx_customers
           for r in loyalty.approx_distinct_customers(docs).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert (got[key] == 0) if n == 0 else abs(got[key] - n) <= 0.05 * n, key


def test_quantiles_are_totals_within_rank_error(docs, sf001):
    totals = defaultdict(list)
    for abn, total in _duck(sf001, "SELECT Business.ABN, Total FROM receipt_docs WHERE Total IS NOT NULL"):
        totals[abn].append(total)
    rows = approx.approx_receipt_total_quantiles(docs).collect()
    assert {r.business_abn for r in rows} == set(totals)
    for r in rows:
        values = sorted(totals[r.business_abn])
        n = len(values)
        assert r.num_receipts == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.business_abn, q)
            target = min(max(q * n, 1), n)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1, (r.business_abn, q)


def test_top_products_meet_the_bounds(docs, sf001):
    counts = defaultdict(Counter)
    for business, product in _duck(sf001, """
        SELECT Business.Name, p.Name FROM receipt_docs, unnest(Products) AS t(p)
        WHERE p.Name IS NOT NULL"""):
        counts[business][product] += 1
    got = defaultdict(dict)
    for r in approx.approx_top_products(docs).collect():
        got[r.business_name][r.product_name] = r.approx_lines
    assert set(got) == set(counts)
    for business, c in counts.items():
        n = sum(c.values())
        ordered = sorted(c.values(), reverse=True)
        c10 = ordered[min(9, len(ordered) - 1)]
        chosen = got[business]
        assert len(chosen) == min(10, len(c))
        for product, lines in chosen.items():
            assert abs(lines - c[product]) <= 0.01 * n
            assert c[product] >= c10 - 0.02 * n
        for product, exact in c.items():
            if exact > c10 + 0.02 * n:
                assert product in chosen


def _monthly_history(spark, profits_by_month):
    rows = [("11 111 111 111", "Alder Cafe", y, m, dt.date(y, m, 1).strftime("%B"),
             D(p).quantize(D("0.01")), 1) for (y, m), p in profits_by_month.items()]
    return spark.createDataFrame(
        rows, "business_abn string, business_name string, year int, month int, "
              "month_name string, total_monthly_profit decimal(38,2), num_of_sales bigint")


def test_forecast_is_level_times_seasonal_index(spark):
    history = {}
    for year in (2031, 2032):
        for month in range(1, 13):
            history[(year, month)] = 100 + (50 if month == 12 else 0)
    result = forecast.monthly_profit_forecast(_monthly_history(spark, history)).collect()
    assert {r.fiscal_year for r in result} == {2033}
    assert len(result) == 12
    mean = sum(history.values()) / len(history)
    level = sum(v for (y, m), v in history.items() if y == 2032) / 12
    for r in result:
        assert math.isclose(r.forecast_profit, level * history[(2032, r.month)] / mean)
    months = sorted((r.year, r.month) for r in result)
    assert months == [(2033, m) for m in range(7, 13)] + [(2034, m) for m in range(1, 7)]


def test_closed_shops_are_forecast_without_profit(spark):
    month = lambda name, year, profit: ("11 111 111 111", name, year, 7, "July", D(profit), 1)
    monthly = spark.createDataFrame(
        [month("Closed", 2031, 900), month("Open", 2031, 100), month("Open", 2036, 240)],
        "business_abn string, business_name string, year int, month int, "
        "month_name string, total_monthly_profit decimal(38,2), num_of_sales bigint")
    found = forecast.monthly_profit_forecast(monthly).collect()
    assert {(r.business_name, r.level) for r in found} == {("Closed", 0.0), ("Open", 20.0)}
    assert {r.forecast_profit for r in found if r.business_name == "Closed"} == {0.0}


def test_segments_cover_every_customer_once(spark):
    docs = spark.createDataFrame(golden_rows(), DELIVERED)
    segments = loyalty.customer_spend_segments(docs).collect()
    keys = [(r.business_name, r.customer_name) for r in segments]
    assert len(keys) == len(set(keys)) == 5
    for r in segments:
        assert 1 <= r.recency_score <= 4 and 1 <= r.frequency_score <= 4
        assert r.segment in {"champion", "loyal", "big_spender", "at_risk", "new", "lapsed",
                             "regular"}


def test_anomalies_flag_a_missing_day_and_a_spike(spark):
    base = golden_rows()[0]
    rows = []
    start = dt.date(2031, 1, 1)
    for day in range(120):
        date = start + dt.timedelta(days=day)
        if day == 50:
            continue  # no receipts at all: lost files
        for i in range(40 if day == 80 else 4):
            rows.append((f"X{day}-{i}", day * 100 + i, date.strftime("%Y/%m/%d"), A, "Ann", 1,
                         None, base[7], [], base[9], base[10], base[11], "f.json",
                         dt.datetime.combine(date, dt.time(20))))
    flagged = {r.sale_date: r.reason for r in
               anomalies.receipt_volume_anomalies(spark.createDataFrame(rows, DELIVERED)).collect()}
    assert "no receipts" in flagged[start + dt.timedelta(days=50)]
    assert "receipt count" in flagged[start + dt.timedelta(days=80)]
    assert len(flagged) == 2


def test_profit_series_filter_and_order(spark):
    docs = spark.createDataFrame(golden_rows(), DELIVERED)
    series = profit.monthly_profit_series(profit.business_monthly_profits(docs),
                                          business="Birch Bakery").collect()
    assert [r.month_year for r in series] == ["7-2030", "7-2031", "6-2032"]
