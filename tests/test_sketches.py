"""Sketches of months merged into longer periods, against exact figures of made-up receipts."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from tests.receipts import golden_rows
from tillroll.operators import sketches
from tillroll.schema import DELIVERED


@pytest.fixture(scope="module")
def rows():
    draw, base, found = random.Random(2), golden_rows()[0], []
    for i in range(6000):
        day = dt.date(2031, 1, 1) + dt.timedelta(days=draw.randrange(700))
        customer = (f"Customer {draw.randrange(2500)}", 1) if i % 3 else None
        found.append((f"S{i}", i, f"{day:%Y/%m/%d}", ("1", "ab"[i % 4 == 0]), "Ann", 1, customer, [], [], [], None,
                      Decimal(draw.randrange(100, 9000)) / 100, "f.json", None))
    return found


def test_merged_months_tell_of_the_whole_period(spark, rows):
    docs = spark.createDataFrame(rows, DELIVERED)
    monthly = sketches.monthly_sketches(docs)
    found = {r.business_name: r for r in sketches.sketch_estimates(
        sketches.merge_sketches(monthly, ["business_name"])).collect()}
    for name in "ab":
        own = [row for row in rows if row[3][1] == name]
        customers = {row[6][0] for row in own if row[6]}
        totals = sorted(row[11] for row in own)
        assert found[name].num_receipts == len(own)
        assert abs(found[name].approx_customers / len(customers) - 1) < 0.04
        for share, told in ((0.5, found[name].approx_median_total), (0.9, found[name].approx_p90_total)):
            assert abs(sum(t <= told for t in totals) / len(totals) - share) < 0.03


def test_months_without_customers_or_totals(spark, rows):
    bare = (*rows[0][:6], None, *rows[0][7:11], None, *rows[0][12:])
    undated = (*rows[0][:2], None, *rows[0][3:])
    docs = spark.createDataFrame([bare, undated], DELIVERED)
    found, = sketches.sketch_estimates(sketches.monthly_sketches(docs)).collect()
    assert (found.num_receipts, found.approx_customers, found.approx_median_total) == (1, 0, None)
    assert sketches.merge_sketches(sketches.monthly_sketches(docs.limit(0)), ["year"]).count() == 0
