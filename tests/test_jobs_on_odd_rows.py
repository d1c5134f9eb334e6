"""Every job runs to completion on the copy of the tables with nulls, repeated
rows and repeated keys."""

import inspect

import pytest

from tillroll.plans import jobs

JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if not name.startswith("_") and fn.__module__ == jobs.__name__)
WITHOUT_SQL = ["monthly_profit_forecast", "customer_spend_segments", "receipt_volume_anomalies",
               "approx_distinct_customers", "approx_receipt_total_quantiles",
               "approx_top_products", "load_receipt_files"]


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert df.count() >= 0


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_jobs_without_reference_sql_return_rows(spark, odd, name):
    assert getattr(jobs, name)(spark, odd).count() > 0
