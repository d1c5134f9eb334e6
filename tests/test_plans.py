"""Saved-table jobs and the physical plans behind the core queries."""

import datetime as dt
import inspect
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.compare import differences
from tests.receipts import golden_docs, golden_rows
from tillroll.operators import loyalty, products, profit, quality, workforce
from tillroll.plans import jobs as jobs_module
from tillroll.plans import loading, refresh
from tillroll.schema import DELIVERED
from tillroll.sources import tables


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_refresh_twice_gives_the_same_tables(spark, tmp_path):
    docs = golden_docs(spark)
    folder = str(tmp_path / "tables")
    first = {r.table_name: r.num_rows for r in
             refresh.refresh_receipt_analytics(spark, docs, folder).collect()}
    second = {r.table_name: r.num_rows for r in
              refresh.refresh_receipt_analytics(spark, docs, folder).collect()}
    assert first == second
    assert len(first) == 21 and first["stg_receipts"] == 13
    assert first["business_monthly_profits"] == 10
    assert first["sale_profits"] == 12
    summary = loyalty.business_customers_summary(loyalty.business_customers(docs))
    employees = workforce.business_employees(docs)
    expected = {
        "business_sales_profits": profit.business_sales_profits(docs),
        "business_monthly_profits": profit.business_monthly_profits(docs),
        "top_customers_by_purchases": loyalty.top_customers_by_purchases(summary),
        "employee_attendances": workforce.employee_attendances(employees),
    }
    for name, df in expected.items():
        saved = tables.scan_table(spark, tables.current_tables(spark, folder), name)
        assert saved.columns == df.columns
        assert not differences(_rows(df), _rows(saved)), name


def test_upsert_keeps_the_latest_version_and_reapplying_changes_nothing(spark, tmp_path):
    rows = golden_rows()
    newer = list(rows[0])
    newer[11], newer[12], newer[13] = rows[0][11] + 1, "resent.json", rows[0][13] + dt.timedelta(days=2)
    folder = str(tmp_path / "staging")
    loading.upsert_receipt_versions(spark, spark.createDataFrame(rows, DELIVERED), folder)
    after = _rows(loading.upsert_receipt_versions(
        spark, spark.createDataFrame([tuple(newer)], DELIVERED), folder))
    again = _rows(loading.upsert_receipt_versions(
        spark, spark.createDataFrame([tuple(newer)], DELIVERED), folder))
    assert len(after) == 13
    assert [r[12] for r in after if r[0] == "R01"] == ["resent.json"]
    assert not differences(after, again)


def test_upsert_rewrites_only_months_that_a_delivery_holds(spark, tmp_path):
    row = golden_rows()[0]
    refs = ["11111111111:310410:00001", "11111111111:310502:00002", "R3", None]  # made-up references
    staged = [(ref, *row[1:]) for ref in refs]
    loading.upsert_receipt_versions(spark, spark.createDataFrame(staged, DELIVERED), str(tmp_path))

    def files():
        table = tmp_path / "latest_receipts"
        return {month.name: sorted(f.name for f in month.glob("*.parquet"))
                for month in table.iterdir() if month.is_dir()}

    before = files()
    newer = (refs[1], *row[1:12], "later.json", row[13] + dt.timedelta(days=1))
    merged = loading.upsert_receipt_versions(
        spark, spark.createDataFrame([newer], DELIVERED), str(tmp_path)).collect()
    assert {r.Reference: r.source_file for r in merged} == {
        refs[0]: row[12], refs[1]: "later.json", "R3": row[12], None: row[12]}
    assert {month for month, names in files().items() if names != before[month]} == {
        "written_month=m3105"}


def test_monthly_profit_joins_only_repeated_references(spark):
    rows = golden_rows()
    moved = (*rows[6][:2], "2031/08/01", *rows[6][3:])  # receipt 7 again, dated a month later
    unnamed = [(None, *rows[0][1:])] * 2
    no_date = ("R98", 98, None, *rows[0][3:])
    docs = spark.createDataFrame([*rows, rows[1], moved, *unnamed, no_date], DELIVERED)
    repeated = profit.repeated_references(docs)
    assert {r.Reference for r in repeated.collect()} == {"R02", "R07"}
    quick = profit.business_monthly_profits(docs, repeated=repeated)
    assert not differences(_rows(profit.business_monthly_profits(docs)), _rows(quick))
    found = {(r.business_name, r.year, r.month): (str(r.total_monthly_profit), r.num_of_sales)
             for r in quick.collect()}
    # Receipt 2 twice: 2 lines x 2 promotions at 5.00, counted for 2 x 2 headers; 1 and 3 add 13.00.
    assert found["Alder Cafe", 2030, 7] == ("93.00", 6)
    assert found["Alder Cafe", None, None] == ("3.00", 1)


def test_reprocess_rewrites_only_touched_months(spark, tmp_path):
    rows = golden_rows()
    folder = str(tmp_path / "monthly")
    cutoff = "2032-01-01 00:00:00"
    docs = spark.createDataFrame(rows, DELIVERED)
    loading.save_monthly_profits(docs.where(F.col("arrived_at") < cutoff), folder)
    table = os.path.join(folder, "business_monthly_profits")

    def files_by_month():
        found = {}
        for year_dir in os.listdir(table):
            if not year_dir.startswith("year="):
                continue
            for month_dir in os.listdir(os.path.join(table, year_dir)):
                path = os.path.join(table, year_dir, month_dir)
                key = (int(year_dir[5:]), int(month_dir[6:]))
                found[key] = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
        return found

    before = files_by_month()
    late = list(rows[3])  # a late correction of the December 2030 receipt
    late[13] = dt.datetime(2032, 3, 1)
    late[7] = [("Mint", rows[3][7][0][1], rows[3][7][0][2] * 2, rows[3][7][0][3])]
    all_docs = spark.createDataFrame(rows + [tuple(late)], DELIVERED)
    touched = loading.reprocess_late_months(spark, all_docs, folder, cutoff)
    keys = {(r.year, r.month) for r in touched.collect()}
    after = files_by_month()
    assert (2030, 12) in keys
    for month, names in before.items():
        if month in keys:
            assert after[month] != names, month
        else:
            assert after[month] == names, month
    for month in set(after) - set(before):
        assert month in keys
    saved = spark.read.parquet(table)
    full = profit.business_monthly_profits(all_docs)
    assert not differences(_rows(full.select(*saved.columns)), _rows(saved))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def docs_path(sf001):
    return f"{sf001}/receipt_docs.parquet"


def test_top_customers_cut_each_business_before_the_shuffle(spark, docs_path):
    docs = spark.read.parquet(docs_path)
    ranked = loyalty.top_customers_by_spend(
        loyalty.business_customers_summary(loyalty.business_customers(docs)))
    assert "WindowGroupLimit" in _optimized(ranked)


def test_profit_path_stays_in_the_jvm(spark, docs_path):
    docs = spark.read.parquet(docs_path)
    for df in (profit.business_monthly_profits(docs), products.row_priced_lines(docs),
               quality.receipt_total_mismatch(docs)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_prune_columns_and_push_filters(spark, docs_path):
    docs = spark.read.parquet(docs_path)
    customers = loyalty.business_customers(docs)
    plan = _plan(customers)
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    for condition in ("IsNotNull(Customer)", "IsNotNull(Business)", "GreaterThan(Total,0.00)"):
        assert condition in pushed
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "Products" not in read_schema and "Payments" not in read_schema
    assert "Business:struct<Name:string>" in read_schema


def test_saved_tables_can_be_scanned_and_dropped_twice(spark, tmp_path):
    folder = str(tmp_path / "t")
    docs = golden_docs(spark)
    tables.write_table(profit.sale_profits(docs), folder, "sale_profits")
    top = tables.scan_table(spark, folder, "sale_profits", ["receipt_ref", "total_profit"],
                            ["receipt_ref"]).collect()
    assert [r.receipt_ref for r in top] == sorted(r.receipt_ref for r in top)
    tables.drop_table(spark, folder, "sale_profits")
    tables.drop_table(spark, folder, "sale_profits")
    tables.drop_table(spark, folder, "never_written")
    assert tables.count_rows(spark, folder, "sale_profits") == 0


def test_a_stopped_rebuild_leaves_all_tables_readable(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    assert tables.current_tables(spark, folder) is None
    for rows in (golden_rows()[:5], golden_rows()):
        refresh.refresh_receipt_analytics(spark, spark.createDataFrame(rows, DELIVERED), folder)
    written = refresh.write_table

    def stop(df, where, name, *more):
        if name == "sales_details":
            raise OSError("stopped for the test")
        return written(df, where, name, *more)

    monkeypatch.setattr(refresh, "write_table", stop)
    with pytest.raises(OSError, match="stopped"):
        refresh.refresh_receipt_analytics(spark, golden_docs(spark).limit(1), folder)
    current = tables.current_tables(spark, folder)
    assert {name: tables.count_rows(spark, current, name) for name in ("stg_receipts", "receipts")} == {
        "stg_receipts": 13, "receipts": 13}


def test_saved_tables_are_read_in_the_order_asked(spark, tmp_path):
    rows = [*golden_rows(), (*golden_rows()[0][:3], ("1", "alder"), None, *golden_rows()[0][5:])]
    docs, folder = spark.createDataFrame(rows, DELIVERED), str(tmp_path)
    read = lambda *asked: [tuple(row) for row in refresh.read_saved_table(spark, docs, folder, *asked).collect()]
    names = read("receipt_businesses", ["business_name"], ["-business_name", "business_abn"])
    assert [name for name, in names] == ["alder"] + ["Birch Bakery"] * 3 + ["Alder Cafe"] * 10
    cashiers = read("receipt_cashiers", None, ["-cashier_name", "receipt_ref"])
    assert cashiers[0] == ("R10", "Eve") and cashiers[-1] == ("R01", None)
    assert len(read("stg_receipts")) == 14
    with pytest.raises(ValueError, match="no table 'sales'"):
        read("sales")
    with pytest.raises(AnalysisException):
        read("receipts", ["colour"])


def test_checkpoint_root_reads_the_session_setting(spark):
    from tillroll.session import checkpoint_root, job_folder

    root = checkpoint_root(spark)
    assert spark.sparkContext.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    assert job_folder(spark, "x", "/a") == job_folder(spark, "x", "/a")
    assert job_folder(spark, "x", "/a") != job_folder(spark, "x", "/b")
    assert job_folder(spark, "x", fresh=True) != job_folder(spark, "x", fresh=True)


LAZY_JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs_module, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs_module.__name__
    and name not in {"refresh_receipt_analytics", "load_receipt_files",
                     "upsert_receipt_versions", "reprocess_late_months",
                     "streaming_monthly_profits", "streaming_daily_sales_with_lateness"})


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_job_plans_a_cross_join(spark, sf0001, name):
    plan = _plan(getattr(jobs_module, name)(spark, sf0001))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
