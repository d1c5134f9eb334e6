"""Streams: each file once across restarts, stream results equal batch results."""

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import differences
from tests.landing import csv_text, json_text
from tests.receipts import golden_rows
from tillroll.schema import DELIVERED
from tillroll.streaming import daily_sales, ingest, monthly_profits
from tillroll.streaming import sources as stream_sources


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _landing_rows(rows, start):
    files = []
    for i, row in enumerate(rows):
        when = start + dt.timedelta(hours=i)
        text = csv_text([row]) if i % 4 == 0 else json_text(row)
        files.append((f"landing/{i:03d}.{'csv' if i % 4 == 0 else 'json'}", text,
                      len(text.encode()), when))
    files.append(("landing/broken.json", '{"Reference": "R99", ', 20, start))  # truncated
    files.append(("landing/note.txt", "not a receipt", 13, start))
    return files


def test_monthly_profit_stream_restarts_without_double_counting(spark, tmp_path):
    rows = golden_rows()
    docs = spark.createDataFrame(rows, DELIVERED)
    drop, out, checkpoint = (str(tmp_path / n) for n in ("docs", "out", "ckpt"))
    spark.createDataFrame(rows[:6], DELIVERED).write.parquet(f"{drop}/a")
    monthly_profits.run_monthly_profits(
        spark, stream_sources.receipt_doc_stream(spark, drop), out, checkpoint)
    spark.createDataFrame(rows[6:], DELIVERED).write.parquet(f"{drop}/b")
    streamed = monthly_profits.run_monthly_profits(
        spark, stream_sources.receipt_doc_stream(spark, drop), out, checkpoint)
    assert not differences(_rows(monthly_profits.monthly_profits(docs)),
                           _rows(streamed.select(*monthly_profits.monthly_profits(docs).columns)))


def test_daily_sales_divert_late_and_undated_rows(spark, tmp_path):
    rows = golden_rows()
    late = list(rows[0])
    late[0], late[13] = "R-late", dt.datetime(2030, 7, 4, 0, 0, 0)  # three days after the sale
    undated = list(rows[1])
    undated[0], undated[2] = "R-undated", None
    just_in_time = list(rows[2])
    just_in_time[0], just_in_time[13] = "R-on-time", dt.datetime(2030, 7, 22, 23, 59, 59)
    all_rows = rows + [tuple(late), tuple(undated), tuple(just_in_time)]
    drop, out, checkpoint = (str(tmp_path / n) for n in ("docs", "out", "ckpt"))
    ordered = sorted(all_rows, key=lambda r: r[13])
    spark.createDataFrame(ordered[:8], DELIVERED).write.parquet(f"{drop}/a")
    daily_sales.run_daily_sales(spark, stream_sources.receipt_doc_stream(spark, drop),
                                out, checkpoint)
    spark.createDataFrame(ordered[8:], DELIVERED).write.parquet(f"{drop}/b")
    result = daily_sales.run_daily_sales(
        spark, stream_sources.receipt_doc_stream(spark, drop), out, checkpoint)
    expected = {}
    for row in all_rows:
        if row[2] is None:
            continue
        day = dt.date(*[int(p) for p in row[2].split("/")])
        if row[13] < dt.datetime.combine(day, dt.time()) + dt.timedelta(days=3):
            count, total = expected.get((row[3][0], day), (0, 0))
            expected[(row[3][0], day)] = (count + 1, total + row[11])
    got = {(r.business_abn, r.sale_date): (r.num_receipts, r.total_sales)
           for r in result.collect()}
    assert got == expected
    diverted = spark.read.parquet(f"{out}/late_rows").select("Reference").collect()
    assert sorted(r.Reference for r in diverted) == ["R-late", "R-undated"]
    # Every day but those still open at the latest arrival is final, written once.
    final = spark.read.parquet(f"{out}/final_days").collect()
    latest = max(row[13] for row in all_rows)
    closed = {key: value for key, value in expected.items()
              if dt.datetime.combine(key[1], dt.time()) + dt.timedelta(days=3) <= latest}
    assert {(r.business_abn, r.sale_date): (r.num_receipts, r.total_sales) for r in final} == closed
    assert len(final) == len(closed) == len(expected) - 1 and len({r.batch_id for r in final}) == 2


def test_daily_sales_count_rows_out_of_order_in_any_time_zone(spark, tmp_path):
    rows = sorted(golden_rows(), key=lambda r: r[13], reverse=True)
    docs = spark.createDataFrame(rows, DELIVERED)
    for i, row in enumerate(rows[:4]):  # newest arrivals first
        spark.createDataFrame([row], DELIVERED).coalesce(1).write.parquet(f"{tmp_path}/docs/{i}")
    spark.createDataFrame(rows[4:], DELIVERED).write.parquet(f"{tmp_path}/docs/rest")
    one_file = docs.coalesce(1)
    one_file.write.parquet(f"{tmp_path}/one")
    single = next((tmp_path / "one").glob("part-*.parquet"))
    expected = _rows(daily_sales.total_daily_sales(daily_sales.daily_sales(docs)))
    assert expected
    zone = spark.conf.get("spark.sql.session.timeZone")
    for n, (path, where) in enumerate([(f"{tmp_path}/docs", "UTC"), (str(single), "Australia/Sydney")]):
        spark.conf.set("spark.sql.session.timeZone", where)
        try:
            result = daily_sales.run_daily_sales(
                spark, stream_sources.receipt_doc_stream(spark, path, files_per_batch=1),
                f"{tmp_path}/out{n}", f"{tmp_path}/ckpt{n}")
            assert not differences(expected, _rows(result))
        finally:
            spark.conf.set("spark.sql.session.timeZone", zone)


def test_ingestion_from_a_folder_of_landing_files(spark, tmp_path):
    import os

    rows = golden_rows()
    landing_dir = tmp_path / "landing"
    folder, checkpoint = str(tmp_path / "stage"), str(tmp_path / "ckpt")

    def drop(name, text):
        path = landing_dir / name
        os.makedirs(path.parent, exist_ok=True)
        path.write_text(text, encoding="utf-8")

    for row in rows[:6]:
        drop(f"2030/07/{row[0]}.json", json_text(row))
    drop("2030/07/batch.csv", csv_text(rows[6:9]))
    drop("2030/07/note.txt", "till closed early")
    ingest.ingest_new_receipts(
        spark, stream_sources.landing_folder_stream(spark, str(landing_dir)), folder, checkpoint)
    for row in rows[9:]:
        drop(f"2030/08/{row[0]}.json", json_text(row))
    staged = ingest.ingest_new_receipts(
        spark, stream_sources.landing_folder_stream(spark, str(landing_dir)), folder, checkpoint)
    assert staged.count() == len(rows)
    assert sorted(r.Reference for r in staged.collect()) == sorted(r[0] for r in rows)
    assert staged.where(F.col("path").endswith("batch.csv")).count() == 3
