"""Landing files and saved tables that are damaged or unusually large, and exact sums."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tests.receipts import golden_rows
from tillroll.functions.pricing import LINE_AMOUNT, round_cents, sum_amounts
from tillroll.operators import profit
from tillroll.schema import DELIVERED, LANDING_FILE
from tillroll.sources import tables


def _files(spark, texts):
    return spark.createDataFrame([(path, body, len(body), None) for path, body in texts.items()], LANDING_FILE)


def test_a_damaged_table_is_not_taken_for_a_missing_one(spark, tmp_path):
    assert not tables.table_exists(spark, str(tmp_path), "missing")
    tables.write_table(spark.range(5).coalesce(1), str(tmp_path), "kept")
    assert tables.table_exists(spark, str(tmp_path), "kept")
    for part in (tmp_path / "kept").glob("part-*"):
        part.write_bytes(b"not a Parquet file")
    for check in (tmp_path / "kept").glob(".part-*"):
        check.write_bytes(b"")
    with pytest.raises(Exception):
        tables.table_exists(spark, str(tmp_path), "kept")


def test_sums_keep_all_places_before_rounding(spark):
    amounts = F.array(F.lit(Decimal("0.004999999")), F.lit(None)).cast(f"array<{LINE_AMOUNT}>")
    assert spark.range(1).select(round_cents(sum_amounts(amounts))).first()[0] == Decimal("0.00")


def test_very_many_copies_of_a_receipt_are_priced(spark):
    row = list(golden_rows()[0])
    name = row[7][0][0]
    row[7] = [(name, Decimal("1.00"), Decimal("3.00"), Decimal("1.000"))]
    row[8] = [(name, Decimal("0.5000"), 1)]
    one = spark.createDataFrame([tuple(row)], DELIVERED)
    copies = 100_001
    docs = one.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("n")
    assert profit.sale_profits(docs).first().total_profit == Decimal("0.50") * copies**2
