"""Landing files with values that the receipt schema has no room for (all made up)."""

import json
from decimal import Decimal

import pytest
from tillroll.plans import loading
from tillroll.schema import LANDING_FILE

ODD = {
    "Reference": 7, "Sequence": 5.0, "Date": "no date", "Terminal": 1.5, "Business": {"ABN": "1", "Phone": [1, 2]},
    "Customer": "Kim", "Products": [{"Name": "Tea", "Price": "2.50", "Cost": 1.005, "Quantity": 2, "é": None}, "Cake"],
    "Promotions": {"Product": "Tea"}, "Payments": [{"Method": "Cash", "Amount": 12e1}], "GST": True,
    "Total": 999999999999.99, "total": 1, "Loyalty_Tier": {"a": {"b": "\ud83d"}},
}


@pytest.fixture
def load(spark, tmp_path):
    def run(files):
        rows = spark.createDataFrame([(path, body, 0, None) for path, body in files], LANDING_FILE)
        return loading.load_receipts_with_rescue(spark, rows, str(tmp_path)).collect()
    return run


def rescued(row):
    return dict(zip(row.rescued_fields, map(json.loads, row.rescued_values)))


def test_unfit_values_and_unknown_keys_are_kept(spark, load, tmp_path):
    found, = load([("a.json", json.dumps(ODD)), ("bad.json", '{"Total": 1'), ("two.json", "{} {}"),
                   ("list.json", "[]"), ("nan.json", '{"Total": NaN}'), ("null.json", None), ("note.txt", "{}")])
    assert found.rescued_fields == sorted(found.rescued_fields)
    assert rescued(found) == {
        "Reference": 7, "Terminal": 1.5, "Business.Phone": [1, 2], "Customer": "Kim", "Products[0].Price": "2.50",
        "Products[0].Cost": 1.005, "Products[0].é": None, "Products[1]": "Cake", "Promotions": {"Product": "Tea"},
        "GST": True, "total": 1, "Loyalty_Tier": {"a": {"b": "\ud83d"}}}
    assert (found.Reference, found.Sequence, found.Date, found.Terminal, found.GST, found.Customer, found.Promotions) \
        == (None, 5, "no date", None, None, None, None)
    assert found.Total == Decimal("999999999999.99") and found.Payments[0].Amount == 120
    assert found.Products[0].asDict() == {"Name": "Tea", "Cost": None, "Price": None, "Quantity": 2}
    assert found.Products[1] is None and found.Business.asDict() == {"ABN": "1", "Name": None}
    assert {row.path for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()} == {
        "bad.json", "two.json", "list.json", "nan.json", "null.json"}


def test_csv_records_keep_odd_cells(load):
    record = ["R1", "1e1", "2031/01/01", '{"ABN": 1}', "", "two", "null", "[1", "", '{"Method": "Cash"}', " 1.50 ",
              "0.001", "", "more", "1"]
    found, short = load([("a.csv", ",".join('"' + cell.replace('"', '""') + '"' for cell in record) + "\nR2,3\n")])
    if found.Reference == "R2":
        found, short = short, found
    assert rescued(found) == {"Business.ABN": 1, "Terminal": "two", "Products": "[1", "Payments": '{"Method": "Cash"}',
                              "Total": "0.001", "14": "more", "15": "1"}
    assert (found.Sequence, found.GST, found.Business.ABN, found.Customer) == (10, Decimal("1.50"), None, None)
    assert (short.Reference, short.Sequence, short.Total, short.rescued_fields) == ("R2", 3, None, [])


def test_numbers_fit_only_without_rounding_and_in_range(load):
    exact = {"Sequence": 2**63 - 1, "Total": 1.10, "Products": [{"Quantity": 999999.999}]}
    wide = '{"Sequence": 9223372036854775808, "Total": 1000000000000, "GST": 1.0000000000000000000000000000000001, ' \
           '"Terminal": 1e400, "Promotions": [{"Per_Quantity": 2147483648, "Discount": 0.00000e-9}]}'
    found = {row.path: row for row in load([("exact.json", json.dumps(exact)), ("wide.json", wide)])}
    assert found["exact.json"].rescued_fields == [] and found["exact.json"].Sequence == 2**63 - 1
    assert found["wide.json"].rescued_fields == ["GST", "Promotions[0].Per_Quantity", "Sequence", "Terminal", "Total"]
    assert found["wide.json"].rescued_values[0] == "1.0000000000000000000000000000000001"
    assert found["wide.json"].Promotions[0].Discount == 0
