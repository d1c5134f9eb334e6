"""Column expressions against the same rules written out in plain Python."""

import random

from pyspark.sql import functions as F

from tillroll.functions import dates, text


def _python_clean(method):
    if method is None:
        return None
    trimmed = method.strip()
    for name in text.PAYMENT_METHODS:
        if trimmed.lower() == name.lower():
            return name
    return trimmed


def test_tender_names_are_cleaned_like_the_rule(spark):
    rng = random.Random(3)
    words = text.PAYMENT_METHODS + ["Voucher", "cash out", "", "Gift  Card"]
    methods = [None]
    for _ in range(300):
        word = rng.choice(words)
        word = "".join(c.upper() if rng.random() < 0.5 else c.lower() for c in word)
        methods.append(rng.choice(["", " ", "\t", "  "]) + word + rng.choice(["", " ", "\n"]))
    df = spark.createDataFrame([(m,) for m in methods], "m string")
    got = [r.c for r in df.select(text.clean_payment_method(F.col("m")).alias("c")).collect()]
    assert got == [_python_clean(m) for m in methods]


def test_financial_year_labels(spark):
    months = [(y, m) for y in (2030, 2031, 2035) for m in range(1, 13)] + [(None, None)]
    df = spark.createDataFrame(months, "year int, month int")
    fy = dates.fiscal_year(F.col("year"), F.col("month"))
    rows = df.select("year", "month", fy.alias("fy"),
                     dates.year_period_label(fy).alias("label"),
                     dates.month_year_label(F.col("month"), F.col("year")).alias("my")).collect()
    for r in rows:
        if r.year is None:
            assert (r.fy, r.label, r.my) == (None, None, "-")
            continue
        expected = r.year if r.month >= 7 else r.year - 1
        assert r.fy == expected
        assert r.label == f"July {expected} - June {expected + 1}"
        assert r.my == f"{r.month}-{r.year}"
