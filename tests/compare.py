"""Helpers that run reference SQL on DuckDB and compare results with Spark's."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["receipt_docs", "receipt_files", "leaver_counts"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    relation = con.sql(sql)
    columns = list(relation.columns)
    return columns, relation.fetchall()


def normalise(value):
    """A comparable form: decimals by value, floats to 9 significant digits,
    naive UTC timestamps, and nested values as tuples."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return value
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def differences(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    want = Counter(tuple(normalise(v) for v in row) for row in expected)
    got = Counter(tuple(normalise(v) for v in row) for row in actual)
    missing = want - got
    extra = got - want
    if not missing and not extra:
        return ""
    lines = [f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected "
             f"(expected {len(expected)}, got {len(actual)})"]
    lines += [f"  missing {row}" for row in list(missing)[:limit]]
    lines += [f"  unexpected {row}" for row in list(extra)[:limit]]
    return "\n".join(lines)
