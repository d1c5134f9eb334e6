"""Joins on keys where null is a value of its own (a business with no name is
still one business), which plain equi-joins would drop."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` with ``<=>`` and keep one copy of each key column.

    ``right`` may not have other columns named like ``left``'s.
    """
    renamed = right
    for key in keys:
        renamed = renamed.withColumnRenamed(key, f"__right_{key}")
    condition = reduce(lambda a, b: a & b,
                       [left[k].eqNullSafe(renamed[f"__right_{k}"]) for k in keys])
    joined = left.join(renamed, condition, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    return joined.drop(*[f"__right_{k}" for k in keys])
