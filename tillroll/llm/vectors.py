"""Vector columns: which rows can be compared, and their cosines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def comparable(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` of the rows that have a direction.

    Single-precision vectors stay so, which halves what is shuffled; all others
    become doubles.

    Null, zero and empty vectors, those with null or non-finite components, and
    rows without an id are left out, as are vectors that don't have the most
    common length.
    """
    kind = "array<float>" if dict(vectors.dtypes)[vector_column] == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"),
                          F.col(vector_column).cast(kind).alias("vector")) \
        .where("id is not null and forall(vector, x -> x is not null and abs(x) < double('infinity') "
               "and not isnan(x)) and exists(vector, x -> x != 0)")
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column as rows of one array, scaled to length 1."""
    if not len(column):
        return np.zeros((0, 0))
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
