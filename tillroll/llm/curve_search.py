"""Nearest neighbours from windows on several shifted Hilbert curves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from tillroll.llm.vectors import comparable, matrix
from tillroll.session import checkpoint_root

AXES, BITS = 8, 7  # projected coordinates and the bits of each in a curve key
_BLOCK = "part int, curve int, ids array<bigint>, rows binary, query_ids array<bigint>, query_rows binary"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of grid cells (one row of coordinates each)."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):  # undo the turns of the curve, from coarse to fine
        high, low = 1 << bit, (1 << bit) - 1
        for i in range(n):
            turned = (x[i] & high) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def _curve_keys(rows: np.ndarray, curve: int, seed: int) -> np.ndarray:
    """Keys of unit vectors on one curve, which has its own projection and shift."""
    draw = np.random.default_rng([seed, curve])
    axes = draw.standard_normal((rows.shape[1], AXES))
    spread = (rows @ axes / 6 + 0.5 + draw.uniform(-0.1, 0.1, AXES)) * (1 << BITS)
    return hilbert_keys(np.clip(spread, 0, (1 << BITS) - 1), BITS)


def _best(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, ties to smaller ids, without the row ``own``."""
    order = np.round(np.where(ids == own, -np.inf, scores), 12)
    places = np.flatnonzero(order >= np.partition(order, -k)[-k]) if len(order) > k else np.arange(len(order))
    places = places[np.lexsort((ids[places], -order[places]))][:k]
    return places[ids[places] != own]


def _search(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
            k: int) -> pa.RecordBatch:
    scores = queries @ rows.T
    found = [_best(line, ids, own, k) for line, own in zip(scores, query_ids)]
    at = np.concatenate([np.zeros(0, np.int64), *found]).astype(np.int64)
    line = np.repeat(np.arange(len(found)), [len(f) for f in found])
    return pa.RecordBatch.from_arrays(
        [pa.array(query_ids[line]), pa.array(ids[at]), pa.array(scores[line, at])], ["query", "id", "score"])


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc(F.round("score", 12)), "id")
    return found.groupBy("query", "id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: str, k: int = 5, curves: int = 4, recall: float = 0.97,
            part_rows: int = 2048, audit: int = 200, seed: int = 0) -> DataFrame:
    """The ``k`` nearest rows by cosine of each row of ``vectors`` for which ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is SQL over
    ``id``.  Rows are ordered along ``curves`` Hilbert curves through different
    projections and range-partitioned.  A query is compared in full with the
    parts around its own on each curve.  How far that window reaches is
    measured, not guessed: the true neighbours of ``audit`` queries are found by
    comparing them with every row, and the number of curves and the window are
    the cheapest that hold ``recall`` of them.  On data without structure the
    window grows until it spans one whole curve, which is an exact search.

    Returns ``query``, ``rank`` (from 1), ``id`` and ``score``; equal scores
    rank by id.  Rows without a direction take no part (see
    :func:`~tillroll.llm.vectors.comparable`); of rows that share an id, the
    nearest counts.  No rows or no queries give an empty result.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = comparable(vectors).withColumn("asks", F.expr(is_query)).checkpoint()
    count = rows.count()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = matrix(batch.column("vector"))
            for curve in range(curves if len(scaled) else 0):
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.full(len(scaled), curve, np.int32)),
                     pa.array(_curve_keys(scaled, curve, seed))], [*batch.schema.names, "curve", "key"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for batch in batches:
            scaled, ids = matrix(batch.column("vector")), batch.column("id").to_numpy()
            asks, curve = batch.column("asks").to_numpy(zero_copy_only=False), batch.column("curve").to_numpy()
            packs = [at for c in np.unique(curve) for own in [np.flatnonzero(curve == c)]
                     for at in np.split(own, range(part_rows, len(own), part_rows))]
            yield pa.RecordBatch.from_pylist([
                {"part": part, "curve": curve[at[0]], "ids": ids[at], "rows": scaled[at].tobytes(),
                 "query_ids": ids[at][asks[at]], "query_rows": scaled[at][asks[at]].tobytes()}
                for at in packs], pa.schema([
                    ("part", pa.int32()), ("curve", pa.int32()), ("ids", pa.list_(pa.int64())),
                    ("rows", pa.binary()), ("query_ids", pa.list_(pa.int64())), ("query_rows", pa.binary())]))

    parts = -(-count * curves // part_rows) or 1
    blocks = rows.mapInArrow(place, f"id bigint, vector {dict(rows.dtypes)['vector']}, asks boolean, curve int, key bigint") \
        .repartitionByRange(parts, "curve", "key").mapInArrow(pack, _BLOCK).checkpoint()
    found_type = "query bigint, id bigint, score double"

    # Where do the true neighbours of some queries lie?
    asked = rows.where("asks").orderBy(F.xxhash64("id"), "id").limit(audit).toArrow()
    asked_rows, asked_ids = matrix(asked.column("vector").combine_chunks()), asked.column("id").to_numpy()

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, packed in zip(batch.column("ids"), batch.column("rows")):
                ids = ids.values.to_numpy()
                yield _search(asked_rows, asked_ids, np.frombuffer(packed.as_py()).reshape(len(ids), -1), ids, k)

    places = blocks.select("part", "curve", F.explode("ids").alias("id"))
    if not len(asked_ids):
        return spark.createDataFrame([], "query bigint, rank int, id bigint, score double")
    truth = _top(blocks.where("curve = 0").select("ids", "rows").mapInArrow(compare_all, found_type), k)
    apart = truth.join(places, "id").join(
        places.select(F.col("id").alias("query"), "curve", F.col("part").alias("home")), ["query", "curve"]) \
        .groupBy("query", "id", "curve").agg(F.min(F.abs(F.col("part") - F.col("home"))).alias("apart")) \
        .groupBy("curve", "query", "id").agg(F.min("apart").alias("apart")).toPandas()
    used, reach = _window(apart, curves, recall)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, queries, ids, packed in zip(*batch.columns):
                ids, query_ids = ids.values.to_numpy(), query_ids.values.to_numpy()
                yield _search(np.frombuffer(queries.as_py()).reshape(len(query_ids), -1), query_ids,
                              np.frombuffer(packed.as_py()).reshape(len(ids), -1), ids, k)

    windows = blocks.where((F.col("curve") < used) & (F.size("query_ids") > 0)) \
        .select("query_ids", "query_rows", "curve",
                F.explode(F.sequence(F.col("part") - reach, F.col("part") + reach)).alias("part"))
    pairs = windows.join(blocks.select("part", "curve", "ids", "rows"), ["part", "curve"]) \
        .select("query_ids", "query_rows", "ids", "rows")
    return _top(pairs.mapInArrow(compare, found_type), k).select("query", "rank", "id", "score")


def _window(apart, curves: int, recall: float) -> tuple[int, int]:
    """Cheapest number of curves and reach, in parts, that hold ``recall`` of the neighbours."""
    if apart.empty:
        return 1, 0
    options = []
    for used in range(1, curves + 1):
        nearest_part = apart[apart["curve"] < used].groupby(["query", "id"])["apart"].min()
        reach = int(np.quantile(nearest_part, recall, method="higher"))
        options.append((used * (2 * reach + 1), used, reach))
    return min(options)[1:]
