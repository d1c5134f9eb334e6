"""Mixing of sources to target weights by balanced sampling with the cube method."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tillroll.session import checkpoint_root


def word_count(column: str) -> Column:
    """Number of words of a text, split at ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def fill_targets(sizes: dict[str | None, int], weights: dict[str | None, float],
                 total: float, max_repeats: float = 3.0) -> dict[str | None, float]:
    """Share ``total`` among sources by weight, none above ``max_repeats`` times its size.

    What a full source cannot take is shared again among the others by weight.
    """
    targets = dict.fromkeys(sizes, 0.0)
    open_, left = set(sizes), float(total)
    while open_:
        unit = left / sum(weights[s] for s in open_) if left > 0 else 0.0
        full = {s for s in open_ if unit * weights[s] > max_repeats * sizes[s]}
        for source in full or open_:
            targets[source] = float(max_repeats * sizes[source]) if source in full else unit * weights[source]
        left -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()
    return targets


def flight(chance: np.ndarray, size: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Move fractional inclusion chances to 0 or 1 while both totals stay as they are.

    The totals are the number of units and their size.  Three open units have
    one line along which neither total changes; chances move along it until
    one of the units is decided.  Which way is drawn (``draws`` has a number from 0
    to 1 for each unit) so that every unit is included as often as its chance says.
    At most two units stay open.
    """
    chance, open_ = chance.tolist(), []
    sizes, draws = size.tolist(), draws.tolist()
    for unit, value in enumerate(chance):
        if not 0 < value < 1:
            continue
        open_.append(unit)
        if len(open_) < 3:
            continue
        a, b, c = (sizes[i] for i in open_)
        step = [b - c, c - a, a - b] if not a == b == c else [1.0, -1.0, 0.0]
        ahead, back = (min(((1 if way * s > 0 else 0) - chance[i]) / (way * s)
                           for i, s in zip(open_, step) if s) for way in (1, -1))
        moved = ahead if draws[unit] * (ahead + back) < back else -back
        for i, s in zip(open_, step):
            chance[i] += moved * s
            if chance[i] < 1e-9 or chance[i] > 1 - 1e-9:
                chance[i] = round(chance[i])
        open_ = [i for i in open_ if 0 < chance[i] < 1]
    return np.array(chance)


def land(chance: np.ndarray, size: np.ndarray, free: np.ndarray) -> np.ndarray:
    """Decide the few units left open so that the total size departs least from its target.

    What still departs is made up by exchanging one taken unit for one that is
    left, both ``free`` (not certain from the start), so the count stays.
    """
    open_ = np.flatnonzero((chance > 0) & (chance < 1))
    goal, count = chance @ size, chance[open_].sum()
    rest = goal - chance[open_] @ size[open_]
    options = map(np.array, product((0.0, 1.0), repeat=len(open_)))
    chance[open_] = min(options, key=lambda taken: (
        abs(taken.sum() - count) >= 1, abs(rest + taken @ size[open_] - goal))) if len(open_) else []
    inside, outside = np.flatnonzero(free & (chance == 1)), np.flatnonzero(free & (chance == 0))
    excess = chance @ size - goal
    if excess and len(inside) and len(outside):
        outside = outside[np.argsort(size[outside], kind="stable")]
        near = np.searchsorted(size[outside], size[inside] - excess)
        pairs = np.concatenate([np.stack([inside, outside[np.clip(near - i, 0, len(outside) - 1)]])
                                for i in (0, 1)], axis=1)
        off = np.abs(excess - size[pairs[0]] + size[pairs[1]])
        if off.min() < abs(excess):
            give, take = pairs[:, off.argmin()]
            chance[give], chance[take] = 0.0, 1.0
    return chance


def balance(units: DataFrame, seed: int = 0, block: int = 4096) -> DataFrame:
    """Decide every unit of ``units`` so that each source keeps its totals.

    ``units`` has a unique ``unit``, a ``source`` number, a ``size`` and a
    ``chance`` between 0 and 1; returned is ``unit`` with ``taken`` (0 or 1).
    Flights run in blocks of about ``block`` units, so a large source is spread
    over many tasks.  The two or fewer units that each block leaves open are
    dealt into new blocks and fly again, until every source fits one block;
    there the last units land (see :func:`land`).  ``seed`` deals the blocks and
    draws which way chances move.
    """
    def fly(last: bool, turn: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for units, sizes, chances in zip(*(c.to_pylist() for c in batch.columns[:3])):
                    order = np.lexsort((units, sizes))
                    start, size = np.array(chances)[order], np.array(sizes, float)[order]
                    names = np.array(units)[order]
                    draw = np.random.default_rng([seed, turn, *names[:1].view(np.uint32)])
                    moved = flight(start, size, draw.random(len(size)))
                    if last:
                        moved = land(moved, size, (start > 0) & (start < 1))
                    yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(moved)],
                                                     ["unit", "moved"])
        return run

    decided, open_ = None, units
    for turn in count():
        most = open_.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        blocks = -(-most // block) or 1
        gathered = open_.withColumn("block", F.pmod(F.xxhash64("unit", F.lit(seed), F.lit(blocks)), F.lit(blocks))) \
            .groupBy("source", "block") \
            .agg(*(F.collect_list(c).alias(c) for c in ("unit", "size", "chance"))) \
            .select("unit", "size", "chance")
        moved = gathered.mapInArrow(fly(blocks == 1, turn), "unit bigint, moved double").checkpoint()
        whole = moved.where("moved in (0, 1)").select("unit", F.col("moved").cast("int").alias("taken"))
        decided = whole if decided is None else decided.union(whole)
        if blocks == 1:
            return decided
        open_ = open_.join(moved.where("moved > 0 and moved < 1"), "unit") \
            .select("unit", "source", "size", F.col("moved").alias("chance")).checkpoint()


def mix_sources(docs: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0), share: float = 1.0,
                max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """How often to take each document so that every source meets its target size.

    ``docs`` has ``doc_id``, ``source`` and ``size``.  Sources in order of code
    points, null last, weigh ``cycle`` in turn and share ``share`` of all sizes
    (see :func:`fill_targets`).  Each document is taken as many whole times as
    its source's target holds the source, and once more if the cube method
    chooses it, so at most ``max_repeats`` times.

    Returns one row per distinct document with ``unit``, ``doc_id``, ``source``, ``size``,
    ``rows`` (how many equal rows it stands for), ``source_size``, ``target``
    and ``times``.  Rows with equal id, source and size count as one unit that
    is taken or left together; empty documents count as documents of size 0.
    An empty table gives no rows.  Equal input gives equal results.
    """
    checkpoint_root(docs.sparkSession)
    units = docs.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows"))
    # The hash of a unit's key serves as its number; two units with equal hashes share a decision.
    units = units.withColumn("unit", _unit("source", "size")) \
        .checkpoint()
    totals = {row["source"]: int(row["size"] or 0) for row in
              units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("size")).collect()}
    names = sorted(totals, key=lambda name: (name is None, name or ""))
    weights = {name: cycle[i % len(cycle)] for i, name in enumerate(names)}
    targets = fill_targets(totals, weights, share * sum(totals.values()), max_repeats)
    table = docs.sparkSession.createDataFrame(
        [(i, name, totals[name], targets[name], min(targets[name] / totals[name], float(max_repeats))
          if totals[name] else 0.0) for i, name in enumerate(names)],
        "number int, source_name string, source_size bigint, target double, ratio double")
    units = units.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("source_name")))
    open_ = units.groupBy("unit").agg(
        F.first("number").alias("source"), F.sum(F.col("size") * F.col("rows")).alias("size"),
        F.first(F.col("ratio") % 1).alias("chance"))
    taken = balance(open_, seed)
    return units.join(taken, "unit").select(
        "unit", "doc_id", "source", "size", "rows", "source_size", "target",
        (F.floor("ratio") + F.col("taken")).alias("times"))


def _unit(source: str, size: str | Column) -> Column:
    return F.xxhash64("doc_id", source, size, F.col(source).isNull())


def take_mix(docs: DataFrame, text_column: str = "text", **mix) -> DataFrame:
    """The rows of ``docs`` that the mix takes, columns unchanged, each as often as it is taken."""
    sizes = docs.select("doc_id", "source", word_count(text_column).alias("size"))
    taken = mix_sources(sizes, **mix).where("times > 0").select("unit", "times").dropDuplicates(["unit"])
    return docs.select(F.struct("*").alias("doc"), _unit("source", word_count(text_column)).alias("unit")) \
        .join(taken, "unit").select("doc", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))) \
        .select("doc.*")
