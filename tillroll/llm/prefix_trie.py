"""Trie of conversation beginnings, with subtree totals from a ranked Euler tour."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tillroll.session import checkpoint_root

CHUNK = 1 << 20  # arcs that a task joins into pieces of the tour at a time
ID_BLOCK = 1 << 16  # conversation ids written side by side before they are digested
_SUMS = ("position", "leaves", "saved")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each conversation's beginnings: depth, two 64-bit keys, those one turn shorter, length of the last text."""
    text = F.coalesce("text", F.lit(""))
    said = F.sha2(F.concat_ws("\0", F.sha2(F.coalesce("role", F.lit("")), 256), text), 256)
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), "turn", F.unhex(said).alias("said"), F.length(text).alias("length"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "said")
    rows = rows.withColumn("depth", F.row_number().over(order).cast("bigint")) \
        .withColumn("last", F.lead("depth").over(order).isNull())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for key, seed in (("a", 1), ("b", 2)):
        own = F.xxhash64(F.lit(seed), "depth", "said")
        rows = rows.withColumn(key, F.bit_xor(own).over(so_far)) \
            .withColumn(f"parent_{key}", F.col(key).bitwiseXOR(own))
    return rows.drop("turn", "said")


def _ends(prefixes: DataFrame, turnless: DataFrame) -> DataFrame:
    """SHA-256 of the ids, in order, of the conversations that end at each node.

    Ids are joined in blocks, and each node's blocks run through its digest one
    by one, so a node at which very many conversations end is never held whole.
    """
    ids = prefixes.where("last").select("depth", "a", "b", "conv_id").union(
        turnless.select(F.lit(0).cast("bigint"), F.lit(0).cast("bigint"), F.lit(0).cast("bigint"), "conv_id"))
    blocks = ids.groupBy("depth", "a", "b", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")) \
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, found = None, None, []
        for batch in batches:
            for *own, ids in zip(*(batch.column(name).to_pylist() for name in ("depth", "a", "b", "ids"))):
                if own == node:
                    state.update(b",")
                else:
                    if node:
                        found.append((*node, state.hexdigest()))
                    node, state = own, hashlib.sha256()
                state.update(ids.encode())
            yield _batch(found, ("depth", "a", "b"), ("ends_sha256",))
            found = []
        if node:
            yield _batch([(*node, state.hexdigest())], ("depth", "a", "b"), ("ends_sha256",))

    return blocks.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "block") \
        .mapInArrow(digests, "depth long, a long, b long, ends_sha256 string")


def _batch(rows: list[tuple], numbers: tuple, texts: tuple) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * (len(numbers) + len(texts))
    kinds = [pa.int64()] * len(numbers) + [pa.string()] * len(texts)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[*numbers, *texts])


def _nodes(prefixes: DataFrame, turnless: DataFrame) -> DataFrame:
    """Distinct beginnings, numbered so that neighbouring conversations have neighbouring numbers."""
    zero = F.lit(0).cast("bigint")
    everyone = prefixes.where("depth = 1").select("conv_id").union(turnless)
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0") \
        .select(zero.alias("depth"), zero.alias("a"), zero.alias("b"), "conv_id", "n_convs",
                zero.alias("parent_a"), zero.alias("parent_b"), zero.alias("length"))
    rest = prefixes.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("parent_a").alias("parent_a"),
        F.min("parent_b").alias("parent_b"), F.min("length").cast("bigint").alias("length"))
    numbered = root.union(rest).repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth") \
        .withColumn("node", F.monotonically_increasing_id()).checkpoint()
    parents = numbered.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"),
                              F.col("b").alias("parent_b"), F.col("node").alias("parent"),
                              F.col("conv_id").alias("parent_conv_id"))
    return numbered.join(parents, ["depth", "parent_a", "parent_b"], "left").drop("parent_a", "parent_b").checkpoint()


def _next_siblings(nodes: DataFrame) -> DataFrame:
    """``node`` and the next node with the same parent.

    A parent may have a large share of all nodes as children, so they are
    ordered within the parts that the nodes were numbered in, and the parts then
    linked by their first children.
    """
    children = nodes.where("parent is not null").select("parent", "node", F.shiftright("node", 33).alias("part"))
    inside = children.withColumn("after", F.lead("node").over(Window.partitionBy("parent", "part").orderBy("node")))
    parts = children.groupBy("parent", "part").agg(F.min("node").alias("first"))
    later = parts.withColumn("later", F.lead("first").over(Window.partitionBy("parent").orderBy("part")))
    return inside.join(later, ["parent", "part"]).select("node", F.coalesce("after", "later").alias("sibling"))


def _tour(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """Arcs of the Euler tour: ``arc`` 2n enters node n and 2n+1 leaves it; ``next`` follows it."""
    rows = nodes.join(children, "node", "left").join(_next_siblings(nodes), "node", "left")
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    none = F.lit(0).cast("bigint")
    arcs = F.array(
        F.struct(enter.alias("arc"), F.coalesce(F.col("first_child") * 2, leave).alias("next"),
                 F.when(F.col("first_child").isNull(), 1).otherwise(0).cast("bigint").alias("leaves"),
                 ((F.col("n_convs") - 1) * F.col("length")).alias("saved")),
        F.struct(leave.alias("arc"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1, F.lit(-1)).alias("next"),
                 none.alias("leaves"), none.alias("saved")))
    return rows.select(F.shiftright("node", 33).alias("part"), F.inline(arcs))


def _join_pieces(arc: np.ndarray, following: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join arcs whose next arc is among them.

    Returns, for each of the arcs (given in order of their numbers), the first
    arc of its piece, the weights of the piece up to and including the arc, and
    whether the piece ends with it.
    """
    at = np.minimum(np.searchsorted(arc, following), len(arc) - 1)
    joined = arc[at] == following
    head, before = np.arange(len(arc)), np.zeros_like(weights)
    head[at[joined]] = np.flatnonzero(joined)
    before[at[joined]] = weights[joined]
    while (head[head] != head).any():
        before = before + before[head]
        head = head[head]
    return arc[head], before + weights, ~joined


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0

    def join() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).sort_by("arc")
        arc, following, leaves, saved = (
            table.column(name).to_numpy() for name in ("arc", "next", "leaves", "saved"))
        head, upto, last = _join_pieces(arc, following, np.stack([np.ones_like(arc), leaves, saved], 1))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (arc, head, following, *upto.T, last)],
                                          names=["arc", "head", "next", *_SUMS, "last"])

    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= CHUNK:
            yield join()
            held, rows = [], 0
    if rows:
        yield join()


def rank_tour(arcs: DataFrame) -> DataFrame:
    """Rank a linked list and sum its weights.

    ``arcs`` has ``arc``, ``next`` (-1 at the end), ``leaves``, ``saved`` and
    ``part``, which should be equal for arcs that are likely to follow each
    other.  Returns ``arc``, its ``position`` (from 1), and ``leaves`` and
    ``saved`` summed over all arcs up to and including it.

    Each task first joins the arcs that it holds into pieces.  The pieces are
    ranked by pointer jumping: each adds the total of the piece that it points
    to and takes over its pointer, so the distance covered doubles every time.
    """
    checkpoint_root(arcs.sparkSession)
    pieces = arcs.repartition("part").select("arc", "next", "leaves", "saved").mapInArrow(
        _pieces, "arc long, head long, next long, position long, leaves long, saved long, last boolean").checkpoint()
    jumps = pieces.where("last").select("head", F.expr("nullif(next, -1)").alias("to"), *_SUMS).checkpoint()
    total = jumps.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in _SUMS)).first()
    while not jumps.where("to is not null").isEmpty():
        further = jumps.select(F.col("head").alias("to"), F.col("to").alias("beyond"),
                               *(F.col(name).alias(f"more_{name}") for name in _SUMS))
        jumps = jumps.join(further, "to", "left").select("head", F.col("beyond").alias("to"), *(
            (F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).alias(name) for name in _SUMS)).checkpoint()
    before = jumps.select("head", *((F.lit(all_of) - F.col(name)).alias(f"before_{name}")
                                    for name, all_of in zip(_SUMS, total)))
    return pieces.join(before, "head").select(
        "arc", *((F.col(name) + F.col(f"before_{name}")).alias(name) for name in _SUMS))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, with what sharing it saves.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A node of depth
    d stands for the conversations that share their first d turns (role and
    text); the root, of depth 0, for all.  ``conversations`` may list further
    ``conv_id``s that have no turns; they belong to the root alone.

    Returns per node ``conv_id`` (its smallest conversation), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes below it or itself), ``saved_tokens`` (code
    points that needn't be processed again, over the whole subtree),
    ``ends_sha256`` (digest of the ids, in order and joined by commas, of the
    conversations that end there) and ``enters`` and ``leaves`` (positions in
    the Euler tour: a node's subtree is entered between them).

    Turns are taken by number, null first, those with equal numbers in order of
    a digest of what is said, so repeated rows are turns of their own.  Null
    roles and texts are empty; rows without a conversation are left out; other
    columns are ignored; without conversations there is no node.  The turns of
    one conversation are sorted in one task, without their texts.
    """
    checkpoint_root(turns.sparkSession)
    prefixes = _prefixes(turns).checkpoint()
    talked = prefixes.where("depth = 1").select("conv_id")
    turnless = talked.limit(0) if conversations is None else conversations.select(
        F.col("conv_id").cast("bigint")).where("conv_id is not null").distinct().join(talked, "conv_id", "left_anti")
    nodes = _nodes(prefixes, turnless)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")) \
        .agg(F.count("*").alias("n_children"), F.min("node").alias("first_child"))
    ranked = rank_tour(_tour(nodes, children)).groupBy(F.shiftright("arc", 1).alias("node")).agg(
        *(function(name).alias(f"{when}_{name}") for name in _SUMS
          for when, function in (("enter", F.min), ("exit", F.max))))  # none of the sums ever falls
    count = F.coalesce("n_children", F.lit(0)).cast("bigint")
    saved = (F.col("n_convs") - 1) * F.col("length")
    return nodes.join(children, "node", "left").join(ranked, "node") \
        .join(_ends(prefixes, turnless), ["depth", "a", "b"], "left").select(
            "conv_id", "depth", "parent_conv_id", "n_convs", count.alias("n_children"),
            (F.col("exit_leaves") - F.col("enter_leaves") + (count == 0).cast("bigint")).alias("n_leaves"),
            (F.col("exit_saved") - F.col("enter_saved") + saved).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
            F.col("enter_position").alias("enters"), F.col("exit_position").alias("leaves"))
