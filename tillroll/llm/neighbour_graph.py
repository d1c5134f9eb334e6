"""Near-duplicate vectors from a neighbour graph refined by NN-descent."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.vectors import comparable, matrix
from tillroll.session import checkpoint_root

EDGE = "a bigint, b bigint, score double, outer boolean"
LEAF = 128  # vectors compared with each other in a leaf of a starting tree


def _edges(nodes: np.ndarray, groups: np.ndarray, scores: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` best partners of each node in other groups, and as many in its own, within one square of scores."""
    np.fill_diagonal(scores, -2)
    k, same, found = min(k, len(nodes) - 1), groups[:, None] == groups, []
    for outer in (True, False) if same.sum() > len(nodes) else (True,):
        own = np.where(same == outer, -2, scores)
        best = np.argpartition(-own, k - 1, axis=1)[:, :k]
        a, b = np.repeat(np.arange(len(nodes)), k), best.ravel()
        there = own[a, b] > -2
        found.append((nodes[a[there]], nodes[b[there]], own[a[there], b[there]], np.full(there.sum(), outer)))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                      ["a", "b", "score", "outer"])


def _compare_sets(sets: DataFrame, k: int) -> DataFrame:
    """Best partners within each set (columns ``nodes``, ``groups`` and ``vectors``, one row a set)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch.column("nodes").offsets.to_numpy()
            nodes, groups = (batch.column(c).values.to_numpy() for c in ("nodes", "groups"))
            rows = matrix(batch.column("vectors").values)
            found = [_edges(nodes[a:b], groups[a:b], rows[a:b] @ rows[a:b].T, k)
                     for a, b in zip(ends, ends[1:]) if b - a > 1]
            if found:
                yield pa.Table.from_batches(found).combine_chunks().to_batches()[0]

    return sets.select("nodes", "groups", "vectors").mapInArrow(compare, EDGE)


def _start(nodes: DataFrame, count: int, k: int, trees: int, seed: int) -> DataFrame:
    """First edges: vectors on the same side of random planes are compared with each other."""
    depth = max(0, math.ceil(math.log2(max(count, 1) / LEAF)))

    def sort_into(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"))
            for tree in range(trees if len(rows) else 0):
                planes = np.random.default_rng([seed, tree]).standard_normal((rows.shape[1], depth))
                leaf = ((rows @ planes > 0) @ (1 << np.arange(depth, dtype=np.int64))).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.full(len(rows), tree, np.int32)), pa.array(leaf)],
                    [*batch.schema.names, "tree", "leaf"])

    leaves = nodes.select("node", "group", "vector").mapInArrow(
        sort_into, f"node bigint, group bigint, vector {dict(nodes.dtypes)['vector']}, tree int, leaf bigint")
    # Leaves of many alike vectors are split at random, in another way for each tree.
    sizes = leaves.groupBy("tree", "leaf").count()
    part = F.pmod(F.xxhash64("node", "tree", F.lit(seed)), F.ceil(F.col("count") / (2 * LEAF)))
    return _compare_sets(leaves.join(sizes, ["tree", "leaf"]).groupBy("tree", "leaf", part).agg(
        *(F.collect_list(c).alias(f"{c}s") for c in ("node", "group", "vector"))), k)


def _keep_best(edges: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("a", "outer").orderBy(F.desc("score"), "b")
    return edges.groupBy("a", "b", "outer").agg(F.max("score").alias("score")) \
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select("a", "b", "score", "outer")


def _refine(graph: DataFrame, nodes: DataFrame, k: int, turn: int) -> DataFrame:
    """One step of NN-descent: the neighbours of each node are compared with each other."""
    both = graph.select("a", "b", "outer").union(graph.select("b", "a", "outer")).distinct()
    # A popular node passes on a share of its neighbours, a different one in each step.
    order = Window.partitionBy("a", "outer").orderBy(F.xxhash64("a", "b", F.lit(turn)), "b")
    hoods = both.withColumn("place", F.row_number().over(order)).where(F.col("place") <= 2 * k) \
        .join(nodes.select(F.col("node").alias("b"), "group", "vector"), "b") \
        .groupBy("a").agg(F.collect_list("b").alias("nodes"), F.collect_list("group").alias("groups"),
                          F.collect_list("vector").alias("vectors"))
    return _keep_best(graph.union(_compare_sets(hoods, 3)), k)


def _regroup(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """The edges, told anew whether they leave their group."""
    group = lambda end: nodes.select(F.col("node").alias(end), F.col("group").alias(f"group_{end}"))
    return graph.join(group("a"), "a").join(group("b"), "b") \
        .select("a", "b", "score", (F.col("group_a") != F.col("group_b")).alias("outer"))


def _links(graph: DataFrame, threshold: float) -> DataFrame:
    """Links between different groups."""
    return graph.where(F.col("outer") & (F.col("score") >= threshold)).select("a", "b")


def _count_links(members: DataFrame, threshold: float, tile: int) -> DataFrame:
    """Links of every node with the others of its component, compared in full in tiles."""
    sizes = members.groupBy("component").count()
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("count") / tile))
    tiles = members.join(sizes, "component").groupBy("component", part.alias("part")).agg(
        *(F.collect_list(c).alias(c) for c in ("node", "copies", "vector")))
    pairs = tiles.join(tiles.select("component", F.col("node").alias("others"), F.col("copies").alias("weight"),
                                    F.col("vector").alias("near")), "component") \
        .select("node", "vector", "others", "weight", "near")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for nodes, vectors, others, weight, near in zip(*batch.columns):
                nodes, others = nodes.values.to_numpy(), others.values.to_numpy()
                linked = (matrix(vectors.values) @ matrix(near.values).T >= threshold) & (nodes[:, None] != others)
                out.append((nodes, linked @ weight.values.to_numpy()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["node", "links"])

    return pairs.mapInArrow(count, "node bigint, links bigint").groupBy("node").agg(F.sum("links").alias("links"))


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, k: int = 10, trees: int = 6,
                    recall: float = 0.99, audit: int = 1000, tile: int = 1024, seed: int = 0) -> DataFrame:
    """Links and groups of vectors whose cosine is ``threshold`` or more.

    ``vectors`` has ``vec_id`` and ``embedding``; returned is a row for each of
    its rows: ``id``, ``n_links`` (other vectors linked with it) and
    ``component`` (smallest id reachable over links, its own included).  Rows
    without a direction (see :func:`~tillroll.llm.vectors.comparable`) link
    with nothing; equal vectors are one node with a number of copies.

    Every node starts with the ``k`` best partners found beside random planes.
    Steps of NN-descent then compare neighbours of neighbours until a step
    gives no further node its first link.  Edges below the threshold only guide this
    search and go.  A list of ``k`` partners cannot hold the links of a node in
    a large group, so linked nodes become one group and the search is repeated
    with room for ``k`` partners outside the own group, until no list is full of
    links.  At last the links of ``audit`` nodes are found by comparing them
    with all.  Missed ones are added, and while fewer than ``recall`` were held,
    on average over these nodes or over their groups, the search goes on from
    new planes and other nodes are audited.  Each group is compared in full, in
    tiles of ``tile`` vectors, to count its links.
    """
    checkpoint_root(vectors.sparkSession)
    rows = comparable(vectors).withColumn("node", F.xxhash64("vector")).checkpoint()
    nodes = rows.groupBy("node").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"),
                                     F.min("id").alias("first")).withColumn("group", F.col("node")).checkpoint()
    count, graph, found, turn = nodes.count(), None, None, 0

    def join_groups(links: DataFrame) -> tuple[DataFrame, DataFrame]:
        known = links if found is None else links.union(found.select("node", "component"))
        joined = connected_components(known).checkpoint()
        return joined, nodes.drop("group").join(joined, "node", "left") \
            .withColumn("group", F.coalesce("component", "node")).drop("component").checkpoint()

    while True:
        edges = _start(nodes, count, k, trees, seed + turn)
        graph = _keep_best(edges if graph is None else edges.union(_regroup(graph, nodes)), k).checkpoint()
        linked, before = _links(graph, threshold).select("a").distinct().count(), -1
        while linked > before:
            turn += 1
            graph = _refine(graph, nodes, k, turn).checkpoint()
            linked, before = _links(graph, threshold).select("a").distinct().count(), linked
        links = _links(graph, threshold)
        found, nodes = join_groups(links)
        if not links.groupBy("a").count().where(F.col("count") >= k).isEmpty():
            continue
        held, missed = _audit(nodes, threshold, audit, turn)
        if not missed.isEmpty():
            found, nodes = join_groups(missed)
        if held >= recall:
            break
    members = nodes.join(found, "node")
    links = _count_links(members, threshold, tile)
    lowest = nodes.groupBy("group").agg(F.min("first").alias("component"))
    told = nodes.drop("vector").join(lowest, "group").join(links, "node", "left").select(
        "node", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = rows.select("id", "node").join(told, "node").select("id", "n_links", "component")
    ids = vectors.select(F.col("vec_id").cast("bigint").alias("id"))
    alone = ids.groupBy("id").count().join(rows.groupBy("id").agg(F.count("*").alias("compared")), "id", "left") \
        .withColumn("rest", F.col("count") - F.coalesce("compared", F.lit(0))).where("rest > 0") \
        .select("id", F.explode(F.sequence(F.lit(1), F.col("rest"))))
    return linked.union(alone.select("id", F.lit(0), F.col("id")))


def _audit(nodes: DataFrame, threshold: float, audit: int, turn: int) -> tuple[float, DataFrame]:
    """Share of the links of some nodes that lie in one group, and the links between groups.

    The links are found by comparing these nodes with all.  The share is the
    mean over nodes or over groups, whichever is lower, so that neither a large
    group nor many small ones hide what the others miss.
    """
    asked = nodes.orderBy(F.xxhash64("node", F.lit(turn)), "node").limit(audit) \
        .select("node", "group", "vector").toArrow().combine_chunks()
    names, own = asked.column("node").to_numpy(), asked.column("group").to_numpy()
    rows = matrix(asked.column("vector").combine_chunks())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(names) or not batch.num_rows:
                continue
            i, j = np.nonzero((rows @ matrix(batch.column("vector")).T >= threshold)
                              & (names[:, None] != batch.column("node").to_numpy()))
            pairs, n = np.unique(np.stack([i, batch.column("group").to_numpy()[j]]), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (names[pairs[0]], own[pairs[0]], pairs[1], n)],
                                             ["node", "own", "other", "n"])

    true = nodes.select("node", "group", "vector") \
        .mapInArrow(compare, "node bigint, own bigint, other bigint, n bigint").checkpoint()
    inside = F.sum(F.when(F.col("own") == F.col("other"), F.col("n")).otherwise(0))
    each = true.groupBy("node", "own").agg((inside / F.sum("n")).alias("held"))
    by_node = each.agg(F.avg("held")).first()[0]
    by_group = each.groupBy("own").agg(F.avg("held").alias("held")).agg(F.avg("held")).first()[0]
    missed = true.where(F.col("own") != F.col("other")).select(F.col("own").alias("a"), F.col("other").alias("b"))
    return (1.0 if by_node is None else min(by_node, by_group)), missed.distinct()
