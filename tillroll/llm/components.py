"""Connected components of link tables, inside a task and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tillroll.session import checkpoint_root


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect what the given links connect.

    Every node is linked with the smallest node it can reach, so a dense group
    of n nodes gives n - 1 links instead of its n * (n - 1) / 2 pairs.
    """
    nodes, index = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = index[:len(left)], index[len(left):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (jump := new[new]).tobytes() != new.tobytes():
            new = jump
        if (new == root).all():
            break
        root = new
    rest = root != np.arange(len(nodes))
    return nodes[root[rest]], nodes[rest]


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``links`` (columns ``a`` and ``b``).

    Returns ``node`` and ``component``, one row per node that has a link to
    another node.  Alternates two star operations: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Minima
    are partial aggregates, so a node with very many links is not gathered in
    one place.  Each step is saved in the shared checkpoint folder and the loop
    ends when the links stop changing.  Null ends and self-links are ignored.
    """
    checkpoint_root(links.sparkSession)
    a, b = F.col("a"), F.col("b")
    pairs = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")) \
        .distinct().checkpoint()
    state = _digest(pairs)
    while state[0]:
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(a, F.min("b")).alias("low"))
        stars = both.where(b > a).join(lowest, "a").where(b != F.col("low")) \
            .select(b.alias("a"), F.col("low").alias("b")).distinct()
        lowest = stars.groupBy("a").agg(F.min("b").alias("low"))
        pairs = stars.join(lowest, "a").where(b != F.col("low")) \
            .select(b.alias("a"), F.col("low").alias("b")) \
            .union(lowest.select("a", "low")).distinct().checkpoint()
        before, state = state, _digest(pairs)
        if state == before:
            break
    return pairs.select(a.alias("node"), b.alias("component")) \
        .union(pairs.select(b, b)).distinct()


def _digest(pairs: DataFrame) -> tuple:
    """Row count and an order-free checksum of a link table."""
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
