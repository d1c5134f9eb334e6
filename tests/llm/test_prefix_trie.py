"""Prefix tries of small made-up conversations, against a plain walk over all beginnings."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tillroll.llm import prefix_trie

TURN = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(conversations):
    """Rows of the trie by smallest conversation and depth."""
    members, children = defaultdict(list), defaultdict(set)
    for name in sorted(conversations):
        said = tuple(conversations[name])
        for depth in range(len(said) + 1):
            members[said[:depth]].append(name)
            if depth:
                children[said[:depth - 1]].add(said[:depth])

    def below(node):
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        own = [below(child) for child in children[node]]
        return sum(leaves for leaves, _ in own) or 1, saved + sum(s for _, s in own)

    return {(own[0], len(node)): (
        members[node[:-1]][0] if node else None, len(own), len(children[node]), *below(node),
        hashlib.sha256(",".join(str(c) for c in own if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node, own in members.items()}


def check(found, conversations):
    got = {(row.conv_id, row.depth): tuple(row)[2:8] for row in found}
    assert len(found) == len(got) and got == plain_trie(conversations)
    # The tour enters and leaves every node once, and a child inside its parent.
    assert sorted(at for row in found for at in (row.enters, row.leaves)) == list(range(1, 2 * len(found) + 1))


@pytest.fixture(scope="module")
def talks():
    draw = random.Random(5)
    talks = {i: [(draw.choice("ab"), draw.choice(["", "é", "long text", "x"])) for _ in range(draw.randrange(1, 6))]
             for i in range(300)}
    talks |= {i: talks[7] for i in range(1000, 1400)}  # copies
    talks |= {i + 2**40: [("", f"own start {i}")] for i in range(500)}  # one parent with many children
    talks[-4] = talks[5][:1] * 60
    return talks


def test_trie_equals_a_plain_walk(spark, monkeypatch, talks):
    monkeypatch.setattr(prefix_trie, "ID_BLOCK", 50)
    monkeypatch.setattr(prefix_trie, "CHUNK", 100)
    rows = [(i, turn, role or None, text or None, "x") for i, said in talks.items() for turn, (role, text) in enumerate(said)]
    random.Random(6).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "a", "nobody's", "x")], TURN).repartition(5)
    more = spark.createDataFrame([(i, "x") for i in (5, -9, -9, 3000, None)], "conv_id long, text string")
    check(prefix_trie.build_trie(turns, more).collect(), talks | {-9: [], 3000: []})


def test_null_and_repeated_turns(spark):
    rows = [(1, 0, "a", "second", ""), (1, None, "a", "first", ""), (1, 0, "a", "second", ""), (2, None, "a", "first", "")]
    first, second = ("a", "first"), ("a", "second")
    check(prefix_trie.build_trie(spark.createDataFrame(rows, TURN)).collect(), {1: [first, second, second], 2: [first]})


def test_no_conversations_and_none_with_turns(spark):
    turns = spark.createDataFrame([], TURN)
    assert prefix_trie.build_trie(turns).count() == 0
    check(prefix_trie.build_trie(turns, spark.range(3).toDF("conv_id")).collect(), {0: [], 1: [], 2: []})


def test_ranks_do_not_depend_on_where_arcs_lie(spark):
    order = np.random.default_rng(1).permutation(400).tolist()
    arcs = [(arc, after, 1, arc, place % 37) for place, (arc, after) in enumerate(zip(order, [*order[1:], -1]))]
    found = prefix_trie.rank_tour(spark.createDataFrame(arcs, "arc long, next long, leaves long, saved long, part long"))
    assert {row.arc: (row.position, row.leaves, row.saved) for row in found.collect()} == {
        arc: (at + 1, at + 1, sum(order[:at + 1])) for at, arc in enumerate(order)}
