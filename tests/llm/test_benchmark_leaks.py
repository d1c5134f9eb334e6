"""Benchmark passages in small made-up documents, against a plain search."""

import random
import re

import pytest

from tillroll.llm import benchmark_leaks

ITEM, DOC = "item_id long, text string, doc_id string", "doc_id long, text string, items string, n_words string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain_search(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        said = words(item)
        for at in range(max(1, len(said) - window + 1) if said else 0):
            run = said[at:at + window]
            for start in range(len(own) - len(run) + 1):
                if own[start:start + len(run)] == run:
                    hit |= set(range(start, start + len(run)))
                    found |= {str(name)} - {"None"}
    return len(own), len(hit), sorted(found)


@pytest.fixture(scope="module")
def made_up():
    draw = random.Random(3)
    vocabulary = ["Été", "the", "x1", "ÀB", "of", "naïve", "q", "Zoo", "漢字", "and", "ﬁn", "İx"]
    text = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "\n", " - "]) for _ in range(n))
    items = [(i, text(draw.choice([14, 25, 40]))) for i in range(30)]
    items += [(30, "Only Four words, here"), (30, "an answer of id 30 " + text(12)), (31, None), (32, "?!"), (33, ""),
              (None, "nameless item"), (3, items[3][1])]
    docs = []
    for i in range(60):
        cut = items[draw.randrange(30)][1].upper() if i % 3 == 0 else items[draw.randrange(30)][1]
        docs.append((i, text(30) + " " + cut[draw.randrange(20):] + " " + text(20)))
    docs += [(60, None), (61, ""), (62, "only four; WORDS here"), (63, "... nameless\titem ONLY four words here"),
             (64, text(20_000) + items[5][1]), (None, items[7][1]), docs[0], docs[0]]
    return items, docs


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 500])
def test_leaks_equal_a_plain_search(spark, monkeypatch, made_up, automaton_bytes):
    items, docs = made_up
    monkeypatch.setattr(benchmark_leaks, "AUTOMATON_BYTES", automaton_bytes)
    found = benchmark_leaks.find_leaks(
        spark.createDataFrame([(i, text, "clashing") for i, text in docs], "doc_id long, text string, items string"),
        spark.createDataFrame([(i, text, "clashing") for i, text in items], ITEM)).collect()
    key = lambda row: (row[0] is None, row[0] or 0)
    assert len(found) == len(docs)
    for row, (name, text) in zip(sorted(found, key=key), sorted(docs, key=key)):
        assert (row.doc_id, row.n_words, row.n_hit, row.items) == (name, *plain_search(text, items))
        # The passages, cut from the original text, hold exactly the words that were hit.
        cut = [word for start, end in row.passages for word in words(text[start:end])]
        assert len(cut) == row.n_hit and all(a.end < b.start for a, b in zip(row.passages, row.passages[1:]))


def test_empty_tables_and_a_benchmark_too_large_to_send(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "some words", "", "")], DOC)
    items = spark.createDataFrame([(1, "some words", "")], ITEM)
    assert benchmark_leaks.find_leaks(docs.limit(0), items).count() == 0
    assert benchmark_leaks.find_leaks(docs, items.limit(0)).first()[1:] == (2, 0, [], [])
    monkeypatch.setattr(benchmark_leaks, "MAX_BENCHMARK_BYTES", 9)
    with pytest.raises(ValueError, match="10 bytes"):
        benchmark_leaks.find_leaks(docs, items)
