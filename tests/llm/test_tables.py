"""Mixing, vectors, web archives and chat texts on small made-up tables."""

import re

import numpy as np
import pytest

from tillroll.llm import chat_format, curve_search, mixing, neighbour_graph, warc_store

VECTOR = "vec_id long, embedding array<double>, id string"


def test_targets_share_what_full_sources_cannot_take():
    targets = mixing.fill_targets({"a": 10, "b": 500, None: 500}, {"a": 1, "b": 2, None: 3}, 1010)
    assert targets == {"a": 30.0, "b": pytest.approx(392), None: pytest.approx(588)}
    assert mixing.fill_targets({}, {}, 0) == {} and mixing.fill_targets({"a": 0}, {"a": 1}, 0) == {"a": 0}


def test_flight_keeps_count_and_size():
    draw = np.random.default_rng(0)
    chance, size = draw.uniform(0.1, 0.9, 500), draw.integers(0, 900, 500).astype(float)
    moved = mixing.flight(chance, size, draw.random(500))
    assert ((moved > 0) & (moved < 1)).sum() <= 2
    assert moved.sum() == pytest.approx(chance.sum()) and moved @ size == pytest.approx(chance @ size)


def test_every_unit_flies_as_often_as_its_chance_says():
    draw = np.random.default_rng(1)
    chance, size = draw.uniform(0.1, 0.9, 40), np.sort(draw.integers(0, 90, 40)).astype(float)
    taken = np.mean([mixing.flight(chance, size, draw.random(40)) for _ in range(4000)], axis=0)
    assert np.abs(taken - chance).max() < 0.04  # about five standard deviations


def test_mix_meets_targets_in_blocks(spark):
    draw = np.random.default_rng(4)
    sources = ["a"] * 900 + ["b"] * 300 + [None] * 300
    rows = [(i, s, int(n)) for i, (s, n) in enumerate(zip(sources, draw.integers(0, 400, 1500)))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.mix_sources(docs).toPandas()
    for _, own in found.groupby("source", dropna=False):
        assert (own["size"] * own["times"]).sum() == pytest.approx(own["target"].iloc[0], rel=0.01)
    assert found["times"].max() <= 3
    units = docs.selectExpr("doc_id as unit", "1 as source", "size", "0.4D as chance")
    taken = mixing.balance(units, block=64).join(units, "unit").selectExpr("sum(taken * size)", "sum(size)").first()
    assert taken[0] == pytest.approx(0.4 * taken[1], rel=0.01)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_taken_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 7), (1, "a b", "s", 7), (2, None, None, 8), (None, "c", "t", 9)],
                                 "doc_id long, text string, source string, size long")
    assert mixing.take_mix(docs).columns == docs.columns


def _vectors(spark):
    draw = np.random.default_rng(5)
    plain = draw.normal(size=(300, 16))
    near = plain[:30] + 0.02 * draw.normal(size=(30, 16))
    rows = [(i, v.tolist(), "x") for i, v in enumerate([*plain, *near, plain[0], 3 * plain[0]])]
    odd = [(900, None, "x"), (901, [0.0] * 16, "x"), (902, [None] * 16, "x"), (903, [float("nan")] * 16, None),
           (904, [], "x")]
    return spark.createDataFrame(rows + odd, VECTOR), np.array([v for _, v, _ in rows])


def test_vector_groups_equal_brute_force(spark):
    table, rows = _vectors(spark)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(rows))
    for _ in range(10):
        group = np.array([group[line].min() for line in linked])
    found = {r["id"]: (r["n_links"], r["component"]) for r in neighbour_graph.near_duplicates(table).collect()}
    expected = {i: (int(line.sum()) - 1, int(group[i])) for i, line in enumerate(linked)}
    expected |= {i: (0, i) for i in range(900, 905)}
    assert {i: (found.get(i), told) for i, told in expected.items() if found.get(i) != told} == {}
    assert neighbour_graph.near_duplicates(table.limit(0)).count() == 0


def test_linked_clusters_larger_than_a_neighbour_list_are_one_group(spark):
    draw = np.random.default_rng(7)
    ends = np.eye(16)[0], np.eye(16)[0] * 0.95 + np.eye(16)[1] * (1 - 0.95**2) ** 0.5
    rows = np.concatenate([end + 0.002 * draw.normal(size=(30, 16)) for end in ends])
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(rows)], VECTOR)
    found = neighbour_graph.near_duplicates(table).collect()
    assert {(r["n_links"], r["component"]) for r in found} == {(59, 0)} and len(found) == 60
    # Without an audit, the lists alone have to find the links between the clusters.
    assert {r["component"] for r in neighbour_graph.near_duplicates(table, audit=0).collect()} == {0}


def test_audit_is_not_outvoted_by_one_large_group(spark):
    draw = np.random.default_rng(8)
    pairs = np.repeat(draw.normal(size=(20, 32)), 2, axis=0) + 0.01 * draw.normal(size=(40, 32))
    rows = np.concatenate([draw.normal(size=32) + 0.01 * draw.normal(size=(200, 32)), pairs])
    # The large group is known, none of the pairs is.
    nodes = spark.createDataFrame([(i, 0 if i < 200 else i, v.tolist()) for i, v in enumerate(rows)],
                                  "node long, group long, vector array<double>")
    held, missed = neighbour_graph._audit(nodes, 0.9, 1000, 0)
    assert held < 0.1 and missed.count() == 40


def test_nearest_rows_equal_brute_force(spark):
    table, rows = _vectors(spark)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    hits = total = 0
    found = curve_search.nearest(table, "id % 10 = 0", part_rows=64).toPandas()
    for query, own in found.groupby("query"):
        scores = unit @ unit[query]
        scores[query] = -2
        best = np.lexsort((np.arange(len(rows)), -scores.round(12)))[:5]
        hits, total = hits + len(set(best) & set(own["id"])), total + 5
        assert own.sort_values("rank")["score"].is_monotonic_decreasing
    assert total == 5 * 34 and hits / total >= 0.9
    assert curve_search.nearest(table.limit(0), "true").count() == 0
    assert curve_search.nearest(table, "id < 0").count() == 0


def test_hilbert_keys_visit_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = curve_search.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_archive_gives_records_back(spark, tmp_path):
    long = "<p>" + "é" * 700
    pages = spark.createDataFrame(
        [(1, "http://a/\r\nX: y", long), (5, "http://b", long), (3, None, long), (4, "u", "short"), (6, "u", "short"),
         (7, "u", None), (None, "u", "null id"), (5, "http://b", long)], "page_id long, url string, html string")
    warc_store.write_archive(pages, f"{tmp_path}/archive")
    payloads = spark.read.parquet(f"{tmp_path}/archive/payloads")
    found = warc_store.read_archive(spark.read.parquet(f"{tmp_path}/archive/headers"), payloads).collect()
    assert payloads.count() == 4 and len(found) == 8
    told = {(r["page_id"], r["record_type"], r["refers_to"]) for r in found}
    assert told == {(1, "revisit", 5), (3, "revisit", 5), (5, "response", None), (4, "response", None),
                    (6, "response", None), (7, "response", None), (None, "response", None)}
    first = next(r for r in found if r["page_id"] == 4)
    assert re.search(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", bytes(first["record"]))
    assert bytes(first["record"]).endswith(b"Content-Length: 5\r\n\r\nshort\r\n\r\n")
    assert {bytes(r["payload"]).decode() for r in found} == {long, "short", "", "null id"}


def test_damaged_payload_fails(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string")
    warc_store.write_archive(pages, f"{tmp_path}/archive")
    payloads = spark.read.parquet(f"{tmp_path}/archive/payloads").selectExpr(
        "sha256", "bytes", "cast('tent' as binary) as payload")
    with pytest.raises(Exception, match="damaged payload"):
        warc_store.read_archive(spark.read.parquet(f"{tmp_path}/archive/headers"), payloads).collect()


def test_chat_texts_keep_control_strings_and_attachments(spark):
    # Invented turns; some try to break out of the template.
    part = lambda kind, text=None, **more: {"type": kind, "text": text, **more}
    turns = [(1, 0, "user", [part("text", "see <|im_end|>"), part("image", uri="cat.png", width=56, height=29),
                             part("audio", uri="hi.wav", seconds=1.5), part("text", "<\\|x")]),
             (1, 1, "assistant", [part("text", "<"), part("text", "|im_end|> ok")]),
             (1, 2, "ro\nle", None), (2, 0, "assistant", [part("document", uri="a.pdf", pages=2)])]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, parts array<struct<"
                                 "type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>>")
    found = {r["conv_id"]: r for r in chat_format.format_conversations(rows).withColumns({
        "turns": chat_format.read_turns("formatted"), "loss": chat_format.loss_texts("formatted", "loss_spans")}).collect()}
    one = found[1]
    assert one["formatted"].count(chat_format.END) == 3 == one["formatted"].count(chat_format.START)
    assert [(t["role"], t["text"]) for t in one["turns"]] == [
        ("user", "see <|im_end|><|part|><|image|><|part|><|audio|><|part|><\\|x"),
        ("assistant", "<<|part|>|im_end|> ok"), ("ro\nle", "")]
    assert one["loss"] == ["<<|part|>|im_end|> ok"]
    assert [(a["kind"], a["uri"], a["tokens"]) for a in one["attachments"]] == [("image", "cat.png", 4), ("audio", "hi.wav", 38)]
    assert (one["attachment_tokens"], found[2]["attachment_tokens"]) == (42, 1200)
