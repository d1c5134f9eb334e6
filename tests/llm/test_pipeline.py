"""The whole pipeline on small made-up documents, odd ones among them."""

import os

import numpy as np
import pytest

import corpus_pipeline

DOC = "doc_id long, text string, source string, n_chars int, unit string, row string"


@pytest.fixture
def folder(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names the folder of the tokenizer files")

    def save(rows, labels):
        docs = spark.createDataFrame([(i, text, source, len(text or ""), "u", None) for i, text, source in rows], DOC)
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return save


def test_odd_documents_pass_and_bad_ones_go(spark, folder):
    draw = np.random.default_rng(8)
    words = [f"{a}{b}" for a in ("gar", "win", "riv", "mus", "pap", "lam") for b in ("den", "dow", "er", "ic")]
    text = lambda *more: " ".join([*draw.choice(words, 40), *more])
    # Invented insults and an invented password.
    rows = [(i, text(*(["moron", "clown"] if i % 4 == 0 else [])), "ab"[i % 2]) for i in range(120)]
    rows += [(200, rows[1][1], "b"), (201, text("password = Zk39dLq8Pw27xVb5"), "a"), (202, None, None), (203, "", "a"),
             (None, text(), None), (204, text() * 300, "a"), rows[3], rows[3]]
    data = folder(rows, [(i, int(i % 4 == 0)) for i in range(120)] + [(None, 1), (5, None)])
    docs = spark.read.parquet(f"{data}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, data)
        if name != "pieces":
            assert found.columns == docs.columns, name
        left[name] = found.collect()
        docs = spark.createDataFrame(left[name], found.schema)
    clean = {i for i, *_ in rows if i is None or i >= 120 or i % 4}
    assert {r.doc_id for r in left["toxicity"]} == clean
    single = [r.doc_id for r in left["near_duplicates"]]
    assert len(single) == len(set(single)) and set(single) == clean - {200, 203}  # 202 and 203 are both empty
    masked = {r.doc_id: r for r in left["secrets"]}
    assert set(masked) == set(single) and "Zk39dLq8" not in masked[201].text
    assert masked[201].n_chars == len(masked[201].text)
    assert {r.doc_id for r in left["mixing"]} <= set(single)
    assert len(left["pieces"]) == len(left["mixing"]) and all(r.restored for r in left["pieces"])


def test_no_documents_give_no_pieces(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [])).count() == 0
