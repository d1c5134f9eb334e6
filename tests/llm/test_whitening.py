"""Whitening of small made-up vectors, against an eigendecomposition of their covariance."""

import numpy as np
import pytest

from tillroll.llm import whitening

VECTOR = "id long, vector array<long>, n string"


def rows_of(spark, vectors):
    return spark.createDataFrame([(i, v if v is None else [int(c) for c in v], "x") for i, v in enumerate(vectors)],
                                 VECTOR)


def check(found, vectors, rank, components):
    """Compare with exact deviations and with eigenvectors up to their sign."""
    x = np.array(vectors, dtype=object)
    n, sums = len(x), x.sum(0)
    far = n * x - sums
    centred = far.astype(float) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:rank], directions[:, ::-1][:, :rank]
    got = sorted(found, key=lambda row: row.id)
    assert [int(row.deviation) for row in got] == list((far**2).sum(1)) and {row.n for row in got} == {n}
    own = np.array([row.whitened for row in got])
    assert own.shape == (n, min(rank, components))
    expected = (centred @ directions / np.sqrt(values))[:, :components]
    assert np.abs(own * np.sign((own * expected).sum(0)) - expected).max() < 1e-8
    assert np.allclose(got[0].explained, (values / values.sum())[:components], rtol=1e-8)
    assert got[0].identity_error < 1e-10


def test_components_equal_an_eigendecomposition(spark):
    draw = np.random.default_rng(1)
    vectors = (draw.normal(size=(700, 12)) * 3.0 ** -np.arange(12) * 1e6).astype(int) + 10**9
    check(whitening.whiten(rows_of(spark, [*vectors, None]), 5).collect(), vectors, 12, 5)


def test_equal_constant_and_summed_entries_add_no_component(spark):
    draw = np.random.default_rng(2)
    free = draw.integers(-50, 50, size=(300, 4)) * [1, 20, 3, 7]
    vectors = np.column_stack([free, free[:, 0], np.full(300, 9), free[:, 1] + free[:, 2], free[:, 3]]) + 1_000_000
    check(whitening.whiten(rows_of(spark, vectors)).collect(), vectors, 4, 32)


def test_nearly_dependent_entries_keep_their_component(spark):
    draw = np.random.default_rng(3)
    long = draw.integers(-10**9, 10**9, size=500)
    vectors = np.column_stack([long, long + draw.integers(-1, 2, size=500), draw.integers(-5, 5, size=500)])
    found = whitening.whiten(rows_of(spark, vectors)).collect()
    assert len(found[0].whitened) == 3
    own = np.array([row.whitened for row in found])
    assert np.abs(own.T @ own / 500 - np.eye(3)).max() < 1e-5 and found[0].identity_error < 1e-5


def test_odd_vectors(spark):
    assert whitening.whiten(rows_of(spark, [])).count() == 0
    assert whitening.whiten(rows_of(spark, [None, []])).count() == 0
    alike = whitening.whiten(rows_of(spark, [[5, 7], [5, 7], None])).collect()
    assert [(row.n, int(row.deviation), row.whitened, row.explained) for row in alike] == [(2, 0, [], [])] * 2
    table = spark.createDataFrame([(None, [1]), (2, [3]), (2, [3]), (4, [None]), (5, [0, 2]), (6, [0, 4]), (7, [0, 9])],
                                  "id long, vector array<long>")
    found = {(row.id, row.n): np.abs(row.whitened).round(6).tolist() for row in whitening.whiten(table).collect()}
    assert found[(None, 3)] == [pytest.approx(2**0.5, abs=1e-5)] and found[(2, 3)] == [pytest.approx(0.5**0.5, abs=1e-5)]
    assert set(found) == {(None, 3), (2, 3), (5, 3), (6, 3), (7, 3)}
