"""Whitening against NumPy's eigenvectors of the whole covariance, and rank-one updates against whole matrices."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelspark.llm import queries, whitening
from parcelspark.llm.spectrum import Spectrum


@given(st.lists(st.lists(st.integers(-3, 3), min_size=4, max_size=4), min_size=1, max_size=12), st.integers(0, 12))
@settings(deadline=None, max_examples=200)
def test_updates_and_merges(rows, cut):
    rows = np.array(rows)
    one, two = Spectrum.empty(4), Spectrum.empty(4)
    for row in rows[:cut]:
        one.add(row)
    for row in rows[cut:]:
        two.add(row)
    one.merge(two)
    away = rows - rows.mean(axis=0)
    assert one.n == len(rows) and (one.sums == rows.sum(axis=0)).all()
    assert np.allclose(one.basis * one.values @ one.basis.T, away.T @ away, atol=1e-11)
    assert np.allclose(one.basis.T @ one.basis, np.eye(4), atol=1e-12)


def test_whitened_vectors(spark, tables):
    kept = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()
            if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)]
    width = max(len(v) for _, v in kept)
    x = np.array([np.floor(1024 * np.array([*v, *[0.0] * (width - len(v))])) + 100000 for _, v in kept]).astype(int)
    n, away = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(away.T @ away / n)
    values, axes = values[::-1], axes[:, ::-1]
    want = away @ axes[:, :8] / np.sqrt(values[:8])
    exact = [sum((n * a - s) ** 2 for a, s in zip(r, x.sum(axis=0).tolist(), strict=True)) for r in x.tolist()]
    got = queries.whitened_vectors(spark, tables).orderBy("vec_id", "component", "whitened").collect()
    assert len(got) == 8 * n and {r.n for r in got} == {n}
    assert sorted(r.deviation for r in got) == sorted(8 * exact)
    assert {r.identity_error for r in got}.pop() < 1e-9
    for c in range(8):
        mine = [r for r in got if r.component == c + 1]
        order = sorted(range(n), key=lambda i: (kept[i][0], want[i, c]))
        side = np.sign(mine[0].whitened) * np.sign(want[order[0], c])
        if side < 0:
            order = sorted(range(n), key=lambda i: (kept[i][0], -want[i, c]))
        assert np.allclose([side * r.whitened for r in mine], want[order, c], atol=1e-8)
        assert mine[0].explained == pytest.approx(values[c] / values.sum(), rel=1e-10)


def test_vectors_that_do_not_vary(spark):
    vectors = spark.createDataFrame(
        [(1, [1.0, 5.0]), (1, [1.0, 5.0]), (None, [3.0, 5.0]), (2, None), (3, [None, 1.0]), (4, [float("inf"), 1.0]), (5, [1.0])],
        "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(vectors)
    assert model.n == 4 and model.sums.tolist() == [400000 + 6 * 1024, 400000 + 15 * 1024]
    same = vectors.where("vec_id = 1")
    found = whitening.whiten(same, whitening.fit_whitening(same)).collect()
    assert [(r.vec_id, r.deviation, r.whitened) for r in found] == [(1, 0, [])] * 2
    assert whitening.fit_whitening(vectors.where("vec_id = 2")) is None


def test_deviation_beyond_a_long(spark):
    vectors = spark.createDataFrame([(1, [1e30, 0.0]), (2, [0.0, 0.0])], "vec_id long, embedding array<double>")
    found = whitening.whiten(vectors, whitening.fit_whitening(vectors)).collect()
    assert [r.deviation for r in found] == [None, None]
    assert sorted(round(r.whitened[0] ** 2, 9) for r in found) == [1, 1]
