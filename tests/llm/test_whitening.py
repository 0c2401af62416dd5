"""Whitened vectors against numpy's eigenvectors of the plain covariance."""

from __future__ import annotations

import numpy as np
import pytest

from feedlake.llm.whitening import whiten

FORM = "vec_id long, embedding array<double>, component string, rows int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "own", 1) for i, v in vectors], FORM)


@pytest.mark.parametrize("by_rows", [False, True])
def test_agrees_with_plain_covariance(spark, by_rows):
    dice = np.random.default_rng(5)
    vectors = [(i, (dice.normal(size=6) * [5, 3, 2, 1, 0.5, 0.2]).tolist()) for i in range(60)]
    # One vector has most of the rows; some rows can't be used.
    vectors += [(100 + i, vectors[7][1]) for i in range(150)] + [(300, None), (301, [1.0, None]), (302, [float("nan")] * 6), (303, [float("-inf")] * 6)]
    vectors += [(None, vectors[8][1]), (9, vectors[9][1])]
    found = whiten(frame(spark, vectors), by_rows=by_rows).collect()
    usable = [(i, v) for i, v in vectors if i is None or i < 300]
    x = np.floor(256 * np.array([v for _, v in usable])).astype(int)
    fit = x if by_rows else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variance, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * len(usable) and {r["n"] for r in found} == {n}
    expected = {i: (((n * row - sums) ** 2).sum(), (row - sums / n) @ directions / np.sqrt(variance)) for (i, _), row in zip(usable, x)}
    for k in range(1, 5):
        own = [r for r in found if r["component"] == k]
        ours, plain = np.array([r["whitened"] for r in own]), np.array([expected[r["vec_id"]][1][-k] for r in own])
        assert min(abs(ours - plain).max(), abs(ours + plain).max()) < 1e-9
        assert own[0]["explained"] == pytest.approx(variance[-k] / variance.sum())
    assert all(r["deviation"] == expected[r["vec_id"]][0] and r["identity_error"] < 1e-9 for r in found)


def test_few_or_flat_vectors(spark):
    assert whiten(frame(spark, [(1, None)])).collect() == []
    same = whiten(frame(spark, [(1, [0.5, 1.0]), (2, [0.5, 1.0])])).collect()
    assert sorted((r["vec_id"], r["component"], r["n"], r["deviation"], r["whitened"]) for r in same) == [(i, k, 1, 0, 0.0) for i in (1, 2) for k in (1, 2)]
    line = whiten(frame(spark, [(1, [1.0]), (2, [3.0, 0.0]), (3, [2.0, 0.0])])).collect()
    assert sorted((r["vec_id"], abs(round(r["whitened"], 6))) for r in line if r["component"] == 1) == [(1, 1.224745), (2, 1.224745), (3, 0.0)]
    huge = whiten(frame(spark, [(1, [1e15]), (2, [-1e15])])).collect()
    assert [r["deviation"] for r in huge] == [None, None]
