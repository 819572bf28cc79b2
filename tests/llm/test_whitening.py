"""Spectrum slicing and whitening against NumPy's eigenvalues, ties and missing directions included."""

from __future__ import annotations

import numpy as np
import pytest

from crowdsift.llm import spectrum, whitening

VECTORS = "vec_id long, embedding array<float>, x string, whitened int"


def symmetric(values, seed=2):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (turn * np.array(values, float)) @ turn.T


def test_inertia_counts_eigenvalues():
    random = np.random.default_rng(4)
    for _ in range(300):
        size = random.integers(1, 9)
        # Many zeros, also on the diagonal, so that blocks of two are needed as pivots.
        a = random.integers(-3, 4, (size, size)) * (random.random((size, size)) < 0.5).astype(float)
        a = a + a.T if random.random() < 0.5 else np.triu(a, 1) + np.triu(a, 1).T
        shift = random.integers(-4, 5) + 0.31
        assert spectrum.below(a, shift) == (np.linalg.eigvalsh(a) < shift).sum()


@pytest.mark.parametrize(
    "values", [[9, 5, 3, 2, 1, 0.5], [4, 4, 4, 1, 0, 0], [7, 7 - 1e-9, 2, 1], [3, 0, 0], [0, 0], [2], [5] * 12, range(60)]
)
def test_leading_eigenvalues(values):
    a = symmetric(values)
    found, vectors = spectrum.leading(a, 4)
    expected = sorted((v for v in values if v > 0), reverse=True)[:4]
    assert np.allclose(found, expected, rtol=0, atol=1e-12) and len(found) == len(expected)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-13)
    assert np.allclose(vectors @ a, found[:, None] * vectors, atol=1e-11)


def test_whitened_vectors_match_numpy(spark):
    random = np.random.default_rng(1)
    # Far from 0 compared with their spread, and every third vector twice.
    vectors = (random.standard_normal((60, 6)) * [5, 4, 3, 2, 1, 1] + 900).astype(np.float32)
    rows = [(i, vectors[i].tolist(), "x", 1) for i in range(60)] + [(100 + i, vectors[i].tolist(), "x", 1) for i in range(0, 60, 3)]
    odd = [(200, None, "x", 1), (201, [1.0, None] * 3, "x", 1), (202, [float("nan")] * 6, "x", 1), (203, [float("inf")] * 6, "x", 1)]
    steps = whitening.steps(spark.createDataFrame(rows + odd, VECTORS))
    model = whitening.fit(steps)
    found = {r.vec_id: r for r in whitening.whiten(steps, model).collect()}

    x = np.floor(256 * vectors.astype(float)).astype(int)
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    values, components = values[::-1][:4], components[:, ::-1][:, :4]
    expected = (x - x.mean(axis=0)) @ components / np.sqrt(values)
    assert model.n == 60 and sorted(found) == sorted(r[0] for r in rows)
    assert np.allclose(model.explained, values / np.trace(np.cov(x.T, bias=True)), rtol=1e-9)
    got = np.array([found[i].whitened for i in range(60)])
    assert np.allclose(got * np.sign(got[0] * expected[0]), expected, atol=1e-8)
    assert found[103].whitened == found[3].whitened and model.identity_error < 1e-9
    assert [found[i].deviation for i in range(60)] == ((60 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_few_vectors_and_empty_tables(spark):
    def whitened(vectors):
        steps = whitening.steps(spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], VECTORS))
        return [(r.vec_id, len(r.whitened), r.deviation) for r in whitening.whiten(steps, whitening.fit(steps)).orderBy("vec_id").collect()]

    assert whitened([]) == [] and whitened([None]) == []
    assert whitened([[1.0, 2.0], [1.0, 2.0]]) == [(0, 0, 0), (1, 0, 0)]
    assert whitened([[1.0, 2.0], [2.0, 2.0]]) == [(0, 1, 256**2), (1, 1, 256**2)]
    # Deviations above the range of a long are null.
    assert whitened([[0.0], [2.0**24]]) == [(0, 1, None), (1, 1, None)]


def test_neighbour_just_outside_the_bounds_is_not_taken():
    # Halving 0 to 8 cuts just above the smaller value, so the middle of the upper half is as near to it.
    for seed in range(20):
        turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((6, 6)))
        for matrix in (np.diag([1.0, 2.0, 3.0, 3.9, 3.999999, 8.0]), turn @ np.diag([1.0, 2.0, 3.0, 3.9, 3.999999, 8.0]) @ turn.T):
            values, _ = spectrum.leading((matrix + matrix.T) / 2, 3)
            np.testing.assert_allclose(values, [8.0, 3.999999, 3.9], rtol=1e-12)
