"""Whitening against numpy's full eigendecomposition, on made-up vectors with odd rows."""

from collections import defaultdict

import numpy as np
import pytest

from tidemark.llm.whitening import leading_eigenvectors, squared_deviation, whiten

SCHEMA = "vec_id long, embedding array<float>, n long"


def test_whitened_vectors_equal_a_full_decomposition(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.standard_normal((700, 24)) * np.linspace(1, 0.2, 24) + draw.standard_normal(24)).astype(np.float32)
    odd = [None, [None] + [1.0] * 23, [float("nan")] * 24, [float("-inf")] + [0.0] * 23, [0.5] * 7, []]
    rows = [(i, v, -1) for i, v in enumerate([*odd, *vectors.tolist(), vectors[0].tolist()])]
    got = defaultdict(list)
    for row in whiten(spark.createDataFrame(rows, SCHEMA)).orderBy("vec_id", "component").collect():
        got[row.vec_id].append(row)

    x = np.floor(1024 * np.vstack([vectors, vectors[:1]]).astype(float)).astype(int) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    expected = (x - x.mean(axis=0)) @ axes[:, :8] / np.sqrt(values[:8])
    found = np.array([[r.whitened for r in got[i + len(odd)]] for i in range(len(x))])
    assert len(got) == len(x) and found.shape == expected.shape
    assert np.allclose(found * np.sign(found[0]), expected * np.sign(expected[0]), atol=1e-8)
    sums = x.sum(axis=0)
    for i, row in enumerate(x.tolist()):
        first = got[i + len(odd)][0]
        assert first.n == len(x) and first.deviation == sum((len(x) * a - int(s)) ** 2 for a, s in zip(row, sums, strict=True))
        assert first.identity_error < 1e-10 and first.explained == pytest.approx(values[0] / values.sum())


def test_fewer_dimensions_than_components_and_no_variance(spark):
    plane = [(i, [float(i % 5), float(i % 3), 0.0], 0) for i in range(40)]
    assert whiten(spark.createDataFrame(plane, SCHEMA)).count() == 80
    for rows in ([], [(1, [0.5, 2.0], 0)] * 3, [(1, [], 0)], [(1, None, 0)]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_entries_beyond_any_integer_are_bounded(spark):
    rows = [(i, [3e38 if i == 3 else float(i), float(i % 2)], 0) for i in range(9)]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len({r.vec_id for r in got}) == 9 and all(np.isfinite(r.whitened) for r in got)


@pytest.mark.parametrize("values", [np.ones(60), np.logspace(0, -9, 60), np.r_[np.ones(3), np.zeros(57)], np.r_[1e6, np.linspace(1.01, 1, 59)]])
def test_eigenvectors_of_flat_steep_and_deficient_spectra(values):
    axes = np.linalg.qr(np.random.default_rng(1).standard_normal((60, 60)))[0]
    matrix = (axes * values) @ axes.T
    found, vectors = leading_eigenvectors(lambda block: matrix @ block, 60, 8)
    assert np.allclose(found, values[: len(found)], atol=1e-12 * values[0]) and len(found) == min(8, (values > 0).sum())
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-9 * values[0])


def test_deviations_are_exact_beyond_64_bits():
    x = np.array([[3, 1 << 40], [5, -(1 << 40)], [1 << 33, 7]])
    n, sums = 3_000_000_001, [10**15 + 7, -(10**14)]
    assert squared_deviation(x, sums, n) == [sum((n * a - s) ** 2 for a, s in zip(row, sums, strict=True)) for row in x.tolist()]
