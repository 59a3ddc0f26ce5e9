"""Exact eigenvalues, and whitened vectors against plain numpy."""

import numpy as np
import pytest

from spreadlog.llm.roots import characteristic_modulo, characteristic_polynomial, eigenvectors, largest_roots, primes
from spreadlog.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string"  # a column that is also in the result


def test_characteristic_polynomial(spark):
    assert primes(3) == [2147483647, 2147483629, 2147483587]
    # (x - 1)(x - 2)(x - 5) for a matrix that needs its rows swapped on the way.
    matrix = np.array([[1, 0, 0], [0, 3, 2], [0, 1, 4]])
    assert characteristic_modulo(matrix, 101) == [1, 93, 17, 91]
    assert characteristic_polynomial(spark, [[2, 0, 1], [0, 10**15, 0], [1, 0, 2]]) == [
        1, -(10**15) - 4, 4 * 10**15 + 3, -3 * 10**15
    ]


def test_close_and_equal_roots_are_told_apart(spark):
    # Roots 3, 3, 2, 0, times 2**4.
    assert largest_roots([1, -8, 21, -18, 0], 4, places=4) == [(48, 2), (32, 1)]
    assert largest_roots([1, -8, 21, -18, 0], 1, places=4) == [(48, 2)]
    found = eigenvectors(spark, [[5, 0, 0, 0], [0, 5, 0, 0], [0, 0, 1, 1], [0, 0, 1, 1]], 4)
    assert [round(v, 12) for v, _ in found] == [5, 5, 2]
    vectors = np.array([v for _, v in found])
    assert np.allclose(vectors @ vectors.T, np.eye(3), atol=1e-14)
    assert np.allclose(vectors[:2, 2:], 0, atol=1e-14) and np.allclose(abs(vectors[2]), [0, 0, 0.5**0.5, 0.5**0.5])


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(60, 6)) * [4, 3, 2, 1, 1, 0] + 5).astype(np.float32)  # the last entry never varies
    good[50:] = good[0]  # one vector eleven times
    odd = [None, [], [None] * 6, [1.0] * 5, [float("nan")] * 6, [float("inf"), *[0.0] * 5], [3e38, *[0.0] * 5]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)] + [(100 + i, v, None) for i, v in enumerate(odd)] + [(7, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = whiten(docs, 16).orderBy("vec_id", "component").collect()
    x = np.floor(64 * good.astype(float)) + 1_000_000
    different = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov((different - different.mean(0)).T, bias=True))
    values, vectors = values[:0:-1], vectors[:, :0:-1]
    expected = (x - different.mean(0)) @ vectors / values**0.5
    got = np.array([r.whitened for r in found]).reshape(60, 5)
    signs = np.sign((got * expected).sum(axis=0))
    assert np.allclose(got * signs, expected, atol=1e-9)
    assert np.allclose([r.explained for r in found[:5]], values / values.sum(), rtol=1e-9)
    assert {r.n for r in found} == {50} and all(r.identity_error < 1e-9 for r in found)
    sums = different.sum(axis=0)
    assert [int(r.deviation) for r in found[::5]] == [int(((50 * v - sums) ** 2).sum()) for v in x]


def test_large_entries_stay_exact(spark):
    rows = [(1, [2.0**33, 1.0], ""), (2, [-(2.0**33), 0.0], ""), (3, [0.5, 7.0], "")]
    got = {r.vec_id: int(r.deviation) for r in whiten(spark.createDataFrame(rows, SCHEMA), 1).collect()}
    x = [[int(64 * c) + 1_000_000 for c in v] for _, v, _ in rows]
    sums = [sum(c) for c in zip(*x)]
    assert got == {i + 1: sum((3 * a - b) ** 2 for a, b in zip(v, sums)) for i, v in enumerate(x)}


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]])
def test_no_direction_without_variance(spark, rows):
    out = whiten(spark.createDataFrame(rows, SCHEMA))
    assert out.count() == 0 and "whitened" in out.columns
