"""Exact eigenvalues of symmetric integer matrices, and their eigenvectors to high precision.

The characteristic polynomial is found modulo many primes - each needs only
one reduction to Hessenberg form - and put together by the Chinese remainder
theorem, so its coefficients are exact.  All its roots are real, and for such
polynomials Descartes' rule counts the roots above a point without error.
Halving intervals by that count isolates each root; equal ones stay together.
"""

from __future__ import annotations

from decimal import Decimal, localcontext
from functools import partial
from math import log2, prod

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Binary places of a root after the point.
PLACES = 64
#: Decimal digits that eigenvectors are computed with.
DIGITS = 80


def primes(count: int) -> list[int]:
    """The ``count`` largest primes below 2**31; products of two residues fit into 64 bits."""
    small = np.ones(1 << 16, bool)
    small[:2] = False
    for i in range(2, 256):
        if small[i]:
            small[i * i :: i] = False
    found, top = [], 1 << 31
    while len(found) < count:
        start = top - (1 << 16)
        free = np.ones(top - start, bool)
        for p in np.flatnonzero(small).tolist():
            free[-start % p :: p] = False
        found += (start + np.flatnonzero(free)[::-1]).tolist()
        top = start
    return found[:count]


def characteristic_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(xI - matrix) modulo the prime ``p``, the highest power first."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(d - 2):  # similar matrix with nothing below the first subdiagonal
        filled = np.flatnonzero(h[k + 1 :, k])
        if not len(filled):
            continue
        pivot = k + 1 + int(filled[0])
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % p).sum(axis=1)) % p
    # Polynomials of the leading blocks, each from those before it; the lowest power first.
    blocks = np.zeros((d + 1, d + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(d):
        new = np.roll(blocks[k], 1) - h[k, k] * blocks[k] % p
        below = 1
        for i in range(k - 1, -1, -1):
            below = below * int(h[i + 1, i]) % p
            if not below:
                break
            new -= below * int(h[i, k]) % p * blocks[i] % p
            new %= p
        blocks[k + 1] = new % p
    return blocks[d, ::-1].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Coefficients of det(xI - matrix), the highest power first; all eigenvalues must be 0 or more.

    Spark's tasks share the primes among them.
    """
    d = len(matrix)
    trace = sum(matrix[i][i] for i in range(d))
    # No coefficient is larger than (1 + the mean eigenvalue) ** d.
    moduli = primes(int((d * log2(1 + trace // d + 1) + 2) // 30) + 1)

    def run(frames, rows=matrix):
        values = np.array(rows, object)
        for frame in frames:
            frame["residues"] = [characteristic_modulo(values, p) for p in frame["p"].tolist()]
            yield frame

    tasks = min(len(moduli), spark.sparkContext.defaultParallelism)
    table = spark.createDataFrame([(p,) for p in moduli], "p long").repartition(tasks)
    residues = {r["p"]: r["residues"] for r in table.mapInPandas(run, "p long, residues array<long>").collect()}
    whole = prod(moduli)
    parts = {p: whole // p * pow(whole // p, -1, p) for p in moduli}
    found = [sum(residues[p][i] * parts[p] for p in moduli) % whole for i in range(d + 1)]
    return [c - whole if 2 * c > whole else c for c in found]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots exceed ``at``, counted with their multiplicity; all roots must be real."""
    shifted = list(polynomial)
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += at * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, places: int = PLACES) -> list[tuple[int, int]]:
    """(root, multiplicity) of the largest positive roots, falling, until there are ``count``.

    A root r stands for r / 2**places and is at most one too large.  Roots
    closer together than that count as one.
    """
    scaled = [c << places * i for i, c in enumerate(polynomial)]
    top = 1 << max(1, max(abs(c) for c in scaled[1:2] + [1]).bit_length())  # the sum of all roots is below
    found: list[tuple[int, int]] = []
    todo = [(0, top, roots_above(scaled, 0), 0)]  # (low, high], roots above each end
    while todo and sum(m for _, m in found) < count:
        low, high, above_low, above_high = todo.pop()
        if above_low == above_high:
            continue
        if high - low == 1:
            found.append((high, above_low - above_high))
            continue
        middle = (low + high) // 2
        if above_low - above_high == 1:  # one root: the sign at the middle tells on which side it is
            value = 0
            for c in scaled:
                value = value * middle + c
            above = above_high + (value != 0 and (value < 0) == (above_high % 2 == 0))
        else:
            above = roots_above(scaled, middle)
        todo += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def null_space(matrix: list[list[int]], root: int, multiplicity: int, places: int = PLACES) -> list[list[float]]:
    """Orthogonal unit vectors that ``matrix`` stretches by root / 2**places, by inverse iteration."""
    with localcontext(prec=DIGITS):
        d = len(matrix)
        a = np.array([[Decimal(x) for x in row] for row in matrix], object)
        a[np.diag_indices(d)] -= Decimal(root) / (1 << places)
        tiny = max(abs(a).max(), Decimal(1)).scaleb(-DIGITS // 2)
        order = np.arange(d)
        for k in range(d):  # triangular factors, in place
            pivot = k + int(abs(a[k:, k]).argmax())
            a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
            if abs(a[k, k]) < tiny:
                a[k, k] = tiny
            a[k + 1 :, k] /= a[k, k]
            a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])
        found: list[np.ndarray] = []
        for start in range(multiplicity):
            v = np.array([Decimal((i * (start + 7) * 7919 + start) % 101 + 1) for i in range(d)], object)
            for _ in range(3):
                v = v[order]
                for k in range(d):
                    v[k + 1 :] -= a[k + 1 :, k] * v[k]
                for k in range(d - 1, -1, -1):
                    v[k] /= a[k, k]
                    v[:k] -= a[:k, k] * v[k]
                for other in found:
                    v = v - other * (v @ other)
                v = v / (v @ v).sqrt()
            found.append(v)
        return [[float(x) for x in v] for v in found]


def eigenvectors(
    spark: SparkSession, matrix: list[list[int]], count: int, places: int = PLACES
) -> list[tuple[float, list[float]]]:
    """(eigenvalue, unit vector) for the ``count`` largest positive eigenvalues, falling.

    ``matrix`` is symmetric with no negative eigenvalue.  Fewer are returned if
    fewer are positive.  Each root's vectors are found in a task of their own.
    """
    roots = largest_roots(characteristic_polynomial(spark, matrix), count, places)
    if not roots:
        return []

    def run(frames, find=partial(null_space, matrix, places=places)):
        for frame in frames:
            frame["vectors"] = [find(int(r), m) for r, m in zip(frame["root"], frame["multiplicity"].tolist())]
            yield frame

    table = spark.createDataFrame([(str(r), m) for r, m in roots], "root string, multiplicity int")
    schema = "root string, multiplicity int, vectors array<array<double>>"
    vectors = {r["root"]: r["vectors"] for r in table.repartition(len(roots), F.col("root")).mapInPandas(run, schema).collect()}
    return [(root / 2**places, v) for root, _ in roots for v in vectors[str(root)]][:count]
