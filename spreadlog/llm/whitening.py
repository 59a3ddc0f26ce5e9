"""Whitening of embeddings: their strongest directions, each scaled to variance one.

Entries become integers on a fine grid, so sums and products over any number
of vectors are exact and don't depend on how rows are spread over tasks.  The
covariance's eigenvalues and vectors come from that exact matrix (``roots``).
Repeated vectors count once, so a vector that fills a third of the table
doesn't bend the directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlog.llm.roots import eigenvectors

#: Grid steps between two whole numbers, and the number that stands for zero.
STEPS, ZERO = 64, 1_000_000
#: Largest entry in grid steps; larger ones are treated like infinite ones.
MOST = 1 << 40
#: Vectors multiplied together.
ROWS = 1000


def on_grid(vector: Column) -> Column:
    """Entries as whole numbers; null if one is null, not finite or out of range."""
    steps = F.transform(vector, lambda c: F.floor(F.when(F.abs(c.cast("double")) < MOST / STEPS, c.cast("double") * STEPS)))
    return F.when(~F.exists(steps, lambda s: s.isNull()), F.transform(steps, lambda s: s + ZERO))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _products(x: np.ndarray) -> np.ndarray:
    """x.T @ x without any rounding."""
    if len(x) * float(np.abs(x).max(initial=0)) ** 2 < 2**53:
        return (x.T.astype(float) @ x.astype(float)).astype(np.int64).astype(object)
    return x.T.astype(object) @ x.astype(object)


def scatter(vectors: DataFrame, width: int) -> tuple[int, list[int], list[list[int]]]:
    """Number of different ``vectors`` (x), their sums, and number**2 times their covariance; all exact."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                x = _matrix(batch.column(0).slice(at, ROWS), width) - ZERO
                total = total + _products(np.column_stack([np.ones(len(x), np.int64), x]))
        i, j = np.triu_indices(width + 1)
        sums = pa.array([str(s) for s in total[i, j]], pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], ["i", "j", "total"])

    parts = vectors.distinct().mapInArrow(run, "i int, j int, total string")
    sums = parts.groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    found = {(r["i"], r["j"]): int(r["total"]) for r in sums}
    n, first = found.get((0, 0), 0), [found.get((0, i + 1), 0) for i in range(width)]
    matrix = [[0] * width for _ in range(width)]
    for i in range(width if n else 0):
        for j in range(i, width):
            matrix[i][j] = matrix[j][i] = n * found[i + 1, j + 1] - first[i] * first[j]
    return n, [s + n * ZERO for s in first], matrix


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Projections of all ``vectors`` (vec_id, embedding) on their strongest directions.

    One row per vector and component: vec_id, component (from 1, by falling
    variance), n (different vectors), deviation (squared distance from their
    mean, in grid steps times n; exact), whitened, explained (the component's
    share of all variance) and identity_error (how far the covariance of
    ``whitened`` over the different vectors is from the identity at most).

    Vectors that are null or empty, hold an entry that is null, not finite or
    beyond 2**34, or have another length than most are left out.  Directions
    without variance are no components, so equal vectors alone give no rows.
    """
    rows = vectors.select("vec_id", on_grid(F.col("embedding")).alias("x")).filter("size(x) > 0")
    widths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = widths["width"] if widths else 1
    rows = rows.filter(F.size("x") == width)
    n, sums, matrix = scatter(rows.select("x"), width)
    found = eigenvectors(vectors.sparkSession, matrix, components) if n else []
    spread = sum(matrix[i][i] for i in range(width))
    # Columns that turn a difference from the mean into whitened values.
    scales = np.array([n / root**0.5 for root, _ in found])
    turn = np.array([v for _, v in found]).reshape(-1, width).T * scales
    covariance = np.array(matrix, object) / max(n, 1) ** 2
    error = float(np.abs(turn.T @ covariance.astype(float) @ turn - np.eye(len(found))).max(initial=0))
    explained = [root / spread for root, _ in found]
    middle = [s - n * ZERO for s in sums]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for batch in batches:
            for part in (batch.slice(at, ROWS) for at in range(0, batch.num_rows if k else 0, ROWS)):
                x = _matrix(part.column(1), width) - ZERO
                small = 2 * n * max(float(np.abs(x).max()), max(map(abs, middle)) / n) < 2**62
                away = (x if small else x.astype(object)) * n - np.array(middle, np.int64 if small else object)
                small = width * float(np.abs(away).max()) ** 2 < 2**62
                squares = ((away if small else away.astype(object)) ** 2).sum(axis=1)
                each = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                        pa.array([str(s) for s in squares.tolist()], pa.string()).take(pa.array(each)),
                        pa.array(((away / n).astype(float) @ turn).ravel()), pa.array(np.tile(explained, len(x))),
                    ],
                    ["vec_id", "component", "deviation", "whitened", "explained"],
                )

    kind = rows.schema["vec_id"].dataType.simpleString()
    out = rows.mapInArrow(run, f"vec_id {kind}, component int, deviation string, whitened double, explained double")
    return out.select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened", "explained", F.lit(error).alias("identity_error"),
    )
