"""Packing token sequences into windows of one size, with next to no padding.

Most texts are shorter than a window.  Combinations of up to three lengths
that fill a window are enumerated, and non-negative least squares finds how
often to use each so that together they use up the histogram of lengths.
These windows hold whole texts but for a few tokens cut off to fit.  All that
is left over - those cuts, the texts that no combination took, and the parts
of long texts that fill windows alone - is laid end to end and cut where a
window ends.

Lengths are counted in units of a 64th of a window, so the problem to solve
has the same size for any corpus.  Rows are numbered and summed up within
their partition of the input, and only the partitions' totals are summed
across, so no task gets more rows than a partition has.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlog.llm.tables import cut
from spreadlog.llm.tokens import tokenize

WINDOW = 4096
#: Units that a window is divided into.
UNITS = 64


def combinations(units: int = UNITS) -> np.ndarray:
    """All sets of two or three lengths that fill a window; counts of each length (rows) by set (columns)."""
    pairs = [(a, units - a) for a in range(1, units // 2 + 1)]
    triples = [(a, b, units - a - b) for a in range(1, units // 3 + 1) for b in range(a, (units - a) // 2 + 1)]
    out = np.zeros((units, len(pairs) + len(triples)))
    for j, lengths in enumerate(pairs + triples):
        for length in lengths:
            out[length, j] += 1
    return out


def nnls(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings ``a @ x`` closest to ``b``, by the active-set method of Lawson and Hanson."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-7 * max(1.0, np.abs(b).max()):
            break
        used[gain.argmax()] = True
        while True:
            z = np.zeros_like(x)
            z[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            below = used & (z <= 0)
            if not below.any():
                break
            step = (x[below] / (x[below] - z[below] + 1e-300)).min()
            x += step * (z - x)
            used &= x > 1e-12
            x[~used] = 0
        x = z
    return x


def repeat_counts(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """(lengths in units, repeats) of the combinations to use; never more texts than ``histogram`` has."""
    sets, left, out = combinations(len(histogram)), histogram.astype(np.int64).copy(), []
    solved = nnls(sets, histogram.astype(float))
    for j in np.argsort(-solved, kind="stable"):
        need = sets[:, j].astype(np.int64)
        repeats = int(min(round(solved[j]), (left[need > 0] // need[need > 0]).min()))
        if repeats > 0:
            left -= repeats * need
            out.append((np.repeat(np.arange(len(need)), need).tolist(), repeats))
    return out


def _before(df: DataFrame, amount: Column, across: list[str], within: list[str]) -> Column:
    """Sum of ``amount`` over the rows before each one: adds column ``before``, ordered by partition, then ``within``.

    ``across`` are the columns whose values are summed apart; ``part`` names
    the row's partition.
    """
    totals = df.groupBy(*across, "part").agg(F.sum(amount).alias("total"))
    earlier = Window.partitionBy(*across).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*across, "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy(*across, "part").orderBy(*within).rowsBetween(Window.unboundedPreceding, -1)
    own = df.withColumn("own", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    return own.join(totals, [*across, "part"]).withColumn("before", F.col("own") + F.col("base")).drop("own", "base")


def plan(lengths: DataFrame, window: int = WINDOW) -> DataFrame:
    """(row, start, length, sequence_id, offset): where each piece of each text goes.

    ``lengths`` has (row, n), the tokens of each text; ``row`` is unique and
    holds the row's partition from bit 33 on, as ``monotonically_increasing_id``
    gives it.  Every token is in exactly one piece.  All sequences are full but
    for the last ones, whose lengths are different powers of two.
    """
    unit = window // UNITS
    tails = lengths.filter(F.col("n") % window > 0).select(
        "row", F.shiftright("row", 33).alias("part"), (F.col("n") - F.col("n") % window).alias("start"),
        (F.col("n") % window).alias("length"), F.floor(F.col("n") % window / unit).cast("int").alias("bin"),
    )
    histogram = np.zeros(UNITS, np.int64)
    for b, count in tails.groupBy("bin").count().collect():
        histogram[b] = count
    histogram[0] = 0  # shorter than a unit
    slots, windows = [], 0
    taken = np.zeros(UNITS, np.int64)
    for bins, repeats in repeat_counts(histogram):
        for place, b in enumerate(bins):
            slots.append((b, int(taken[b]), int(taken[b]) + repeats, windows, place))
            taken[b] += repeats
        windows += repeats
    spark = lengths.sparkSession
    slots = spark.createDataFrame(slots, "bin int, lo long, hi long, first long, place int")

    # Whole texts to combinations: the k-th text of a length takes the k-th slot for it.
    numbered = _before(tails, F.lit(1), ["bin"], ["row"])
    fits = (F.col("t.bin") == F.col("s.bin")) & (F.col("before") >= F.col("lo")) & (F.col("before") < F.col("hi"))
    placed = cut(
        numbered.alias("t").join(F.broadcast(slots.alias("s")), fits, "left").select(
            "row", "part", "start", "length", (F.col("first") + F.col("before") - F.col("lo")).alias("window"), "place"
        ),
        "packing-slots",
    )
    mates = Window.partitionBy("window").orderBy("place")
    joined = placed.filter("window is not null").withColumn(
        "offset", F.sum("length").over(mates) - F.col("length")
    )
    whole = joined.select(  # the last and longest text of a window gives up what is too much
        "row", "part", "start", "length", "window", "offset",
        F.least("length", F.lit(window) - F.col("offset")).alias("fits"),
    )

    # All else end to end; the parts that fill whole windows come first, so they stay aligned.
    full = lengths.filter(F.col("n") >= window).select(
        F.lit(0).alias("stream"), "row", F.shiftright("row", 33).alias("part"),
        F.lit(0).cast("long").alias("start"), (F.col("n") - F.col("n") % window).alias("length"),
    )
    unplaced = placed.filter("window is null").select(F.lit(1).alias("stream"), "row", "part", "start", "length")
    excess = whole.filter("fits < length").select(
        F.lit(1).alias("stream"), "row", "part", (F.col("start") + F.col("fits")).alias("start"),
        (F.col("length") - F.col("fits")).alias("length"),
    )
    rest = full.union(unplaced).union(excess)
    sums = {r[0]: r[1] for r in rest.groupBy("stream").agg(F.sum("length")).collect()}
    total = sum(sums.values())
    # The end of the last window is cut into powers of two.
    ends, at = [total // window * window], total // window * window
    for power in (1 << i for i in reversed(range(window.bit_length()))):
        if (total - at) & power:
            at += power
            ends.append(at)
    ends = F.array(*[F.lit(e).cast("long") for e in ends])
    first = F.col("before") + F.when(F.col("stream") == 1, F.lit(sums.get(0, 0))).otherwise(F.lit(0))
    laid = _before(rest, F.col("length"), ["stream"], ["row", "start"]).select(
        "row", "start", first.alias("at"), (first + F.col("length")).alias("end")
    )
    next_window = (F.floor(F.col("at") / window) + 1) * window
    cuts = F.array_union(
        F.array_union(F.array("at"), F.when(next_window < F.col("end"), F.sequence(next_window, F.col("end") - 1, F.lit(window).cast("long"))).otherwise(F.array())),
        F.filter(ends, lambda e: (e > F.col("at")) & (e < F.col("end"))),
    )
    cuts = F.sort_array(F.filter(cuts, lambda c: (c == F.col("at")) | (c <= total // window * window) | F.array_contains(ends, c)))
    pieces = laid.select("row", "start", "at", "end", cuts.alias("cuts")).select(
        "row", "start", "at", "end", "cuts", F.posexplode("cuts").alias("i", "cut")
    ).select(
        "row", (F.col("start") + F.col("cut") - F.col("at")).alias("start"),
        (F.coalesce(F.get("cuts", F.col("i") + 1), F.col("end")) - F.col("cut")).alias("length"), "cut",
    )
    passed = F.filter(ends, lambda e: e <= F.col("cut"))
    in_last = F.col("cut") >= total // window * window
    pieces = pieces.select(
        "row", "start", "length",
        F.when(in_last, F.lit(windows + total // window) + F.size(passed) - 1)
        .otherwise(F.lit(windows) + F.floor(F.col("cut") / window)).cast("long").alias("sequence_id"),
        F.when(in_last, F.col("cut") - F.array_max(passed)).otherwise(F.col("cut") % window).alias("offset"),
    )
    return pieces.union(whole.select("row", "start", F.col("fits"), F.col("window"), "offset"))


def pack(docs: DataFrame, tokenizer: str, end: int, window: int = WINDOW) -> DataFrame:
    """Packs the tokens of all rows of ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    Returns a row per piece: doc_id, start (the document's tokens before the
    piece), length, ids (little-endian unsigned 32-bit numbers), doc_tokens,
    sequence_id and offset (the sequence's tokens before the piece).  ``end``
    closes each document, so a null or empty text is that one token.
    """
    tokens = cut(tokenize(docs, tokenizer, end), "tokens")
    pieces = plan(tokens.select("row", (F.length("ids") / 4).cast("long").alias("n")), window)
    return tokens.join(pieces, "row").select(
        "doc_id", "start", "length",
        F.substring("ids", (4 * F.col("start") + 1).cast("int"), (4 * F.col("length")).cast("int")).alias("ids"),
        (F.length("ids") / 4).cast("long").alias("doc_tokens"), "sequence_id", "offset",
    )
