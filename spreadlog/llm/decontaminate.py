"""Finding benchmark passages in a corpus by a prefix-filtered set join.

An item's windows are its runs of ``window`` consecutive words; a shorter item
is one window.  A document is contaminated where one of them occurs in it.

Each window is a set of overlapping shingles.  A text that holds the window
holds all of them, so it is enough to look for one: the rarest in the corpus
(the necessary prefix when shingles are ordered by rarity and all must
match).  Documents are joined to windows on that shingle only.  Its place in
the window says where the window must start and end, which discards places
too near the text's ends, and the words there are then compared.

Words are compared as 64-bit hashes.  Before anything is shuffled, a bitmap of
fixed size, made from the wanted shingles, discards nearly all others; what it
lets through wrongly is discarded by the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlog.llm.tables import cut, in_parts

WINDOW = 10
#: Words of a shingle; windows of fewer words are one shingle.
SHINGLE = 3
#: The bitmap has two to this power bits, 1 MB.
BITMAP = 23

#: A-Z lower-cased, all bytes that are no part of a word zero.
_WORD_BYTES = np.array(
    [b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8
)
#: A random 64-bit number for each byte value, and an odd base with its inverse.
_BYTE_CODES = np.random.Generator(np.random.PCG64(1)).integers(0, 2**64, 256, np.uint64)
_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]).cumprod(dtype=np.uint64)


class WordHashes:
    """Hashes of the words of many texts at once; words are runs of 0-9, a-z (A-Z too) and all beyond ASCII."""

    #: Bytes taken together, which bounds the memory used.
    SIZE = 1 << 19

    def __init__(self) -> None:
        self.up, self.down = _powers(_BASE, self.SIZE), _powers(_INVERSE, self.SIZE)

    def of(self, texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yields (number of the first text, hashes of the words, words up to the end of each text)."""
        first, size = 0, 0
        for i, text in enumerate(texts):
            if size and size + len(text or b"") >= self.SIZE:
                yield first, *self._hash(texts[first:i])
                first, size = i, 0
            size += len(text or b"") + 1
        if texts:
            yield first, *self._hash(texts[first:])

    def _hash(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        data = _WORD_BYTES[np.frombuffer(b"\n".join(t or b"" for t in texts) + b"\n", np.uint8)]
        if len(data) > len(self.up):  # one text longer than SIZE
            self.up, self.down = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
        inside = np.concatenate([[0], (data > 0).view(np.int8), [0]])
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([[np.uint64(0)], (_BYTE_CODES[data] * self.up[: len(data)]).cumsum(dtype=np.uint64)])
        hashes = (sums[ends] - sums[starts]) * self.down[starts] * _MIX
        text_ends = np.cumsum([len(t or b"") + 1 for t in texts])
        return hashes ^ (hashes >> np.uint64(32)), np.searchsorted(starts, text_ends)


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    n = max(0, len(words) - size + 1)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = (out ^ words[i : i + n]) * _MIX
        out ^= out >> np.uint64(29)
    return out


def _windows(items: DataFrame, window: int) -> DataFrame:
    """(item_id, words): every window of every item, its words as hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHashes()
        for batch in in_parts(batches):
            for first, words, ends in hasher.of(batch.column(1).cast(pa.binary()).to_pylist()):
                words, rows, lists = words.view(np.int64), [], []
                for i, (a, b) in enumerate(zip([0, *ends[:-1]], ends)):
                    found = [words[j : j + window] for j in range(a, max(a + 1, b - window + 1))] if b > a else []
                    lists += [x[: b - a] for x in found]
                    rows += [first + i] * len(found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(lists, pa.list_(pa.int64()))],
                    ["item_id", "words"],
                )

    kept = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    return kept.mapInArrow(run, "item_id string, words array<long>")


def _window_shingles(windows: DataFrame) -> DataFrame:
    """(window, words, place, size, shingle): every shingle of every different window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            rows, places, sizes, hashes = [], [], [], []
            for i, words in enumerate(batch.column(1).to_pylist()):
                size = min(SHINGLE, len(words))
                found = _shingles(np.array(words, np.int64).view(np.uint64), size)
                rows += [i] * len(found)
                places += range(len(found))
                sizes += [size] * len(found)
                hashes.append(found)
            hashes = np.concatenate(hashes).view(np.int64) if hashes else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(rows, pa.int64())) for c in batch.columns),
                 pa.array(places, pa.int32()), pa.array(sizes, pa.int32()), pa.array(hashes, pa.int64())],
                ["window", "words", "place", "size", "shingle"],
            )

    return windows.mapInArrow(run, "window long, words array<long>, place int, size int, shingle long")


class Bitmap:
    """Says of a shingle that it may be wanted, or that it surely isn't."""

    def __init__(self, wanted: DataFrame) -> None:
        """``wanted`` has columns shingle and size.  At most one number per 64 bits reaches the driver."""
        slot = F.pmod(F.col("shingle"), F.lit(1 << BITMAP))
        rows = wanted.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(
            F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits")
        ).collect()
        self.bits = np.zeros(1 << (BITMAP - 6), np.int64)
        for at, bits in rows:
            self.bits[at] = bits
        self.sizes = [r[0] for r in wanted.select("size").distinct().orderBy("size").collect()]

    def places(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(size, places, hashes) of the shingles of ``words`` that may be wanted."""
        for size in self.sizes:
            found = _shingles(words, size)
            slot = found & np.uint64((1 << BITMAP) - 1)
            hit = (self.bits.view(np.uint64)[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1)
            at = np.flatnonzero(hit)
            yield size, at, found[at]


def _counts(docs: DataFrame, bitmap: Bitmap) -> DataFrame:
    """(shingle, n): how often each shingle that the bitmap lets through occurs in the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHashes()
        for batch in in_parts(batches):
            parts = [np.empty(0, np.uint64)]
            for _, words, _ in hasher.of(batch.column(0).cast(pa.binary()).to_pylist()):
                parts += [found for _, _, found in bitmap.places(words)]
            found, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["shingle", "n"])

    texts = docs.select(F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def _places(docs: DataFrame, bitmap: Bitmap, window: int) -> DataFrame:
    """(row, doc_id, n_words, places): where each document may hold the prefix of a window.

    A place has the shingle, its position and the words around it, which are
    all that a window through it can cover.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHashes()
        for batch in in_parts(batches):
            n_words, places = [], []
            for _, words, ends in hasher.of(batch.column(2).cast(pa.binary()).to_pylist()):
                starts = np.concatenate([[0], ends[:-1]])
                own = [[] for _ in ends]
                for size, at, found in bitmap.places(words):
                    owner = np.searchsorted(ends, at, "right")
                    inside = at + size <= ends[owner]
                    for doc, i, shingle in zip(owner[inside], at[inside], found[inside].view(np.int64)):
                        a, b = max(starts[doc], i + size - window), min(ends[doc], i + window)
                        around = words[a:b].view(np.int64)
                        own[doc].append({"shingle": shingle, "at": i - starts[doc], "first": a - starts[doc], "around": around})
                n_words += (ends - starts).tolist()
                places += own
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n_words, pa.int64()), pa.array(places, kind)],
                ["row", "doc_id", "n_words", "places"],
            )

    kind = pa.list_(pa.struct(
        [("shingle", pa.int64()), ("at", pa.int64()), ("first", pa.int64()), ("around", pa.list_(pa.int64()))]
    ))
    kept = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
    )
    return kept.mapInArrow(run, "row long, doc_id long, n_words long, "
                           "places array<struct<shingle: long, at: long, first: long, around: array<long>>>")


def contaminated_spans(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Where windows of ``items`` (item_id, text) occur in ``docs`` (doc_id, text).

    Returns three tables: (row, doc_id, n_words) for each row of ``docs``;
    (row, start, length, window) for each occurrence, in words; and (window,
    item_id) for each item that has the window.  Null and wordless texts have
    no windows and no words.
    """
    windows = cut(
        _windows(items, window).withColumn("window", F.xxhash64("words")), "benchmark-windows"
    )
    shingles = cut(_window_shingles(windows.select("window", "words").distinct()), "benchmark-shingles")
    counts = _counts(docs, Bitmap(shingles))
    rarest = F.struct("n", "shingle", "place")
    prefixes = cut(
        shingles.join(counts, "shingle").groupBy("window")
        .agg(F.min_by(F.struct("shingle", "place", "size", "words"), rarest).alias("p"), F.count(F.lit(1)).alias("found"))
        .filter(F.col("found") == F.size("p.words") - F.col("p.size") + 1)  # all shingles occur somewhere
        .select("window", "p.*"),
        "window-prefixes",
    )
    scanned = cut(_places(docs, Bitmap(prefixes), window), "prefix-places")
    start = F.col("at") - F.col("place")
    hits = (
        scanned.select("row", F.explode("places").alias("p")).select("row", "p.*")
        .join(prefixes, "shingle")
        .filter((start >= F.col("first"))
                & (F.slice("around", F.greatest(start - F.col("first"), F.lit(0)).cast("int") + 1, F.size("words")) == F.col("words")))
        .select("row", start.alias("start"), F.size("words").cast("long").alias("length"), "window")
        .distinct()
    )
    return scanned.select("row", "doc_id", "n_words"), hits, windows.select("window", "item_id").distinct()


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit, items.

    ``n_hit`` counts the words inside occurrences of the items' windows,
    ``items`` lists the items they belong to, sorted.  Repeated rows are
    judged each for itself; items without an id are found but not listed.
    """
    rows, hits, owners = contaminated_spans(docs, items, window)
    hits = cut(hits, "contaminated-spans")
    covered = F.aggregate(
        F.sort_array(F.collect_set(F.struct("start", F.expr("start + length").alias("end")))),
        F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("upto")),
        lambda done, span: F.struct(
            (done["hit"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["upto"]))).alias("hit"),
            F.greatest(done["upto"], span["end"]).alias("upto"),
        ),
        lambda done: done["hit"],
    )
    words = hits.groupBy("row").agg(covered.alias("n_hit"))
    listed = (
        hits.select("row", "window").distinct().join(owners, "window")
        .groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    return rows.join(words, "row", "left").join(listed, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
