"""Near duplicates by SimHash fingerprints.

A text's fingerprint has 64 bits; similar texts differ in few of them.  Texts
whose fingerprints differ in at most ``max_bits`` bits are linked, and every
group of texts that links connect is one component.

Finding links: the 64 bits are cut into blocks.  Two fingerprints that differ
in at most ``max_bits`` bits agree in all but ``max_bits`` blocks, so they
share the value of at least one choice of ``blocks - max_bits`` blocks.
Joining on these values finds every link; the bit distance is then checked.

Copies cannot flood the join.  Equal fingerprints are one row in it, and no
more than 2,081 different fingerprints can lie within four bits of each other
(a ball of radius two), so a group of any size gives few links per row.  Wider
keys are taken as the number of fingerprints grows, which keeps the rows per
key few; every width finds the same links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlog.llm.components import components
from spreadlog.llm.tables import cut, in_parts

#: Seed of XXH64, the one of Spark's own ``xxhash64``.
SEED = 42
#: Lower-cases A-Z in UTF-8 bytes and leaves all else.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: The eight bits of each byte value, lowest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """SimHash of the word shingles of a UTF-8 text, as an unsigned number.

    Words are runs of anything but ASCII white space.  A bit is set if more
    than half of the shingles' hashes have it.  A text with fewer words than a
    shingle counts as one shingle; without words it has fingerprint zero.
    """
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    n, joined = max(1, len(words) - shingle + 1), b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[: n - 1] + 1]).tolist()
    ends = ends[-n:].tolist()
    hash_of = xxhash.xxh64_intdigest
    hashes = np.array([hash_of(joined[a:b], SEED) for a, b in zip(starts, ends)], np.uint64)
    by_byte = hashes.astype("<u8").view(np.uint8).reshape(n, 8)
    counts = np.concatenate([np.bincount(by_byte[:, i], minlength=256) @ BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, bits) of every row of ``docs``, which needs columns doc_id and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            bits = [fingerprint(t, shingle) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            signed = pa.array(np.array(bits, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), signed], ["doc_id", "bits"])

    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return kept.mapInArrow(run, "doc_id long, bits long")


def block_keys(bits: Column, max_bits: int, blocks: int) -> Column:
    """The values of every choice of ``blocks - max_bits`` of the blocks, each with its choice."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, blocks - max_bits)):
        mask = sum(chosen)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(i).alias("choice"), bits.bitwiseAND(F.lit(mask).cast("long")).alias("value")))
    return F.array(*keys)


def blocks_for(rows: int, max_bits: int) -> int:
    """Blocks whose keys are a few bits wider than ``rows`` needs to be told apart."""
    blocks = max_bits + 1
    while 64 * (blocks - max_bits) / blocks < log2(rows + 1) + 2 and blocks < max_bits + 5:
        blocks += 1
    return blocks


def links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) for all rows of ``nodes`` (node, bits) whose bits differ in at most ``max_bits`` places."""
    keyed = nodes.select(
        "node", "bits", F.explode(block_keys(F.col("bits"), max_bits, blocks_for(nodes.count(), max_bits))).alias("key")
    ).select("node", "bits", "key.choice", "key.value")
    a, b = keyed.alias("a"), keyed.alias("b")
    near = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= max_bits
    same = (F.col("a.choice") == F.col("b.choice")) & (F.col("a.value") == F.col("b.value"))
    found = a.join(b, same & (F.col("a.node") < F.col("b.node")) & near)
    return found.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint, component_id.

    ``fingerprint`` is in 16 hexadecimal digits; ``component_id`` is the
    smallest doc_id that links reach, the row's own included.  A null text
    counts as empty.  Rows without a doc_id link nothing; they get the
    component of their fingerprint if another row has the same, else null.
    """
    prints = cut(fingerprints(docs, shingle), "fingerprints")
    nodes = cut(
        prints.filter("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node")), "fingerprint-nodes"
    )
    groups = components(links(nodes, max_bits))
    of_bits = nodes.join(groups, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(of_bits, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
