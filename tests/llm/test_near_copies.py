"""Fingerprints, links between them, and components, against brute force."""

import random

import xxhash

from spreadlog.llm.components import components
from spreadlog.llm.simhash import blocks_for, fingerprint, links, near_duplicates


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_their_definition():
    texts = ["", " \t\n", "One", "a b c", "A b c d É é", "x y z w " * 50, "one\x0btwo  three\nfour five"]
    assert [fingerprint(t.encode()) for t in texts] == [slow_fingerprint(t) for t in texts]
    assert fingerprint(None) == 0


def test_every_link_is_found_and_no_other(spark):
    rng = random.Random(3)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    values = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for s in seeds for _ in range(6)}
    rows = [(i, v - (v >> 63 << 64)) for i, v in enumerate(sorted(values))]
    found = {tuple(r) for r in links(spark.createDataFrame(rows, "node long, bits long"), 4).collect()}
    mask = 2**64 - 1
    assert found == {
        (i, j) for i, a in rows for j, b in rows if i < j and ((a ^ b) & mask).bit_count() <= 4
    }
    assert blocks_for(10, 4) < blocks_for(10**9, 4)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    star = [(100 + i, 100) for i in range(1, 30)]
    edges = spark.createDataFrame([*chain, *star, (7, 3), (3, 7), (5, 5)], "a long, b long")
    got = dict(components(edges).collect())
    assert got == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 130)}, 3: 3, 7: 3}


def test_copies_null_ids_and_empty_tables(spark):
    text = "the same words in the same order make the same fingerprint"
    docs = spark.createDataFrame(
        [(5, text, 1), (2, text.upper(), 1), (None, text, 1), (9, None, 1), (8, "", 1), (3, "something else", 1)],
        "doc_id long, text string, bits int",
    )
    got = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {(5, 2), (2, 2), (None, 2), (9, 8), (8, 8), (3, 3)}
    assert near_duplicates(docs.limit(0)).count() == 0
