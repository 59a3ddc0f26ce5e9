"""Benchmark passages in documents, against a plain search."""

import random
import re

from spreadlog.llm.decontaminate import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, size=10):
    windows = {}
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - size + 1) if found else 0):
            windows.setdefault(tuple(found[i : i + size]), set()).add(item)
    out = []
    for doc, text in docs:
        found, hit, names = words(text), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(found) - length + 1):
                if tuple(found[i : i + length]) in windows:
                    hit.update(range(i, i + length))
                    names |= windows[tuple(found[i : i + length])]
        out.append((doc, len(found), len(hit), tuple(sorted(n for n in names if n))))
    return out


def test_same_as_a_plain_search(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice("ab be cé de el fi go Hi it jo 7 ß".split()) for _ in range(n))
    items = [(str(i), text(rng.choice([1, 2, 5, 12, 30]) + 2)) for i in range(12)]
    items += [("none", None), ("blank", " - "), ("one", "unusual"), (None, "an item that has no id"), ("0", items[3][1])]
    docs = [(i, text(rng.randint(0, 80)) + rng.choice(items[:12])[1].upper() + ", " + text(20)) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "unusual"), (102, "Unusual, unusual"), (None, "so an item that has no id"), (103, items[4][1] * 400)]
    got = contamination(
        spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("words", "row"),
        spark.createDataFrame(items, "item_id string, text string"),
    )
    assert sorted(((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got.collect()), key=str) == sorted(
        plain_search(docs, items), key=str
    )


def test_without_items_nothing_is_contaminated(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id string, text string")
    assert [tuple(r) for r in contamination(docs, none).collect()] == [(1, 3, 0, [])]
    assert contamination(docs.limit(0), none).count() == 0
