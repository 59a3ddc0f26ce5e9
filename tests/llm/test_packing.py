"""Token ids and packed sequences: an exact round trip."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from spreadlog.llm.packing import combinations, nnls, pack, repeat_counts
from spreadlog.llm.queries import vocabulary
from spreadlog.llm.tokens import WordCache

tokenizers = pytest.importorskip("tokenizers")
ODD = [None, "", "  ", "Don't stop!!", "İstanbul ΣΑΣ été É", "a\tb c\r\nd", "<|endoftext|> x", "word, word. WORD|", "x1y2 --- ***", "中文 текст 🙂"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_ids_are_those_of_the_tokenizer():
    tokenizer, cache = tokenizers.Tokenizer.from_file(vocabulary()), WordCache(vocabulary())
    for _ in range(2):  # then from memory
        got = [np.frombuffer(x, "<u4").tolist() for x in cache.encode(pa.array(ODD, pa.string()))]
        assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in ODD]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_every_token_is_in_one_place(spark):
    rng = random.Random(1)
    texts = [*ODD, *(" ".join(rng.choices(["the", "of", "sun,"], k=rng.choice([3, 90, 300, 2500]))) for _ in range(150))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = pack(docs, vocabulary(), 2, window=256).collect()
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary())
    back, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.start == len(back.setdefault(r.doc_id, []))
        back[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert back == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    for pieces in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(pieces)]).tolist()]
        assert [at for at, _ in sorted(pieces)] == ends[:-1]
        assert ends[-1] & (ends[-1] - 1) == 0 and ends[-1] <= 256
    assert pack(docs.limit(0), vocabulary(), 2).count() == 0


def test_least_squares_are_optimal_and_repeats_fit():
    rng = np.random.default_rng(2)
    a, b = rng.random((12, 30)), rng.random(12) * 10
    x = nnls(a, b)
    gradient = a.T @ (b - a @ x)
    assert (x >= 0).all() and gradient.max() < 1e-5 and np.abs(gradient[x > 0]).max() < 1e-5
    histogram = np.r_[0, rng.integers(0, 1000, 63)]
    used = np.zeros(64, int)
    for lengths, repeats in repeat_counts(histogram):
        assert sum(lengths) == 64
        np.add.at(used, lengths, repeats)
    assert (used <= histogram).all() and used.sum() > 0.5 * histogram.sum()
    assert combinations(6).sum() > 0
