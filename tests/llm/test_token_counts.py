"""Token counts against the vocabulary's own library."""

import os

import pytest

from spreadlog.llm import counting
from spreadlog.llm.queries import vocabulary

tokenizers = pytest.importorskip("tokenizers")
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
#: Made-up texts: white space of many kinds, contractions, added tokens, new and unassigned characters.
TEXTS = [
    None, "", " ", "  \n\n  x ", "don't I'LL they've 's", "a  b  c　　d\t\te\x1c\x1df", "<|endoftext|>", "x<|endoftext|> y<|endoftext|><|endoftext|>",
    "<|endoftext", "ÀÉ été ßtraße", "中文 текст १२३ ²³½", "🙂🙂 👩‍👩‍👧 \U0001fae0\U000e0041", "꟎՘x \U0003fc3b", "x1y2--- ***!!", "é combining",
    "supercalifragilistic " * 300, "ab" * 50_000, " " * 5000 + "end",
]


@pytest.mark.parametrize("common", [0, 5, 100_000])
def test_counts_are_those_of_the_library(spark, monkeypatch, common):
    monkeypatch.setattr(counting, "COMMON", common)
    path = vocabulary(name="byte_bpe_50k.json")
    rows = [(i, t, 5) for i, t in enumerate(TEXTS * 3)] + [(3, "other text", 1), (None, "no id", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(4)
    library = tokenizers.Tokenizer.from_file(path)
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows]
    got = [tuple(r) for r in counting.count_tokens(docs, path).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert counting.count_tokens(docs, vocabulary(name="byte_bpe_50k.json")).count() == 0


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        counting.Splitter(vocabulary())
