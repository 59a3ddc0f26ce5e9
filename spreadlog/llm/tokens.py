"""Token ids of texts, with a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlog.llm.tables import in_parts, kept

#: Rows whose words are looked up together.
ROWS = 1000
#: Words of Latin letters, in lower case, and the punctuation that may follow; every supported vocabulary splits there.
_LETTERS = re.compile(r"[a-zß-öø-ÿ]+")
_PUNCTUATION = ".,;:!?*$%&#|"


class Memory:
    """Ids of words by the words' 64-bit hashes, in arrays: about 30 bytes a word."""

    #: Words remembered; frequent ones come early.
    SIZE = 250_000

    def __init__(self) -> None:
        self.keys, self.starts, self.ends = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int32)
        self.ids = bytearray()

    def find(self, keys: np.ndarray) -> list[bytes | None]:
        if not len(self.keys):
            return [None] * len(keys)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found, starts = self.keys[at] == keys, self.starts[at]
        ends = starts + self.ends[at]
        return [bytes(self.ids[a:b]) if ok else None for ok, a, b in zip(found.tolist(), starts.tolist(), ends.tolist())]

    def add(self, keys: np.ndarray, ids: list[bytes]) -> None:
        """``keys`` must be new."""
        if len(self.keys) >= self.SIZE or not ids:
            return
        lengths = np.fromiter(map(len, ids), np.int32, len(ids))
        starts = len(self.ids) + np.cumsum(lengths, dtype=np.int64) - lengths
        self.ids += b"".join(ids)
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, at, keys[order])
        self.starts = np.insert(self.starts, at, starts[order])
        self.ends = np.insert(self.ends, at, lengths[order])


def _keys(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


class WordCache:
    """Encodes texts word by word and remembers the ids of each word.

    Meant for vocabularies that drop white space and never join what it
    separates.  ``ids`` are little-endian unsigned 32-bit numbers.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        if self.tokenizer.encode("Aa", add_special_tokens=False).ids != self.tokenizer.encode("aa", add_special_tokens=False).ids:
            raise ValueError(f"{path} tells capital letters apart")
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known = Memory()

    def _encode(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """The same for words of letters only: as one text, cut after the ids that end a word."""
        ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(words):  # a vocabulary that doesn't mark word ends
            return self._encode(words)
        data = ids.tobytes()
        return [data[4 * a : 4 * b] for a, b in zip([0, *ends[:-1]], ends)]

    def _look_up(self, words: list[str]) -> list[bytes]:
        """The ids of each word; words of letters are remembered in lower case and without punctuation."""
        stems = [w.rstrip(_PUNCTUATION).lower() for w in words]
        ids = self.known.find(_keys(stems))
        letters = [s for s in {s for s, x in zip(stems, ids) if x is None} if _LETTERS.fullmatch(s)]
        new = [x for i in range(0, len(letters), 1000) for x in self._encode_letters(letters[i : i + 1000])]
        self.known.add(_keys(letters), new)
        fresh = dict(zip(letters, new))
        ids = [fresh.get(s) if x is None else x for s, x in zip(stems, ids)]
        rest = {w[len(s) :] if x else w for w, s, x in zip(words, stems, ids) if not x or len(w) > len(s)}
        rest = dict(zip(rest, self._encode(list(rest))))
        return [
            x if x and len(w) == len(s) else x + rest[w[len(s) :]] if x else rest[w] for w, s, x in zip(words, stems, ids)
        ]

    def encode(self, texts: pa.StringArray) -> Iterator[bytes]:
        """The ids of each text; none for a null text."""
        words = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        ids = pa.array(self._look_up(coded.dictionary.to_pylist()), pa.binary()).take(coded.indices)
        # Texts' words lie behind each other, so each text's ids are one slice.
        ends = np.frombuffer(ids.buffers()[1], np.int32, len(ids) + 1)[words.offsets.to_numpy()]
        data = ids.buffers()[2].to_pybytes() if ids.buffers()[2] else b""
        return (data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()))


def _cache(path: str) -> WordCache:
    return kept(WordCache, path if os.path.exists(path) else SparkFiles.get(os.path.basename(path)))


def tokenize(docs: DataFrame, tokenizer: str, end: int | None = None) -> DataFrame:
    """(row, doc_id, ids) of every row of ``docs`` (doc_id, text).

    ``tokenizer`` is the path of a vocabulary file on every machine, or the
    name of one added with ``SparkContext.addFile``.  ``end`` is put after
    each text.  ``ids`` holds little-endian unsigned 32-bit numbers; a null
    text is empty.  ``row`` numbers the rows, rising within a partition.
    """
    last = b"" if end is None else np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, ROWS):
            ids = [x + last for x in _cache(tokenizer).encode(part.column(2))]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(ids, pa.binary())], ["row", "doc_id", "ids"])

    kept = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
    )
    return kept.mapInArrow(run, "row long, doc_id long, ids binary")
