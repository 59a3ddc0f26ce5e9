"""Token counts of texts, without making their ids.

A byte-level vocabulary first splits a text into words ("pre-tokens") and then
codes each word for itself.  So the pieces of a word are counted once for the
whole corpus, and a text's count is the sum over its words.

The most frequent words are sent to every task, which sums them up where it
splits the text.  Only a text's rarer words are joined by shuffle.  None of
them can be a hot key: a word rarer than ``COMMON`` others makes up at most
one part in ``COMMON`` of the corpus.

Texts are first cut at spaces, which is quick, and only different phrases are
split into words.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlog.llm.tables import cut, in_parts, kept

#: Words sent to every task, and the most characters one may have: a few MB.
COMMON, COMMON_LENGTH = 100_000, 32
#: Phrases that a task keeps in memory.
KEPT = 200_000
#: Stands for the unknown pieces of a rare word; larger than any text's count.
RARE = 1 << 40
#: How byte-level vocabularies split texts into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: A space inside a longer run of white space, where a text can't simply be cut.
_RUN = re.compile(r"\s (?:\s|$)")


def _newer_characters() -> re.Pattern:
    """Matches characters added since Unicode 3.2, whose classes differ from library to library, and all beyond 16 bits."""
    old = unicodedata.ucd_3_2_0.category
    return re.compile("[" + "".join(f"\\u{i:04x}" for i in range(0x10000) if old(chr(i)) == "Cn") + "\U00010000-\U0010ffff]")


class Splitter:
    """Splits texts into words as the vocabulary file ``path`` does, and counts the pieces of words."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core
        self.tokenizer = Tokenizer.from_file(path)
        kind = repr(self.tokenizer.pre_tokenizer)
        if self.tokenizer.normalizer or "ByteLevel(" not in kind or "add_prefix_space=False" not in kind or "use_regex=True" not in kind:
            raise ValueError(f"{path} is no byte-level vocabulary with the usual word pattern")
        added = self.tokenizer.get_added_tokens_decoder().values()
        if any(t.single_word or t.lstrip or t.rstrip for t in added):
            raise ValueError(f"{path} has added tokens that depend on their surroundings")
        self.names = sorted((t.content for t in added), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, self.names)))
        self.newer = _newer_characters()

    def words(self, text: str) -> list[str]:
        """The words of a text without added tokens."""
        if text.isascii() or not self.newer.search(text):
            return WORDS.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def phrase(self, phrase: str) -> list[str]:
        """The words of a phrase, the first one with its space."""
        stem = phrase.rstrip(".,;:!?")
        if stem.isalpha() and max(stem) < "\u0200":  # most phrases are one Latin word
            return [" " + stem] if len(stem) == len(phrase) else [" " + stem, phrase[len(stem) :]]
        return self.words(" " + phrase)

    def cut(self, text: str) -> tuple[int, list[str], list[str]]:
        """How many added tokens ``text`` has, some of its words, and phrases that hold all others.

        Each phrase follows a space, which belongs to its first word.
        """
        parts = self.added.split(text) if any(name in text for name in self.names) else [text]
        words, phrases = [], []
        for part in parts:
            if _RUN.search(part):
                words += self.words(part)
            else:
                first, *rest = part.split(" ")
                words += self.words(first)
                phrases += rest
        return len(parts) - 1, words, phrases

    def pieces(self, words: list[str]) -> list[int]:
        return [len(x.ids) for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def _splitter(path: str) -> Splitter:
    return kept(Splitter, path if os.path.exists(path) else SparkFiles.get(os.path.basename(path)))


def word_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(word, times, pieces): every different word of all texts, how often it occurs and how many tokens it is."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, counts, phrases = _splitter(tokenizer), Counter(), Counter()

        def out() -> pa.RecordBatch:
            for phrase, times in phrases.items():
                for word in splitter.phrase(phrase):
                    counts[word] += times
            found = pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())
            counts.clear()
            phrases.clear()
            return pa.RecordBatch.from_arrays(list(found), ["word", "times"])

        for part in in_parts(batches):
            for text in part.column(0).to_pylist():
                _, words, rest = splitter.cut(text or "")
                counts.update(words)
                phrases.update(rest)
            if len(counts) + len(phrases) > KEPT:
                yield out()
        yield out()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, 10_000):
            pieces = pa.array(_splitter(tokenizer).pieces(part.column(0).to_pylist()), pa.int32())
            yield pa.RecordBatch.from_arrays([*part.columns, pieces], ["word", "times", "pieces"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(tally, "word string, times long")
    return counted.groupBy("word").agg(F.sum("times").alias("times")).mapInArrow(measure, "word string, times long, pieces int")


class Totals(dict):
    """Pieces of phrases, counted when first asked for; each word not in ``common`` adds ``RARE``."""

    def __init__(self, splitter: Splitter, common: dict[str, int]) -> None:
        self.splitter, self.common = splitter, common

    def of_words(self, words: list[str]) -> int:
        return sum([self.common.get(word, RARE) for word in words])

    def __missing__(self, phrase: str) -> int:
        total = self.of_words(self.splitter.phrase(phrase))
        if len(self) < KEPT:  # frequent phrases come early
            self[phrase] = total
        return total

    def of(self, text: str) -> tuple[int, Counter[str]]:
        """The pieces of all common words of ``text``, and how often it has each other one."""
        total, words, phrases = self.splitter.cut(text)
        found = list(map(self.__getitem__, phrases))
        total += self.of_words(words) + sum(found)
        for phrase, pieces in zip(phrases, found):
            if pieces >= RARE:
                words += self.splitter.phrase(phrase)
        return total % RARE, Counter(word for word in words if word not in self.common)


def _most_common(pieces: DataFrame, limit: int) -> DataFrame:
    """The most frequent words of up to ``COMMON_LENGTH`` characters, ``limit`` at most."""
    # Frequencies are told apart to a twentieth, so there are few steps to look at.
    step = F.floor(F.log2("times") * 16)
    short = pieces.filter(F.length("word") <= COMMON_LENGTH)
    least = None
    for row in sorted(short.groupBy(step.alias("step")).count().collect(), reverse=True):
        limit -= row["count"]
        if limit < 0:
            break
        least = row["step"]
    return short.filter(F.lit(False) if least is None else step >= least)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes (in UTF-8) and n_tokens.

    ``tokenizer`` is the path of a byte-level vocabulary file on every
    machine, or the name of one added with ``SparkContext.addFile``.  Strings
    of its added tokens count as one token.  A null text counts as empty;
    repeated rows are counted each for itself.
    """
    pieces = cut(word_pieces(docs, tokenizer), "word-pieces")
    common = {r["word"]: r["pieces"] for r in _most_common(pieces, COMMON).select("word", "pieces").collect()}
    sent = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Totals(_splitter(tokenizer), sent.value)
        for part in in_parts(batches):
            texts = [text or "" for text in part.column(2).to_pylist()]
            sizes, found = [len(text.encode()) for text in texts], [totals.of(text) for text in texts]
            sums, rare = [total for total, _ in found], [list(others.items()) for _, others in found]
            kind = pa.map_(pa.string(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(rare, kind)],
                ["row", "doc_id", "n_bytes", "known", "rare"],
            )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, n_bytes long, known long, rare map<string,int>"
    counted = cut(rows.mapInArrow(run, schema), "word-counts")
    rare = counted.select("row", F.explode("rare").alias("word", "times")).join(pieces.select("word", "pieces"), "word")
    sums = rare.groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("more"))
    return counted.join(sums, "row", "left").select(
        "doc_id", "n_bytes", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_tokens")
    )
