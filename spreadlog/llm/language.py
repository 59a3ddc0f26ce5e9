"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in a language's
sample.  A sample of the text's own language has long pieces of it, so few
phrases are needed; the language with the fewest, weighted by the logarithm
of its sample's length, wins (the cross-entropy estimate of Ziv and Merhav).
Phrases are found with the sample's suffix automaton.  Its transitions lie in
one table, so many texts advance by a character at a time in numpy.  A long
text is parsed in pieces side by side; a piece is parsed again from the state
that the one before it ends in, until all fit together.
"""

from __future__ import annotations

from collections import Counter
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlog.llm.tables import kept

#: Characters of a sample per language.
SAMPLE_CHARS = 25_000
#: Characters of a piece; shorter texts are one piece.
PIECE = 512
#: Texts that are parsed together.
ROWS = 400
UNDETERMINED = "und"

Samples = tuple[tuple[str, str], ...]


def learn(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS) -> Samples:
    """A sample of about ``sample_chars`` characters for each language of ``labelled`` (text, lang).

    Different texts are taken in the order of their hash until the sample is
    full.  Each gives up to an eighth of a sample; if that isn't enough, the
    texts' next parts follow.  Rows without language or letters are left out.
    Only the drawn texts, each up to a sample's length, reach the driver.
    """
    part = max(1, sample_chars // 8)
    known = labelled.select("text", "lang").filter("lang is not null and text rlike '\\\\p{L}'").withColumn(
        "hash", F.xxhash64("text")
    )
    # Hashes of one binary digit more are twice as many.
    known = known.withColumn("digits", F.length(F.bin("hash")))
    different = known.select("lang", "hash", "digits", F.least(F.length("text"), F.lit(part)).alias("chars")).distinct()
    sizes = different.groupBy("lang", "digits").agg(F.sum("chars").alias("chars")).orderBy("lang", "digits").collect()
    total: Counter[str] = Counter()
    most: dict[str, int] = {}
    for lang, digits, chars in sizes:
        if total[lang] < sample_chars:
            most[lang] = digits
        total[lang] += chars
    if not most:
        return ()
    drawn = F.lit(False)
    for lang, digits in most.items():
        drawn = drawn | ((F.col("lang") == lang) & (F.col("digits") <= digits))
    start = F.substring("text", 1, sample_chars).alias("text")
    rows = known.filter(drawn).select("lang", "digits", "hash", start).distinct().orderBy("lang", "digits", "hash", "text").collect()
    texts: dict[str, list[str]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(row["text"])
    return tuple((lang, _sample(found, sample_chars, part)) for lang, found in sorted(texts.items()))


def _sample(texts: list[str], size: int, part: int) -> str:
    """The first parts of all texts, then their second parts and so on, until there are ``size`` characters."""
    taken, chars = [], 0
    for at in range(0, size, part):
        for text in texts:
            if chars < size and len(text) > at:
                taken.append(text[at : at + part])
                chars += len(taken[-1])
    return "\n".join(taken)


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``codes``."""
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new, at = len(edges), last
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and code not in edges[at]:
            edges[at][code] = new
            at = link[at]
        if at >= 0:
            after = edges[at][code]
            if length[after] != length[at] + 1:
                copy = len(edges)
                edges.append(dict(edges[after]))
                length.append(length[at] + 1)
                link.append(link[after])
                link[after] = copy
                while at >= 0 and edges[at].get(code) == after:
                    edges[at][code] = copy
                    at = link[at]
                after = copy
            link[new] = after
        last = new
    return edges


class Table:
    """A suffix automaton in two arrays.

    A state is the place where its transitions start: the one for ``code`` is
    at ``state + code`` if that cell names the state as its owner.  Cells that
    one state leaves free are used by others.
    """

    def __init__(self, edges: list[dict[int, int]], width: int) -> None:
        unknown = len(edges)  # the state after a letter that the sample lacks
        edges = [{code: edges[0].get(code, unknown) for code in range(width)}, *edges[1:], {}]
        size = sum(map(len, edges)) + 2 * width + len(edges)
        free, used = bytearray(b"\1") * size, bytearray(size)
        place, start, many = np.zeros(len(edges), np.int64), width, 0
        # States with many transitions come first; single ones fill the gaps that they leave.
        for state in sorted(range(len(edges)), key=lambda s: -len(edges[s])):
            codes = sorted(edges[state])
            if min(len(codes), 2) != many:
                start, many = width, min(len(codes), 2)
            while True:
                start = free.find(1, start)
                if start < 0 or start + width > len(free):
                    start = max(width, len(free) - width) if start < 0 else start
                    free, used = free + bytearray(b"\1") * size, used + bytearray(size)
                    continue
                base = start - (codes[0] if codes else 0)
                if not used[base] and all([free[base + c] for c in codes]):
                    break
                start += 1
            place[state], used[base] = base, 1
            for code in codes:
                free[base + code] = 0
        self.owner, self.to = np.full(len(free) + width, -1, np.int32), np.zeros(len(free) + width, np.int32)
        for state, out in enumerate(edges):
            for code, to in out.items():
                self.owner[place[state] + code], self.to[place[state] + code] = place[state], place[to]
        self.root = int(place[0])
        self.first = self.to[self.root : self.root + width].copy()

    def parse(self, columns: list[np.ndarray], state: np.ndarray) -> np.ndarray:
        """Moves ``state`` over the columns and returns how many new phrases begin in each row.

        Columns hold a code for each row that is long enough, longest rows first.
        """
        begun = np.zeros(len(state), np.int32)
        for codes in columns:
            now = state[: len(codes)]
            cell = now + codes
            breaks = self.owner.take(cell) != now
            begun[: len(codes)] += breaks
            after = self.to.take(cell)
            np.copyto(after, self.first.take(codes), where=breaks)
            state[: len(codes)] = after
        return begun


def _columns(pieces: list[np.ndarray]) -> list[np.ndarray]:
    """The first codes of all pieces, then the second ones and so on; longer pieces must come first."""
    grid = np.zeros((len(pieces), len(pieces[0]) if pieces else 0), np.int32)
    for row, piece in zip(grid, pieces):
        row[: len(piece)] = piece
    lengths = -np.array([len(p) for p in pieces])
    counts = np.searchsorted(lengths, -np.arange(grid.shape[1]), "left")
    return [column[:n] for column, n in zip(np.ascontiguousarray(grid.T), counts)]


class CrossParser:
    """Counts the phrases that texts need under each language's sample."""

    def __init__(self, samples: Samples) -> None:
        letters = sorted({c for _, text in samples for c in text.lower() if c.isalpha()})
        own = {c: i + 1 for i, c in enumerate(letters)}
        self.width = len(letters) + 2  # 0: no letter, the last one: a letter that no sample has
        self.code = np.array(
            [own.get(chr(i).lower(), self.width - 1) if chr(i).isalpha() else 0 for i in range(0x110000)], np.int32
        )
        self.languages = [lang for lang, _ in samples]
        self.tables, self.weight = [], []
        for _, text in samples:
            codes = self.encode(text)
            self.tables.append(Table(suffix_automaton(codes.tolist()), self.width))
            # A phrase of one letter costs as much as naming the letter, however short the sample.
            self.weight.append(np.log2(max(len(codes) + 1, self.width)))

    def encode(self, text: str) -> np.ndarray:
        """Codes of the characters; a run of characters that are no letters is one."""
        codes = self.code[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        return codes[(codes > 0) | np.concatenate([[True], codes[:-1] > 0])] if len(codes) else codes

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases of each encoded text (rows) under each language (columns); one for an empty text."""
        pieces = [(i, at, text[at : at + PIECE]) for i, text in enumerate(texts) for at in range(0, len(text), PIECE)]
        order = sorted(range(len(pieces)), key=lambda k: -len(pieces[k][2]))
        texts_of = np.array([pieces[k][0] for k in order], np.int64)
        places = np.argsort(order)
        # The row of the piece before each one, or -1 for the first of a text.
        before = np.array([places[k - 1] if pieces[k][1] else -1 for k in order], np.int64)
        codes = [pieces[k][2] for k in order]
        columns = _columns(codes)
        out = np.ones((len(texts), len(self.tables)))
        for j, table in enumerate(self.tables):
            start = np.full(len(order), table.root, np.int32)
            end = start.copy()
            begun = table.parse(columns, end)
            while len(wrong := np.flatnonzero((before >= 0) & (start != end[before]))):
                start[wrong] = end[before[wrong]]
                state = start[wrong]
                begun[wrong] = table.parse(_columns([codes[k] for k in wrong]), state)
                end[wrong] = state
            out[:, j] += np.bincount(texts_of, begun, len(texts))
        return out

    def judge(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and by which part the runner-up needs more."""
        encoded = [self.encode(t or "") for t in texts]
        has_letters = np.array([bool(e.any()) for e in encoded], bool)
        if not self.languages or not texts:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        cost = self.phrases(encoded) * self.weight
        best = cost.argmin(axis=1)
        low = cost[np.arange(len(cost)), best]
        cost[np.arange(len(cost)), best] = np.inf
        margin = np.where(has_letters, 1 - low / np.maximum(cost.min(axis=1), 1e-9), 0.0)
        return [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, has_letters)], margin.clip(0, 1)


def language_of(text: Column | str, samples: Samples) -> Column:
    """Struct (lang, score) of each text.

    ``lang`` is a language of ``samples``, or ``und`` for a text that is null
    or has no letter, and whenever there are no samples.  ``score`` runs from
    0 (another language fits as well) to 1.  Ties go to the first language in
    alphabetical order.
    """

    @F.arrow_udf("lang string, score double")
    def run(texts: pa.Array) -> pa.Array:
        found = [kept(CrossParser, samples).judge(texts[i : i + ROWS].to_pylist()) for i in range(0, len(texts), ROWS)]
        lang = pa.array([x for part, _ in found for x in part], pa.string())
        return pa.StructArray.from_arrays([lang, pa.array(np.concatenate([[], *(s for _, s in found)]))], ["lang", "score"])

    return run(text)
