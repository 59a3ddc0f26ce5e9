"""Finding credentials in texts, with a trigram index in front of the patterns.

From each pattern a Boolean query over trigrams is derived that every match
satisfies: ``api_?key`` needs "api", "pik", "ike", "key" or "api", "pi_",
"i_k", "_ke", "key".  Postings say which texts have which of the trigrams that
the queries name; intersecting them leaves few texts, and only these are held
against the pattern.  A pattern without mandatory trigrams is run on all.
"""

from __future__ import annotations

from functools import reduce
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlog.llm.tables import cut, light


class Rule(NamedTuple):
    """A kind of secret: a pattern, and how long its group must be for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Base rules first: a value assigned to a telling name, an access key id, a long hexadecimal number.
RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
]
#: Strings that a part of a pattern may stand for before the query stops telling them apart.
MOST_STRINGS = 40

#: Alternatives, each a set of trigrams that must all occur; an empty set is always fulfilled.
Query = list[frozenset[str]]


def _strings(op: object, arg: object) -> set[str] | None:
    """All strings that a part of a pattern matches, in lower case, or None if there are too many."""
    name, out = str(op), None
    if name == "LITERAL":
        out = {chr(arg).lower()}
    elif name == "IN":
        if all(str(o) == "LITERAL" for o, _ in arg):
            out = {chr(a).lower() for _, a in arg}
    elif name == "SUBPATTERN":
        out = _sequence(arg[-1])
    elif name == "BRANCH":
        parts = [_sequence(p) for p in arg[1]]
        out = None if None in parts else set().union(*parts)
    elif name == "MAX_REPEAT" and arg[1] == 1:
        inner = _sequence(arg[2])
        out = None if inner is None else inner | ({""} if arg[0] == 0 else set())
    return out if out is not None and len(out) <= MOST_STRINGS else None


def _sequence(parts: object) -> set[str] | None:
    out = {""}
    for op, arg in parts:
        found = _strings(op, arg)
        if found is None or len(out) * len(found) > MOST_STRINGS:
            return None
        out = {a + b for a in out for b in found}
    return out


def _both(a: Query, b: Query) -> Query:
    """The alternatives that fulfil both; those that ask for more than another are left out."""
    every = {x | y for x in a for y in b}
    return sorted((x for x in every if not any(y < x for y in every)), key=sorted)


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that a text must have to match ``pattern``."""
    query, run = [frozenset()], {""}
    for op, arg in [*regex_parser.parse(pattern), ("END", None)]:
        found = _strings(op, arg)
        if found is not None and len(run) * len(found) <= MOST_STRINGS:
            run = {a + b for a in run for b in found}
        else:
            query = _both(query, [frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run])
            run = found or {""}
    return query


def postings(rows: DataFrame, trigrams: list[str]) -> DataFrame:
    """(row, trigram): which of ``trigrams`` each text of ``rows`` (row, text) has, in any case."""
    lower = rows.select("row", F.lower("text").alias("text"))
    has = [F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]
    return lower.select("row", F.explode(F.array_compact(F.array(*has))).alias("trigram"))


def candidates(rows: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """(row, kinds): the kinds of ``queries`` that each text of ``rows`` (row, text) may match."""
    index = postings(rows, sorted({t for q in queries.values() for needed in q for t in needed}))
    held = index.groupBy("row").agg(F.collect_set("trigram").alias("held"))

    def fulfilled(query: Query) -> Column:
        each = [
            reduce(Column.__and__, [F.array_contains("held", t) for t in sorted(needed)], F.lit(True)) for needed in query
        ]
        return reduce(Column.__or__, each)

    kinds = F.array_compact(F.array(*[F.when(fulfilled(q), F.lit(kind)) for kind, q in queries.items()]))
    return held.select("row", kinds.alias("kinds")).filter(F.size("kinds") > 0)


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Structs (start, order, end, kind) of a rule's matches, in code points, leftmost first and not overlapping."""
    between, found = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        span = F.array(F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind")))
        long_enough = F.length(F.regexp_extract(pair["found"], rule.pattern, rule.group)) >= rule.least
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda b, f: F.struct(b.alias("between"), f.alias("found")))
    matched = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), matched).otherwise(empty)


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id and secrets.

    ``secrets`` lists structs (start, order, end, kind) by start, then by the
    rules' order; matches of different rules may overlap.  A null text has none.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    queries = {r.kind: q for r in rules if all(q := trigram_query(r.pattern))}
    if queries:
        rows = cut(rows, "numbered-texts")  # computed again, rows could get other numbers
    likely = light(cut(candidates(rows, queries), "secret-candidates"), F.size("kinds") + 1) if queries else None
    marked = rows.join(likely, "row", "left") if queries else rows.withColumn("kinds", F.array().cast("array<string>"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    found = [
        F.when(F.array_contains("kinds", r.kind), spans(F.col("text"), r, i)).otherwise(none)
        if r.kind in queries else spans(F.col("text"), r, i)
        for i, r in enumerate(rules)
    ]
    return marked.select("doc_id", F.sort_array(F.concat(*found)).alias("secrets"))
