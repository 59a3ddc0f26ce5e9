"""Allowing or blocking URLs: host rules, and a model for what no rule covers.

Rules name a host, with all its subdomains, and the beginning of a path; the
longest that fits decides.  For all other URLs gradient-boosted trees do, by
lexical features.  They learn from URLs whose pages have been fetched and
judged by their text, so they can tell what an unseen page is likely to hold.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlog.llm.quality import words
from spreadlog.llm.tables import cut, light


class HostRule(NamedTuple):
    """``verdict`` (allow or block) for a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


#: Labelled URLs that the trees are fitted on, about; drawn by the hash of the URL.
EXAMPLES = 50_000
#: Examples that a leaf of a tree needs.
LEAF = 20
LEXICAL = ["length", "depth", "host_parts", "digit_share", "entropy", "parameters"]
FEATURES = [*LEXICAL, "suffix_unwanted", "suffix_rows"]
#: Words that a wanted page has at least, and the symbols it has at most for every ten words.
LEAST_WORDS, MOST_SYMBOLS = 50, 1
#: Comments, scripts, style sheets and tags; what is never closed goes on to the end.
_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|</?[a-z!][^>]*(?:>|\z)"


def unwanted(html: Column) -> Column:
    """Whether a page's text has hardly any words or is full of symbols; null for a null page."""
    text = F.regexp_replace(F.regexp_replace(html, _MARKUP, " "), "&(?!amp;|lt;|gt;)#?[A-Za-z0-9]+;", "x")
    size = F.size(words(text))
    symbols = F.regexp_count(text, F.lit("[#*$%&|<>]"))
    return F.when(html.isNotNull(), (size < LEAST_WORDS) | (10 * symbols > MOST_SYMBOLS * size))


def with_parts(pages: DataFrame) -> DataFrame:
    """Adds host (A-Z in lower case) and path; both are empty without ``://`` or for a null url."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract("url", pattern, i), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumns({"host": F.translate(part(1), upper, upper.lower()), "path": part(2)})


def matching_rule(rules: list[HostRule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits columns host and path, or null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        host = (F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        out = F.when(host & F.startswith("path", F.lit(rule.path)), found).otherwise(out)
    return out


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.greatest(F.length(text), F.lit(1))
    shares = F.transform(
        F.array_distinct(F.split(text, "")), lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size
    )
    return F.aggregate(F.filter(shares, lambda p: p > 0), F.lit(0.0), lambda a, p: a - p * F.log2(p))


def lexical(urls: DataFrame) -> DataFrame:
    """Adds the features that ``urls`` (url, host, path) has by itself."""
    url = F.coalesce("url", F.lit(""))
    return urls.withColumns({
        "length": F.length(url).cast("double"),
        "depth": F.size(F.array_remove(F.split("path", "/"), "")).cast("double"),
        "host_parts": F.size(F.split("host", r"\.")).cast("double"),
        "digit_share": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": F.coalesce(_entropy(url), F.lit(0.0)),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
    })


def with_suffixes(table: DataFrame) -> DataFrame:
    """Adds what all rows of ``table`` (host, unwanted, draw) say about the last part of a host's name.

    ``suffix_unwanted`` is the share of unwanted pages among the labelled URLs
    with an even ``draw``; the trees learn from the odd ones, so that no label
    is among the features it is learned with.  Suffixes with few labels lean
    towards the share of all.
    """
    named = table.withColumn("suffix", F.substring_index("host", ".", -1))
    label = F.when(F.col("draw") % 2 == 0, F.col("unwanted").cast("int"))
    counted = cut(
        named.groupBy("suffix").agg(
            F.coalesce(F.sum(label), F.lit(0)).alias("bad"), F.count(label).alias("labelled"), F.count(F.lit(1)).alias("n")
        ),
        "url-suffixes",
    )
    bad, labelled = counted.agg(F.sum("bad"), F.sum("labelled")).first()
    usual = (bad or 0) / max(labelled or 0, 1)
    suffixes = counted.select(
        "suffix", ((F.col("bad") + LEAF * usual) / (F.col("labelled") + LEAF)).alias("suffix_unwanted"),
        F.log1p(F.col("n").cast("double")).alias("suffix_rows"),
    )
    return named.join(light(suffixes, 3), "suffix").drop("suffix")


def judge_urls(pages: DataFrame, rules: list[HostRule], examples: int = EXAMPLES) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, unwanted): page_id, host, path, rule, verdict and block_chance.

    ``unwanted`` is true or false where the page is known, else null.
    ``rule`` is the rule that decided, else null; then the trees decide, and
    ``block_chance`` holds their estimate for every row.  If all known pages
    are alike there is nothing to learn: the others get the same verdict, or
    are allowed if no page is known.
    """
    urls = with_parts(pages.select("page_id", "url", "unwanted")).withColumn("found", matching_rule(rules))
    draw = F.xxhash64("url", "page_id").alias("draw")
    table = cut(
        lexical(urls).select("page_id", "host", "path", "found.rule", "found.verdict", "unwanted", draw, *LEXICAL),
        "url-features",
    )
    labelled = table.filter(F.col("unwanted").isNotNull() & (F.col("draw") % 2 != 0))
    found = labelled.agg(F.count(F.lit(1)).alias("n"), F.min("unwanted").alias("low"), F.max("unwanted").alias("high")).first()
    if found["low"] == found["high"]:
        judged = table.withColumn("block_chance", F.lit(float(bool(found["low"]))))
    else:
        table = with_suffixes(table)
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        share = F.pmod(F.shiftright("draw", 1), F.lit(1 << 30)) < (1 << 30) * examples / found["n"]
        drawn = table.filter(F.col("unwanted").isNotNull() & (F.col("draw") % 2 != 0) & share).dropDuplicates(["draw"])
        drawn = cut(drawn.select(*FEATURES, F.col("unwanted").cast("double").alias("label")), "url-examples")
        trees = GBTClassifier(labelCol="label", maxDepth=4, maxIter=15, minInstancesPerNode=LEAF, seed=1)
        scored = trees.fit(vectors.transform(drawn)).transform(vectors.transform(table))
        # The margin is half the log-odds.
        margin = F.expr("double(element_at(split(regexp_replace(string(rawPrediction), '[\\\\[\\\\]]', ''), ','), 2))")
        judged = scored.withColumn("block_chance", 1 / (1 + F.exp(-2 * margin)))
    verdict = F.coalesce("verdict", F.when(F.col("block_chance") > 0.5, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_chance")
