"""Removing boilerplate: lines that many different sites carry.

A line's spread is the number of distinct sites it occurs on.  It is first
estimated by HyperLogLog sketches, one per line, which partitions merge as
they aggregate.  Lines whose estimate lies near the threshold are counted
exactly, so the sketches' error decides nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlog.llm.tables import cut, light

#: Sites from which on a line is boilerplate.
MIN_SITES = 10
#: Two to this power is the number of registers of a sketch; its error is about 1.04 / sqrt(registers).
LOG_REGISTERS = 9
#: Errors by which an estimate must miss the threshold to be taken without a count.
SURE = 5


def line_hashes(text: Column) -> Column:
    """A hash for each line of a text, outer white space ignored; null for a line without letter or digit."""
    return F.transform(
        F.split(text, "\n"),
        lambda line: F.when(line.rlike(r"[\p{L}\p{N}]"), F.xxhash64(F.regexp_replace(line, r"^\s+|\s+$", ""))),
    )


def common_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line): hashes of the lines of ``docs`` (text, source) that occur on ``min_sites`` sites or more.

    Rows without a source belong to no site.
    """
    seen = docs.select("source", F.explode(F.array_distinct(line_hashes(F.col("text")))).alias("line")).filter(
        "line is not null and source is not null"
    )
    spread = cut(
        seen.groupBy("line")
        .agg(F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("source", LOG_REGISTERS).alias("sites"))
        .filter(F.col("rows") >= min_sites)  # a line can't be on more sites than rows
        .select("line", F.hll_sketch_estimate("sites").alias("sites")),
        "line-spread",
    )
    error = SURE * 1.04 / 2 ** (LOG_REGISTERS / 2)
    low, high = min_sites * (1 - error), min_sites * (1 + error)
    near = light(spread.filter(F.col("sites").between(low, high)).select("line"))
    counted = (
        seen.join(near, "line", "left_semi").groupBy("line", "source").agg(F.lit(1).alias("one"))
        .groupBy("line").agg(F.count(F.lit(1)).alias("sites")).filter(F.col("sites") >= min_sites)
    )
    return spread.filter(F.col("sites") > high).select("line").union(counted.select("line"))


def without_common_lines(docs: DataFrame, min_sites: int = MIN_SITES, spare_whole: bool = False) -> DataFrame:
    """``docs`` with the lines that occur on ``min_sites`` sites or more taken out of ``text``.

    Needs columns text and source; all columns are kept, and ``lines_removed``
    is added (or replaced).  Every row stays, if need be with an empty text; a
    null text stays null.  What is removed depends on the text alone, so the
    positions are found once per different text and joined by its hash.

    With ``spare_whole``, a text that would lose its last word stays as it is:
    it is a copy that many sites carry rather than a page's frame.
    """
    common = cut(common_lines(docs, min_sites), "common-lines")
    lines = docs.select(F.xxhash64("text").alias("key"), line_hashes(F.col("text")).alias("lines"))
    worded = F.size(F.array_compact("lines")) if spare_whole else F.lit(None).cast("int")
    texts = lines.select("key", worded.alias("worded"), F.posexplode("lines").alias("position", "line"))
    found = (
        texts.join(light(common), "line", "left_semi")
        .groupBy("key").agg(F.sort_array(F.collect_set("position")).alias("positions"), F.max("worded").alias("worded"))
    )
    if spare_whole:
        found = found.filter(F.size("positions") < F.col("worded"))
    found = cut(found.drop("worded"), "common-line-positions")
    columns = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("text", "lines_removed")]
    kept = F.filter(
        F.split("doc.text", "\n"), lambda line, i: ~F.array_contains("found.positions", i)
    )
    text = F.when(F.col("found.key").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    joined = docs.select(F.struct(*docs.columns).alias("doc")).alias("docs").join(
        light(found, F.size("positions") + 1).alias("found"), F.xxhash64("doc.text") == F.col("found.key"), "left"
    )
    out = joined.select(*columns, text.alias("text"), F.coalesce(F.size("found.positions"), F.lit(0)).alias("lines_removed"))
    return out.select(*[c for c in docs.columns if c != "lines_removed"], "lines_removed")
