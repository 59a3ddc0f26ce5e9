"""Judging text quality: simple counts, and likeness to trusted texts.

Likeness is a log-likelihood ratio between two multinomial models over hashed
word n-grams: one of trusted texts, one of the raw corpus.  Divided by the
number of n-grams it compares texts of any length, and every text is held
against the same threshold.  No text is judged by counts that it, or a copy of
it, is part of: texts fall into folds, each with a model made from the others.
All steps are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlog.llm.tables import cut

#: Buckets that n-grams of one and two words are hashed to; the model has one row for each.
BUCKETS = 1 << 16
#: Parts that texts are split into by their hash; a model for each leaves its texts out.
FOLDS = 2
#: N-grams of the raw corpus that are mixed into the target model.
PRIOR = 4 * BUCKETS
#: Mean log-likelihood ratio per n-gram below which a text is unlike the trusted ones.
LEAST_LIKENESS = -0.1
#: Words a text needs, and the percentage of them that may lie in repeated passages.
LEAST_WORDS, MOST_REPEATED = 50, 50


def words(text: Column) -> Column:
    """Runs of anything but ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x09-\x0D ]+"), "")


def _hashes(found: Column) -> Column:
    return F.transform(found, lambda w: F.xxhash64(w))


def _runs(hashes: Column, size: int) -> Column:
    """A hash for each run of ``size`` words; none if there are fewer."""
    last = F.size(hashes) - size
    joined = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]))
    return F.when(last >= 0, joined).otherwise(F.array().cast("array<bigint>"))


def measure(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, fold, buckets.

    ``buckets`` has one entry for each run of one or two words.
    ``n_repeat_words`` counts the words in runs of three that occur twice or
    more in the text.  To find them without comparing all runs, each run's
    hash gives up its lowest bits to the run's position; sorted, equal runs
    are neighbours.
    """
    base = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    base = base.withColumn("words", words(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x09-\x0D ]"))
    base = base.select(
        "doc_id", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).alias("n_symbols"), lines.alias("lines"),
        F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold"), _hashes(F.col("words")).alias("hashes"),
    )
    grams = F.concat("hashes", _runs(F.col("hashes"), 2))
    base = base.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "fold",
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform(grams, lambda g: F.pmod(g, F.lit(BUCKETS)).cast("int")).alias("buckets"),
        F.length(F.bin("n_words")).alias("bits"), _runs(F.col("hashes"), 3).alias("runs"),
    )
    placed = F.transform("runs", lambda run, i: _low(_run(run)) + i)
    base = base.withColumn("placed", F.sort_array(placed)).drop("runs")
    twin = F.filter(
        "placed",
        lambda x, i: F.coalesce(_run(x) == _run(F.get("placed", i - 1)), F.lit(False))
        | F.coalesce(_run(x) == _run(F.get("placed", i + 1)), F.lit(False)),
    )
    base = base.withColumn("twins", F.sort_array(F.transform(twin, lambda x: x - _low(_run(x))))).drop("placed")
    covered = F.transform("twins", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("twins", i + 1) - p, F.lit(3))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    return base.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", total.alias("n_repeat_words"), "fold", "buckets"
    )


def _run(placed: Column) -> Column:
    """The part of a hash above the ``bits`` that hold a position."""
    return F.call_function("shiftright", placed, F.col("bits"))


def _low(run: Column) -> Column:
    return F.call_function("shiftleft", run, F.col("bits"))


def fit(measured: DataFrame, trusted: DataFrame) -> DataFrame:
    """(bucket, weights): for each fold, the log-likelihood ratio of an n-gram, trusted texts against all, without that fold.

    ``trusted`` has the doc_id of trusted rows of ``measured``.  Without any, all weights are zero.
    Only ids are shuffled to find these rows.  Each task then gets a bit for
    every row, 64 to a number; ``row`` counts without gaps within a partition.
    """
    word, place = F.shiftright("row", 6), (F.col("row") % 64).cast("int")
    good = measured.select("row", "doc_id").join(trusted.select("doc_id"), "doc_id", "left_semi")
    bits = good.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("bits"))
    marked = measured.withColumn("word", word).join(F.broadcast(bits), "word", "left").withColumn(
        "good", F.when(F.getbit("bits", place) == 1, 1)
    )
    tally = cut(
        marked.select("fold", "good", F.explode("buckets").alias("bucket"))
        .groupBy("bucket", "fold").agg(F.count("good").alias("good"), F.count(F.lit(1)).alias("raw")),
        "ngram-counts",
    )
    sizes = {r["fold"]: r for r in tally.groupBy("fold").agg(F.sum("good").alias("good"), F.sum("raw").alias("raw")).collect()}
    others = lambda fold, name: sum(r[name] for k, r in sizes.items() if k != fold)
    outside = lambda fold, name: F.sum(F.when(F.col("fold") != fold, F.col(name)).otherwise(0))

    def weight(fold: int) -> Column:
        # Few trusted texts say little about rare n-grams; PRIOR n-grams drawn as the corpus has them are added.
        good = outside(fold, "good") * others(fold, "raw") / F.nullif(outside(fold, "raw"), F.lit(0))
        return F.log((F.coalesce(good, F.lit(0.0)) + PRIOR) / (others(fold, "good") + PRIOR))

    return tally.groupBy("bucket").agg(F.array(*map(weight, range(FOLDS))).alias("weights"))


def judge(docs: DataFrame, trusted: DataFrame, least_likeness: float = LEAST_LIKENESS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, the counts, likeness, base_failed and kept.

    A text fails the base rules with fewer than 50 words, or more than half of
    them in repeated passages.  Others are kept if their likeness to the
    ``trusted`` texts (doc_id) is at least ``least_likeness``.  A null text
    has no words; repeated rows are judged each for itself.
    """
    # Row numbers depend on how files are split, so they are written before use.
    rows = cut(measure(docs).withColumn("row", F.monotonically_increasing_id()), "measured")
    weights = F.broadcast(fit(rows, trusted))  # a row per bucket at most
    grams = rows.select("row", "fold", F.explode("buckets").alias("bucket")).join(weights, "bucket")
    likeness = grams.groupBy("row").agg(F.avg(F.get("weights", F.col("fold"))).alias("likeness"))
    judged = rows.drop("fold", "buckets").join(likeness, "row", "left")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.coalesce("likeness", F.lit(0.0)) >= least_likeness)
    ).drop("row")
