"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with the same columns; the last returns the packed pieces.  ``run`` writes
each stage's result to the session's shared folder and reads it again for the
next, so a lost executor never repeats an earlier stage.  When a stage ends,
the tables that only it needed are deleted, the result before it included.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlog.llm.decontaminate import contamination
from spreadlog.llm.language import UNDETERMINED, language_of, learn
from spreadlog.llm.lines import without_common_lines
from spreadlog.llm.packing import pack
from spreadlog.llm.queries import END, vocabulary
from spreadlog.llm.simhash import near_duplicates
from spreadlog.llm.tables import cut, light, temporary_tables
from spreadlog.session import remove_folder

_ROW = "_stage_row"


def _without(docs: DataFrame, dropped: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows whose numbers ``dropped`` returns for (doc_id, text).

    Rows are numbered anew in place of doc_id, so null and repeated ids do no harm.
    The numbers depend on how files are split, so they are written before use.
    """
    numbered = cut(docs.withColumn(_ROW, F.monotonically_increasing_id()), "numbered")
    rows = dropped(numbered.select(F.col(_ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(_ROW))
    return numbered.join(light(cut(rows, "dropped")), _ROW, "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose text has no language: null, or without a letter."""
    samples = learn(docs)
    return docs.filter(language_of("text", samples)["lang"] != UNDETERMINED) if samples else docs


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes the lines that ten or more sources carry out of every text.

    Texts of such lines alone are copies; they stay whole, for the next stage to keep one of each.
    """
    cleaned = without_common_lines(docs, spare_whole=True)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return _without(docs, lambda rows: near_duplicates(rows).filter("doc_id <> component_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(docs, lambda rows: contamination(rows, items).filter("n_hit > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the texts' tokens into sequences of 4,096."""
    return pack(docs, vocabulary(), END)


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate", drop_boilerplate),
    ("near copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    with temporary_tables(spark) as results:
        for name, stage in STAGES:
            with temporary_tables(spark) as inner:
                docs = cut(stage(spark, docs, data_dir), name.replace(" ", "-"))
                results.append(inner.pop())
            for path in results[:-1]:
                remove_folder(spark, path)
            del results[:-1]
        results.pop()
    return docs
