"""The corpus operators over a folder of Parquet tables; each function takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlog.llm.counting import count_tokens
from spreadlog.llm.decontaminate import contamination
from spreadlog.llm.language import language_of, learn
from spreadlog.llm.lines import without_common_lines
from spreadlog.llm.packing import pack
from spreadlog.llm.pseudonyms import pseudonymize
from spreadlog.llm.quality import judge
from spreadlog.llm.secrets import find_secrets
from spreadlog.llm.simhash import near_duplicates
from spreadlog.llm.urls import HostRule, judge_urls, unwanted
from spreadlog.llm.whitening import whiten

#: The id that closes a document.
END = 2
#: Tokens that a model reads at once; longer documents have to be cut.
TOKEN_LIMIT = 1024
#: Hosts and paths whose pages are known to be wanted or not.
URL_RULES = [
    HostRule("allow", "com", "/"),
    HostRule("block", "example.com", "/en/"),
    HostRule("allow", "www.example.com", "/en/"),
    HostRule("block", "net", "/es/"),
    HostRule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary file, by default the one for packing, in ``folder`` or the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and a digest of the items they come from."""
    found = contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the pieces of each document lie in training sequences of 4,096 tokens, with a checksum of their ids."""
    pieces = pack(_table(spark, data_dir, "documents"), vocabulary(), END)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that ten or more sources carry."""
    return without_common_lines(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, and the first document of its group of near copies."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document's text; a quarter of the labelled documents is never learned from."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_of("text", learn(docs.filter(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many credentials of each base kind every document holds, and where all credentials are."""
    found = find_secrets(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with pseudonyms for personal data; without ``key``, PSEUDONYM_KEY must hold the secret one."""
    return pseudonymize(_table(spark, data_dir, "documents"), key or os.environ["PSEUDONYM_KEY"])


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block each page by its URL, learned from the texts of all pages."""
    pages = _table(spark, data_dir, "pages")
    return judge_urls(pages.withColumn("unwanted", unwanted(F.col("html"))), URL_RULES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of each document, and whether it is kept; documents labelled as good are the trusted ones."""
    trusted = _table(spark, data_dir, "labels").filter("quality = 1")
    judged = judge(_table(spark, data_dir, "documents"), trusted)
    longs = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[F.col(c).cast("long") for c in longs], "base_failed", "kept", "likeness")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the sixteen strongest directions of all of them; null deviation if it exceeds 64 bits."""
    found = whiten(_table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes and byte-level tokens each document has, and whether that is more than a model reads at once."""
    found = count_tokens(_table(spark, data_dir, "documents"), vocabulary(name="byte_bpe_50k.json"))
    return found.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
