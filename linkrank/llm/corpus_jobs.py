"""Jobs over a warehouse folder with the tables of a text corpus.

``documents(doc_id, text, lang, ...)``, ``labels(doc_id, quality, toxic)``,
``benchmark(item_id, text)`` and ``pages(page_id, url, html)``.  Each job takes
``(spark, tables_dir)``, reads its whole table and returns one row per document,
page or piece.  Models learn from a fixed part of the labelled documents; the
column ``held_out`` marks the others, on which their accuracy can be measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import (
    decontamination,
    exact_duplicates,
    exact_packing,
    language_id,
    main_text,
    near_duplicates,
    quality,
    quality_rules,
    sharding,
    token_matrices,
    toxicity,
)
from linkrank.sources.tables import read_table

SHARDS = 8
LEAST_QUALITY = 0.3
LEAST_TOXICITY = 0.7


def fold(folds: int) -> Column:
    """The part, from 0, that a document belongs to by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85 % alike."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, similarity=0.85)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = decontamination.contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def exact_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with the same text apart from white space."""
    return exact_duplicates.exact_duplicate_groups(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    samples = language_id.language_samples(docs.where(fold(3) != 1))
    return language_id.identify_language(docs, samples).select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    score = quality.quality_score(docs, read_table(spark, tables_dir, "labels").where(fold(5) != 0))
    scored = docs.select("doc_id", (fold(5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard for every document, balanced by bytes first, then tokens and rows."""
    return sharding.balanced_shards(read_table(spark, tables_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_token_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as binary training sequences of 4096 token ids."""
    return token_matrices.pack_token_matrix(read_table(spark, tables_dir, "documents"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from two thirds of the labels."""
    scored = toxicity.toxicity_scores(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels").where(fold(3) != 1)
    )
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= LEAST_TOXICITY).cast("int").alias("predicted"))


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A place in a training sequence of 4096 tokens for every document."""
    return exact_packing.pack_documents(read_table(spark, tables_dir, "documents"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of every document and whether it passes the table of quality rules."""
    return quality_rules.judge_quality(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
