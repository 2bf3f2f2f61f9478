"""Prepare a document corpus for training, stage by stage.

Rejects poor text, removes exact and then near copies, drops documents that
hold benchmark passages and packs the rest into training sequences.  Every
stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept; its result is stored before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.llm.corpus_jobs import LEAST_QUALITY, fold
from linkrank.llm.decontamination import drop_contaminated
from linkrank.llm.exact_duplicates import drop_exact_duplicates
from linkrank.llm.exact_packing import pack_documents
from linkrank.llm.near_duplicates import drop_near_duplicates
from linkrank.llm.quality import drop_low_quality
from linkrank.llm.storage import written
from linkrank.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_table(spark, tables_dir, "labels").where(fold(5) != 0), LEAST_QUALITY)


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every remaining document its place in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("exact_duplicates", remove_copies),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, tables_dir)
