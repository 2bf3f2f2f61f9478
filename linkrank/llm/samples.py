"""Bounded samples of labelled texts that models are fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows_per_label: int) -> DataFrame:
    """The whole texts of about ``rows_per_label`` documents of each label, as ``text`` and ``label``.

    Documents are chosen by a hash of their id, so the same rows give the same
    sample.  Only the chosen ids travel to the documents, whose other texts
    stay where they are.  Null labels and null or empty texts are left out, and
    equal texts are taken once.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("id is not null and label is not null")
    counts = known.groupBy("label").count().withColumn("share", F.lit(float(rows_per_label)) / F.col("count"))
    chance = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    chosen = known.join(F.broadcast(counts), "label").where(chance < F.col("share")).select("id", "label")
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "id")
        .where("text != ''")
        .select("text", "label")
        .dropDuplicates(["text"])
    )
