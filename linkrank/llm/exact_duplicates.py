"""Exact duplicates by merging digest runs along a tree.

Every input partition yields a run of text digests.  In each round a few
neighbouring runs meet and merge in digest order: equal digests collapse into
one row that carries the best document so far and the number of copies.  The
rounds end with one run, itself spread over the cluster by digest.  A text
copied a billion times thus never brings more than a few rows per digest to
any task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.storage import written

FAN_IN = 8  # runs that merge into one in a round


def without_white_space(text: Column) -> Column:
    """The text without its ASCII white space (space, tab, line and page breaks); null reads as empty."""
    text = F.coalesce(text, F.lit(""))
    for character in " \n\r\t\v\f":
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _rows_and_groups(docs: DataFrame) -> DataFrame:
    """Give each row of ``docs(id, text, row)`` its digest, its group's ``best`` row and the number of ``copies``."""
    plain = F.col("plain")
    rows = written(
        docs.withColumn("plain", without_white_space(F.col("text"))).select(
            "id",
            "row",
            F.spark_partition_id().alias("run"),
            F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
            F.unhex(F.sha2(plain, 256)).alias("digest"),
            F.xxhash64(plain, F.length(plain)).alias("check"),
        ),
        "exact-digests",
    )
    best = F.struct((-F.col("n_chars")).alias("shortness"), "id", "row")
    merged = rows.select("digest", "check", "run", best.alias("best"), F.lit(1).cast("long").alias("copies"))
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        merged = merged.groupBy("digest", "check", F.expr(f"run div {FAN_IN}").alias("run")).agg(
            F.min("best").alias("best"), F.sum("copies").alias("copies")
        )
        runs = -(-runs // FAN_IN)
        if runs == 1:
            break
    groups = written(merged.drop("run"), "exact-groups")
    return rows.join(groups, ["digest", "check"])


def exact_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find documents whose texts are equal apart from white space.

    Of each group the row with the most characters in its original text stays,
    then the one with the smallest id.  Returns one row per row of ``docs``:
    ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    * Null, empty and blank texts are equal to each other.
    * Digests are verified by a second, independent hash and the text's length.
    * Of repeated rows exactly one can be kept; a null id sorts first.
    * Other columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    return _rows_and_groups(rows).select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one row of each group of equal texts, with all its columns.

    The choice is that of :func:`exact_duplicate_groups`.  It is made by row, so
    ids may be null or repeated without a text being lost or kept twice.
    """
    numbered = written(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "exact-rows")
    rows = numbered.select(F.col("doc")[id_col].alias("id"), F.col("doc")[text_col].alias("text"), "row")
    copies = written(_rows_and_groups(rows).where("row != best.row").select("row"), "exact-copies")
    return numbered.join(copies, "row", "left_anti").select("doc.*")
