"""The ranking file: headerless UTF-8 text, one ``node<TAB>rank`` line per node.

Lines are in ranking order.  Ranks are written as Java prints doubles (Spark's
double-to-string cast), so they read back as the same double.  Names are
written unquoted and may themselves hold tabs, so a reader splits each line at
its last tab.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.order import with_positions


def ranking_lines(ranking: DataFrame) -> DataFrame:
    return ranking.select(
        F.concat(F.col("node"), F.lit("\t"), F.col("rank").cast("string")).alias("value")
    )


def write_ranking_file(ranking: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``ranking`` (rows already in ranking order) as text at ``path``.

    ``ranking`` must come out of a sort or a stored sorted table, so that its
    partitions are in order.  With ``single_file`` the sorted partitions are
    concatenated in order into one part file (one writing task; the sort itself
    stays parallel).  Without it each range partition becomes one part file,
    and the part files in name order hold the ranking in order.  An existing
    path is an error.
    """
    lines = ranking_lines(ranking)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("errorifexists").text(path)


def read_ranking_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a ranking file back: ``line_no`` (1-based file order), ``node``, ``rank``."""
    raw = spark.read.text(path)
    # Part files hold the ranking in the order of their names.
    order = [F.col("_metadata.file_name"), F.col("_metadata.file_block_start"), F.monotonically_increasing_id()]
    placed = raw.select("value", *[c.alias(f"_{i}") for i, c in enumerate(order)])
    numbered = with_positions(placed, [F.col(f"_{i}") for i in range(len(order))], position="line_no")
    value = F.col("value")
    # Everything after the last tab is the rank; the node is the text before it.
    rank_text = F.regexp_extract(value, r"\t([^\t]*)$", 1)
    node = F.expr("left(value, length(value) - length(regexp_extract(value, '\\t([^\\t]*)$', 1)) - 1)")
    return numbered.select(
        F.col("line_no"),
        node.alias("node"),
        rank_text.cast("double").alias("rank"),
    )
