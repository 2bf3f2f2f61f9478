"""Dump lines: from raw text files, or from the loaded ``wiki_dump`` table.

The ranking jobs read a dump as lines with a ``value`` column.  Loaded dumps
arrive with copies (a line delivered twice is equal in every column) and null
values, so the table reader keeps one row per ``line_id`` and reads a null
value as the empty line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.common import join_small
from linkrank.session import cut_lineage
from linkrank.sources.tables import read_table

DUMP_TABLE = "wiki_dump"


def read_dump(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Scan text files or folders of a dump, one row per line: ``value, line_id``.

    Every line of every file is a line of the dump (text files carry no
    copies to remove); ``line_id`` numbers them uniquely.  A file scan splits
    and orders its input the same way on every run, so the ids are stable.
    """
    lines = spark.read.text(paths if isinstance(paths, str) else list(paths))
    return lines.withColumn("line_id", F.monotonically_increasing_id())


def loaded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of the ``wiki_dump`` table as delivered, copies included."""
    return read_table(spark, tables_dir, DUMP_TABLE)


def dump_lines(
    spark: SparkSession,
    tables_dir: str,
    dump: str | None = None,
    columns: Sequence[str] = ("line_id", "file_name", "line_no", "value"),
) -> DataFrame:
    """One row per distinct ``line_id`` of dump ``dump`` (all dumps if None).

    A null ``value`` becomes ``''``.  The dump filter reaches the Parquet scan;
    only lines delivered more than once go through copy removal.
    """
    lines = loaded_lines(spark, tables_dir)
    if dump is not None:
        lines = lines.where(F.col("dump_name") == F.lit(dump))
    return distinct_lines(lines, columns)


def distinct_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep one row per ``line_id`` (rows equal in it are copies); null value as ''."""
    wanted = list(dict.fromkeys(["line_id", *columns]))
    lines = lines.select(*wanted)
    # Found on the ids alone, so the text of other lines is neither shuffled nor sorted.
    repeated = cut_lineage(lines.groupBy("line_id").count().where("count > 1").select("line_id"))
    out = join_small(lines, repeated, ["line_id"], "left_anti").union(
        join_small(lines, repeated, ["line_id"], "left_semi").dropDuplicates(["line_id"])
    )
    if "value" in wanted:
        out = out.withColumn("value", F.coalesce(F.col("value"), F.lit("")))
    return out.select(*columns)
