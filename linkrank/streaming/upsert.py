"""Maintain a per-dump adjacency table by merging loaded batches into it.

Lines are merged in batches of one load day (``loaded_at`` date, lines
without a load time last).  A batch appends one row for each page it names,
with the links it adds and the ids of the lines they came from; nothing
stored is written again.  Readers put the rows of a page together.

Links and line ids stand in the same rows, so a batch that stopped half-way
leaves whole rows behind, and the next run merges only the lines that are missing.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.graph import build_adjacency, parse_pages
from linkrank.session import path_exists, scratch_path
from linkrank.sources.dump import loaded_lines

LINKS = "dump_name string, node string, links array<string>, line_ids array<long>, loaded string"


def _load_days(lines: DataFrame) -> list[date | None]:
    """Load days present, in order, with the lines without a load time last."""
    days = [r[0] for r in lines.select(F.to_date("loaded_at").alias("d")).distinct().collect()]
    return sorted(d for d in days if d is not None) + ([None] if None in days else [])


def _loaded_on(day: date | None) -> Column:
    """A range of load times, which the scan can use to skip data."""
    loaded = F.col("loaded_at")
    if day is None:
        return loaded.isNull()
    return (loaded >= F.lit(day).cast("timestamp")) & (loaded < F.lit(day + timedelta(days=1)).cast("timestamp"))


def merge_batch(spark: SparkSession, batch: DataFrame, table: str, day: date | None = None) -> None:
    """Merge the lines of one load day (``dump_name, line_id, value``) into ``table``.

    Only line ids merged for the same day are compared, since copies of a line
    are equal in every column.
    """
    loaded = str(day)
    records = parse_pages(batch.dropDuplicates(["line_id"]), ["dump_name"])
    if path_exists(spark, table):
        merged = spark.read.schema(LINKS).parquet(table).where(F.col("loaded") == loaded)
        records = records.join(merged.select(F.explode("line_ids").alias("line_id")), "line_id", "left_anti")
    added = records.groupBy("dump_name", "node").agg(F.flatten(F.collect_list("links")).alias("links"), F.collect_list("line_id").alias("line_ids"))
    added.withColumn("loaded", F.lit(loaded)).write.mode("append").partitionBy("loaded").parquet(table)


def upsert_adjacency(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge every load batch of ``wiki_dump`` into the adjacency table ``table``.

    Returns the current table: ``dump_name, node, links``.
    """
    table = table or scratch_path(spark, "adjacency")
    lines = loaded_lines(spark, tables_dir).select("dump_name", "line_id", "loaded_at", "value")
    for day in _load_days(lines):
        merge_batch(spark, lines.where(_loaded_on(day)).select("dump_name", "line_id", "value"), table, day)
    if not path_exists(spark, table):
        return build_adjacency(parse_pages(lines, ["dump_name"]), ["dump_name"]).select("dump_name", "node", "links")
    return build_adjacency(spark.read.schema(LINKS).parquet(table), ["dump_name"]).select("dump_name", "node", "links")
