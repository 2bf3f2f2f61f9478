"""Streaming jobs: page records, name counts, load monitoring and re-ranking.

Each job runs until every available line is processed (``availableNow``) and
returns the result table it maintains.  Pass the same ``output`` and
``checkpoint`` again to resume after a stop; a line already processed is not
processed again.

Copies of a line are removed with streaming de-duplication on ``line_id``,
whose state holds every ``line_id`` seen; on large dumps run these jobs with
the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.extract import all_titles, first_title, has_title, line_links
from linkrank.operators.common import join_small
from linkrank.operators.loading import loading_spells, silences
from linkrank.plans.ranking import parse_dump, rank_parsed
from linkrank.session import scratch_path
from linkrank.sources.parts import append_part, latest_result
from linkrank.streaming.source import stream_table


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _paths(spark: SparkSession, name: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    output = output or scratch_path(spark, name)
    return output, checkpoint or f"{output}-checkpoint"


def stream_parse_pages(spark: SparkSession, tables_dir: str, output: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Append the page record of every newly loaded titled line to a records table.

    Returns ``line_id, dump_name, node, links``, one row per titled ``line_id``.
    """
    output, checkpoint = _paths(spark, "records", output, checkpoint)
    lines = stream_table(spark, tables_dir, "wiki_dump")
    value = F.coalesce(F.col("value"), F.lit(""))
    records = (
        lines.where(has_title(value))
        .select("line_id", "dump_name", first_title(value).alias("node"), line_links(value).alias("links"))
        .dropDuplicates(["line_id"])
    )
    _run(records.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return spark.read.parquet(output).select("line_id", "dump_name", "node", "links")


def _keep_result(result: DataFrame, output: str, checkpoint: str) -> None:
    """Run a streaming aggregate and store its complete result after every micro-batch."""
    _run(result.writeStream.outputMode("complete").foreachBatch(lambda rows, batch_id: append_part(rows, output, batch_id)), checkpoint)


def stream_count_nodes(spark: SparkSession, tables_dir: str, output: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Keep each dump's exact distinct-name count current: ``dump_name, n_nodes``."""
    output, checkpoint = _paths(spark, "name-counts", output, checkpoint)
    lines = stream_table(spark, tables_dir, "wiki_dump")
    value = F.coalesce(F.col("value"), F.lit(""))
    names = lines.select(
        "dump_name", F.explode_outer(F.concat(all_titles(value), line_links(value))).alias("node")
    ).dropDuplicates(["dump_name", "node"])
    counts = names.groupBy("dump_name").agg(F.count("node").alias("n_nodes"))  # 0 for a dump without names
    _keep_result(counts, output, checkpoint)
    return latest_result(spark, output, "dump_name string, n_nodes long", ["dump_name"])


def stream_lines_per_hour(spark: SparkSession, tables_dir: str, output: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Lines received per dump and load hour: ``dump_name, window_start, lines, titled_lines``."""
    output, checkpoint = _paths(spark, "lines-per-hour", output, checkpoint)
    lines = stream_table(spark, tables_dir, "wiki_dump")
    value = F.coalesce(F.col("value"), F.lit(""))
    distinct = lines.where(F.col("loaded_at").isNotNull()).select(
        "line_id", "dump_name", "loaded_at", has_title(value).alias("titled")
    ).dropDuplicates(["line_id"])
    hourly = distinct.groupBy("dump_name", F.window("loaded_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("titled").cast("long")).alias("titled_lines"),
    )
    result = hourly.select("dump_name", F.col("w.start").alias("window_start"), "lines", "titled_lines")
    _keep_result(result, output, checkpoint)
    schema = "dump_name string, window_start timestamp, lines long, titled_lines long"
    return latest_result(spark, output, schema, ["dump_name", "window_start"])


def stalled_deliveries(spark: SparkSession, tables_dir: str, output: str | None = None,
                       checkpoint: str | None = None, hours: float = 6) -> DataFrame:
    """Silences of at least ``hours`` in the delivery of each dump: ``dump_name, silent_from, silent_until``.

    The stream keeps when each dump was being loaded, and silences are read
    off that.  Late lines therefore split, shorten or end a silence, and one
    is reported once however often the job stops and goes on.
    """
    if hours <= 0:
        raise ValueError(f"hours must be above 0, got {hours}")
    output, checkpoint = _paths(spark, "loading-spells", output, checkpoint)
    _keep_result(loading_spells(stream_table(spark, tables_dir, "wiki_dump"), hours), output, checkpoint)
    schema = "dump_name string, stretch long, first timestamp, last timestamp"
    return silences(latest_result(spark, output, schema, ["dump_name", "stretch"]), hours)


def stream_rank_dump(spark: SparkSession, tables_dir: str, output: str | None = None,
                     checkpoint: str | None = None, iterations: int = 10, damping: float = 0.85) -> DataFrame:
    """Re-rank each dump whose lines arrive and publish its latest ranking whole.

    Every micro-batch appends its lines to a received-lines table, re-ranks the
    dumps it touched from all their received lines, and stores each of those
    rankings whole; readers take every dump's latest one.  Returns
    ``dump_name, node, rank``.
    """
    output, checkpoint = _paths(spark, "stream-rankings", output, checkpoint)
    received = f"{output}-lines"

    def store_rankings(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select("line_id", "value", "dump_name")
        arrived.write.mode("append").partitionBy("dump_name").parquet(received)
        touched = batch.select("dump_name").distinct()
        # The given schema keeps dump names strings; copies, replayed ones too, go while parsing.
        lines = join_small(spark.read.schema(arrived.schema).parquet(received), touched, ["dump_name"], "left_semi")
        run = rank_parsed(parse_dump(lines, ["dump_name"]), iterations, damping)
        append_part(run.final.select("dump_name", "node", "rank"), output, batch_id)

    lines = stream_table(spark, tables_dir, "wiki_dump")
    _run(lines.writeStream.foreachBatch(store_rankings), checkpoint)
    return latest_result(spark, output, "dump_name string, node string, rank double", ["dump_name", "node"], replaced_by=["dump_name"])
