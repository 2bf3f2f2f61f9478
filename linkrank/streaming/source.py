"""Streaming reads of a warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.sources.tables import table_path


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its files.

    A table stored as a folder of Parquet files streams that folder; a table
    stored as one file streams the warehouse folder filtered to that file.
    """
    path = table_path(tables_dir, name)
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)
