"""Stored rank state: write a typed state table and scan it back.

A state row is ``node, rank, links`` (plus any grouping columns).  Parquet
keeps the double bit for bit and the link list as a real array, so a run can
stop after any step and a later run continues from the stored table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_state(state: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``state`` to a new table at ``path``; an existing path is an error."""
    writer = state.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_state(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def snapshot_state(state: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``state`` at ``path`` and return the stored rows as read back."""
    write_state(state, path, partition_by)
    return read_state(state.sparkSession, path).select(*state.columns)
