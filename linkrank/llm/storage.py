"""Intermediate tables kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkrank.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder beside the checkpoints and read it back.

    The stored copy survives lost executors, is computed once however often
    it is read, and lets a later join shuffle both of its sides, which is what
    adaptive execution needs to split a hot key.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
