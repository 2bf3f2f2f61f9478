"""Access to the Parquet tables of a warehouse folder.

Each table is one Parquet file or folder named ``<table>.parquet`` under the
folder passed in.  Column selection and filters written against these frames
are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
