"""Result tables that grow by whole parts, such as the result of a micro-batch.

A part's rows are appended with its number, then the number is listed as
finished; readers take finished parts only, so half-written rows stay unseen.
A part that is written again after a stop is appended again, so readers keep
one row for each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.common import join_small
from linkrank.session import path_exists

PART = "part"


def append_part(rows: DataFrame, path: str, part: int) -> None:
    number = F.lit(part).cast("long").alias(PART)
    rows.withColumn(PART, number).write.mode("append").parquet(f"{path}/rows")
    rows.sparkSession.range(0, 1, numPartitions=1).select(number).write.mode("append").parquet(f"{path}/finished")


def finished_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all finished parts with their ``part`` numbers, none before the first part."""
    schema = f"{schema}, {PART} long"
    if not path_exists(spark, f"{path}/finished"):
        return spark.createDataFrame([], schema)
    finished = spark.read.schema(f"{PART} long").parquet(f"{path}/finished").distinct()
    return join_small(spark.read.schema(schema).parquet(f"{path}/rows"), finished, [PART], "left_semi")


def next_part(spark: SparkSession, path: str) -> int:
    """A number that no part has, finished or not."""
    if not path_exists(spark, f"{path}/rows"):
        return 0
    last = spark.read.schema(f"{PART} long").parquet(f"{path}/rows").agg(F.max(PART)).first()[0]
    return 0 if last is None else last + 1


def latest_result(spark: SparkSession, path: str, schema: str, keys: Sequence[str], replaced_by: Sequence[str] = ()) -> DataFrame:
    """The rows of the latest finished part, one for each of ``keys``.

    With ``replaced_by`` a part replaces only the groups of these columns that it holds.
    """
    rows, groups = finished_parts(spark, path, schema), list(replaced_by)
    last = rows.groupBy(*groups).agg(F.max(PART).alias(PART))
    return join_small(rows, last, [*groups, PART], "left_semi").drop(PART).dropDuplicates(list(keys))
