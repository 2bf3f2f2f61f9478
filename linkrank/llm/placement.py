"""Number rows in parallel, and give every piece of a packing plan its place.

Pieces of equal length are interchangeable, so a plan is made from the number
of pieces of each length alone: at most one count per possible length, however
many documents there are.  It lists sequence layouts and how often each is
used.  The pieces of each length are then numbered in parallel, and a piece's
number says where in the plan it goes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: One layout: the lengths it holds in order, and the number of sequences laid out so.
Layout = tuple[tuple[int, ...], int]

ROWS_PER_BUCKET = 5_000
LEAST_BUCKETS = 64


def number_within(rows: DataFrame, group: str, *keys: str) -> DataFrame:
    """Add ``rank``: a gapless number from 0 among the rows of the same ``group``.

    Rows are dealt to buckets by a hash of ``keys``, numbered within each
    bucket and shifted by the group's rows in earlier buckets, so a very large
    group is numbered by many tasks.  ``rows`` is read twice; pass a stored table.
    """
    buckets = max(LEAST_BUCKETS, rows.count() // ROWS_PER_BUCKET)
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    earlier = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = dealt.groupBy(group, "bucket").count().select(
        group, "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("shift")
    )
    inside = Window.partitionBy(group, "bucket").orderBy(*keys)
    return (
        dealt.withColumn("position", F.row_number().over(inside) - 1)
        .join(shifts, [group, "bucket"])
        .withColumn("rank", F.col("position") + F.col("shift"))
        .drop("bucket", "position", "shift")
    )


def place(pieces: DataFrame, capacity: int, plan: Callable[[dict[int, int], int], Iterable[Layout]]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces(id, piece, length, ...)``.

    ``plan`` turns the count of each length into layouts that hold exactly
    those pieces.  Rows repeated in ``pieces`` take places of their own.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    given = dict.fromkeys(counts, 0)
    runs, sequence = [], 0  # where each run of equal lengths begins: length, rank, sequence, offset
    for lengths, times in plan(dict(counts), capacity):
        offset = 0
        for length in lengths:
            runs.append((length, given[length], sequence, offset))
            given[length] += times
            offset += length
        sequence += times
    if given != counts:
        raise ValueError("the plan does not hold every piece exactly once")
    lengths, ranks, sequences, offsets = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4).T
    keys = lengths * (1 << 48) + ranks

    @F.pandas_udf("sequence_id long, offset long")
    def at(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(keys, length.to_numpy() * (1 << 48) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + rank.to_numpy() - ranks[run], "offset": offsets[run]})

    return number_within(pieces, "length", "id", "piece").withColumn("at", at("length", "rank")).select("*", "at.*").drop("at", "rank")
