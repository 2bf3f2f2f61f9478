"""Small shared helpers for joins against small per-group tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a per-group table that is broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``big`` to a table expected to be small (one row per group).

    The small side is counted first and broadcast only when it holds at most
    BROADCAST_ROW_LIMIT rows; otherwise the join is left to the planner, so a
    table that grows with the data is never forced into every task's memory.
    """
    on = list(on)
    if small.count() <= BROADCAST_ROW_LIMIT:
        small = F.broadcast(small)
    return big.join(small, on, how)
