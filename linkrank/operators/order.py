"""Global ordering with 1-based positions, computed without a single-task window.

A window without partitioning would pull every row into one task.  Instead the
rows are range-partitioned and sorted in parallel, each row takes its index
within its partition, and a small table of per-partition counts (one row per
partition and group) turns that into the global position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.common import join_small
from linkrank.session import cut_lineage

_INDEX_BITS = 33


def rank_order() -> list[Column]:
    """Ranking order: rank descending, then node ascending by code point."""
    return [F.col("rank").desc(), F.col("node").asc()]


def with_positions(
    df: DataFrame,
    order_by: Sequence[Column] | None,
    position: str = "position",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``position`` per group of ``by`` in the order ``order_by``.

    With ``order_by=None`` the existing partition order of ``df`` is the order
    (for example a scanned text file).  The result is stored, so its rows come
    back in position order within each group.
    """
    by = list(by)
    if order_by is not None:
        df = df.orderBy(*[F.col(c).asc() for c in by], *order_by)
    numbered = cut_lineage(df.withColumn("_row_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_row_id"), _INDEX_BITS)
    index = F.col("_row_id").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    numbered = numbered.withColumn("_part", part).withColumn("_index", index)
    counts = numbered.groupBy("_part", *by).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_index").alias("_first")
    )
    spec = Window.partitionBy(*by) if by else Window.partitionBy()
    before = spec.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *by, "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    if by:
        out = join_small(numbered, offsets, ["_part", *by])
    else:
        # one row per partition: bounded by the partition count
        out = numbered.join(F.broadcast(offsets), ["_part"])
    out = out.withColumn(
        position, (F.col("_offset") + F.col("_index") - F.col("_first") + 1).cast("long")
    )
    return out.drop("_row_id", "_part", "_index", "_first", "_offset")


def running(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    sums: Mapping[str, str] | None = None,
    lasts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and last values of each group of ``by`` in the order ``order_by``.

    ``sums`` and ``lasts`` map new columns to the columns they follow: the sum
    of all values, or the last value that is not null, up to and including the
    row itself.  A large group is spread over many range partitions; what each
    one hands on to the next is one row, so no group meets in one task.
    """
    by, sums, lasts = list(by), dict(sums or {}), dict(lasts or {})
    placed = cut_lineage(df.orderBy(*by, *order_by).withColumn("_row", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_row", _INDEX_BITS))
    parts = placed.groupBy("_part", *by).agg(
        *[F.sum(c).alias(f"_{out}") for out, c in sums.items()],
        *[F.max(F.when(F.col(c).isNotNull(), F.struct("_row", F.col(c).alias("v"))))["v"].alias(f"_{out}") for out, c in lasts.items()],
    )
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = cut_lineage(parts.select(
        "_part", *by,
        *[F.sum(f"_{out}").over(earlier).alias(f"_{out}") for out in sums],
        *[F.last(f"_{out}", ignorenulls=True).over(earlier).alias(f"_{out}") for out in lasts],
    ))
    so_far = Window.partitionBy("_part", *by).orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0)
    return join_small(placed, handed_on, ["_part", *by]).select(
        *df.columns,
        *[(F.coalesce(F.sum(c).over(so_far), zero) + F.coalesce(F.col(f"_{out}"), zero)).alias(out) for out, c in sums.items()],
        *[F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.col(f"_{out}")).alias(out) for out, c in lasts.items()],
    )


def sort_ranks(state: DataFrame, by: Sequence[str] = (), limit: int | None = None) -> DataFrame:
    """Ranking of a state: ``by..., position, node, rank``, links dropped.

    Every node is kept and ties are ordered by node.  With ``limit`` only
    positions up to ``limit`` are kept; without ``by`` that is a top-k that
    keeps at most ``limit`` rows per task before merging.
    """
    by = list(by)
    ranks = state.select(*by, "node", "rank")
    if limit is not None and not by:
        top = ranks.orderBy(*rank_order()).limit(limit)
        w = Window.orderBy(*rank_order())
        return top.select(F.row_number().over(w).cast("long").alias("position"), "node", "rank")
    out = with_positions(ranks, rank_order(), by=by)
    if limit is not None:
        out = out.where(F.col("position") <= limit)
    return out.select(*by, "position", "node", "rank")
