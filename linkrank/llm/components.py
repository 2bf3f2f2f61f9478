"""Connected components of a graph held as an edge table."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from linkrank.llm.storage import written

TASK_EDGES = 250_000  # edges that one task joins into components of its own


def _task_stars(id_type: pa.DataType):
    """A function for mapInArrow: hang every node of a task's edges on the smallest one connected with it."""

    def run(batches):
        parent = {}

        def root(x):
            while parent.setdefault(x, x) != x:
                parent[x] = x = parent[parent[x]]
            return x

        for batch in batches:
            for u, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                p, q = root(u), root(v)
                parent[max(p, q)] = min(p, q)
        below = [x for x in parent if parent[x] != x]
        yield pa.RecordBatch.from_arrays([pa.array(below, id_type), pa.array([root(x) for x in below], id_type)], ["u", "v"])

    return run


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest of them.

    The large star moves neighbours above the node, the small star the node
    and its neighbours below it.  Minima are stored first, so the join that
    follows shuffles both sides and the edges of a hub can be split.
    """
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    if not large:
        both = both.where("v < u")
    lowest = written(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")), "component-minima")
    if large:
        moved = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = both.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            lowest.select("u", F.col("m").alias("v"))
        )
    return moved.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node hangs on one root and no root hangs on another node."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("below")).union(edges.select("v", F.lit(0)))
    return ends.groupBy("node").agg(F.sum("below").alias("roots"), F.min("below").alias("is_leaf")).where(
        "roots > 1 or (roots = 1 and is_leaf = 0)"
    ).isEmpty()


def component_roots(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges(u, v)`` to the smallest node it is connected with.

    Tasks first join bounded shares of the edges on their own; then large and
    small stars alternate until only stars are left.  The number of passes
    grows with the logarithm of the longest chain.  Returns ``(node, root)``
    without the roots themselves.  No edges give no rows.
    """
    edges = edges.where("u != v").select("u", "v")
    stars = edges.repartition(edges.count() // TASK_EDGES + 1).mapInArrow(_task_stars(to_arrow_type(edges.schema["u"].dataType)), edges.schema)
    edges = written(stars, "component-edges")
    while not _is_star_forest(edges):
        edges = written(_star(written(_star(edges, True), "component-edges"), False), "component-edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
