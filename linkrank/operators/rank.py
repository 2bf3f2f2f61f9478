"""Damped rank propagation over a link multigraph.

The step rule, applied synchronously to every node ``v``::

    rank'(v) = (1 - d) + d * sum(rank(u) / out_degree(u)) over edges (u, v)

Repeated edges count once per occurrence, self-links count, a node without
out-links keeps its row but passes nothing on, and the teleport term is
``1 - d`` (ranks do not sum to one).  The node set after a step is every node
of the state plus every node that receives a share.

Execution plan of one step
--------------------------
The graph is stored once as weighted edges ``(src, bucket, dst, mult)``,
hash-partitioned on ``(src, bucket)``; the state carries only ``node, rank``
and two per-node constants (``out_degree``, ``n_buckets``).  A step

1. fans each rank with out-links into its buckets (``rank / out_degree``),
2. joins that to the stored edges (only the small rank side moves),
3. sums the shares per target together with a zero share for every state
   node, in one aggregate whose partial step runs before the shuffle.

A page that links to a large part of the graph (a portal page) would make one
join key hold a large share of all edges.  Sources whose distinct targets
exceed a fixed threshold are therefore split into several buckets by a hash of
the target; their rank row is repeated once per bucket.  The list of split
sources is broadcast while it is short and joined normally beyond that.
Targets that draw many links are absorbed by the partial aggregate.

Only pages with out-links pass rank on.  About two thirds of the names of a wiki
have none, so unless every state is asked for, the steps before the last run on
the pages with out-links and the links between them; the last step takes in all
nodes and links.

Each step's state is written as a reliable checkpoint, so the plan does not
grow with the step count and a lost executor costs at most one step.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank import DEFAULT_DAMPING, DEFAULT_ITERATIONS
from linkrank.operators.common import join_small
from linkrank.operators.graph import as_names, as_numbers, number_names, numbered_edges
from linkrank.session import cut_lineage

# Fewest distinct targets of a source before its edges are split into buckets.
MIN_SPLIT_TARGETS = 1_000_000
# Most weighted edges per partition of the stored edge table.
EDGES_PER_PARTITION = 2_000_000

Damping = float | str
Iterations = int | str


@dataclass(frozen=True)
class RankGraph:
    """The constant part of an iterative rank job.

    ``edges``: ``by..., src, bucket, dst, mult`` (stored, partitioned on the
    join key); ``sources``: ``by..., node, out_degree, n_buckets`` for every
    node with at least one out-link.  Edges of a marked graph also say in
    ``leads`` whether their target has out-links itself.
    """

    by: tuple[str, ...]
    edges: DataFrame
    sources: DataFrame


def check_damping(damping: Damping) -> None:
    if isinstance(damping, str):
        return
    if not (isinstance(damping, (int, float)) and 0.0 <= float(damping) <= 1.0):
        raise ValueError(f"damping must be in [0, 1], got {damping!r}")


def check_iterations(iterations: Iterations) -> None:
    if isinstance(iterations, str):
        return
    if isinstance(iterations, bool) or not isinstance(iterations, int) or iterations < 0:
        raise ValueError(f"iterations must be an integer >= 0, got {iterations!r}")


def split_sources(stats: DataFrame, min_split_targets: int = MIN_SPLIT_TARGETS) -> DataFrame:
    """Sources with more than ``min_split_targets`` distinct targets, and their number of buckets.

    ``stats`` holds ``src, targets`` and any other columns; each bucket gets
    about ``min_split_targets`` targets, whatever the size of the graph.
    """
    return stats.where(F.col("targets") > min_split_targets).withColumn(
        "n_buckets", F.ceil(F.col("targets") / F.lit(min_split_targets)).cast("int")
    )


def prepare_graph(
    edges: DataFrame,
    by: Sequence[str] = (),
    min_split_targets: int = MIN_SPLIT_TARGETS,
    num_partitions: int | None = None,
    mark_leading: bool = False,
) -> RankGraph:
    """Store a multiset of edges ``by..., src, dst`` in the form the steps use.

    ``mark_leading`` marks the edges to nodes with out-links, which lets
    :func:`iterate` leave the others to the last step.
    """
    by = tuple(by)
    degrees = cut_lineage(edges.groupBy(*by, "src").agg(F.count(F.lit(1)).alias("out_degree")))
    # A source has no more distinct targets than links, so those of most sources need no count.
    wide = cut_lineage(degrees.where(F.col("out_degree") > min_split_targets).select(*by, "src"))
    targets = join_small(edges, wide, [*by, "src"], "left_semi").distinct().groupBy(*by, "src").agg(F.count(F.lit(1)).alias("targets"))
    split = wide.withColumn("n_buckets", F.lit(1))
    if not wide.isEmpty():
        split = cut_lineage(split_sources(targets, min_split_targets).select(*by, "src", "n_buckets"))
    bucket = F.when(F.col("n_buckets").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64("dst"), F.col("n_buckets")).cast("int")
    )
    # One partition per core of the cluster, and enough that each holds at
    # most EDGES_PER_PARTITION edges.
    parts = num_partitions or max(
        edges.sparkSession.sparkContext.defaultParallelism,
        math.ceil((degrees.agg(F.sum("out_degree")).first()[0] or 0) / EDGES_PER_PARTITION),
    )
    marks = []
    if mark_leading:
        leading = degrees.select(*by, F.col("src").alias("dst"), F.lit(True).alias("leads"))
        edges = edges.join(leading, [*by, "dst"], "left")
        marks = [F.col("leads").isNotNull().alias("leads")]
    # Repeated links meet in the partition that the steps need them in.
    placed = (
        join_small(edges, split, [*by, "src"], "left")
        .select(*by, "src", bucket.alias("bucket"), "dst", *marks)
        .repartition(parts, *by, "src", "bucket")
        .groupBy(*by, "src", "bucket", "dst", *(["leads"] if marks else []))
        .agg(F.count(F.lit(1)).alias("mult"))
        .sortWithinPartitions(*by, "src", "bucket")
    )
    sources = join_small(degrees, split, [*by, "src"], "left").select(
        *by,
        F.col("src").alias("node"),
        F.col("out_degree"),
        F.coalesce(F.col("n_buckets"), F.lit(1)).alias("n_buckets"),
    )
    return RankGraph(by=by, edges=_keep_partitioned(placed), sources=cut_lineage(sources))


def _keep_partitioned(edges: DataFrame) -> DataFrame:
    """Persist the hash-partitioned, sorted edges so that every step reuses the layout.

    A checkpointed table forgets its partitioning and would be shuffled again
    in each step; a persisted one keeps it, so only the rank side moves.  The
    edges are also sorted on the join key within each partition, so the merge
    join of a step sorts only the rank side.  The input is a stored parse, so
    a lost block is rebuilt from there.
    """
    kept = edges.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def engine_state(graph: RankGraph, ranks: DataFrame, carry: Sequence[str] = (),
                 keys: Sequence[str] = ()) -> DataFrame:
    """Attach the per-node constants to ``keys..., by..., node, rank`` rows."""
    by = list(graph.by)
    keys = [k for k in keys if k not in by]
    return ranks.join(graph.sources, [*by, "node"], "left").select(
        *keys,
        *by,
        "node",
        F.col("rank").cast("double").alias("rank"),
        F.coalesce(F.col("out_degree"), F.lit(0)).cast("long").alias("out_degree"),
        F.coalesce(F.col("n_buckets"), F.lit(1)).alias("n_buckets"),
        *carry,
    )


def _damping(damping: Damping) -> tuple[Column, Column]:
    if isinstance(damping, str):
        d = F.col(damping)
        return F.lit(1.0) - d, d
    return F.lit(1.0 - float(damping)), F.lit(float(damping))


def step(graph: RankGraph, state: DataFrame, damping: Damping = DEFAULT_DAMPING,
         carry: Sequence[str] = (), keys: Sequence[str] = (), track_change: bool = False,
         teleport_share: str | None = None) -> DataFrame:
    """One synchronous step over an engine state (see module docs).

    ``carry`` names per-group constant columns (such as a per-run damping)
    that travel with every row.  ``keys`` names further state columns that
    tell apart independent states over the same graph (several runs over
    one dump): the graph is joined on its own grouping columns only.  With
    ``track_change`` the new state has ``change = |rank - previous rank|``
    (0 for a node new in this step), computed in the same aggregate.
    ``teleport_share`` names a state column with the part of the teleport term
    that each node gets (all of it by default; nodes new in this step get none).
    """
    by = list(graph.by)
    keys = [k for k in keys if k not in by]
    carry = list(carry)
    own = [teleport_share] if teleport_share else []
    fan_out = state.where(F.col("out_degree") > 0).select(
        *keys,
        *by,
        F.col("node").alias("src"),
        F.explode(F.sequence(F.lit(0), F.col("n_buckets") - 1)).alias("bucket"),
        (F.col("rank") / F.col("out_degree")).alias("w"),
        *carry,
    )
    shares = fan_out.join(graph.edges, [*by, "src", "bucket"]).select(
        *keys,
        *by,
        F.col("dst").alias("node"),
        (F.col("w") * F.col("mult")).alias("share"),
        F.lit(None).cast("long").alias("out_degree"),
        F.lit(None).cast("int").alias("n_buckets"),
        *carry,
        *([F.lit(None).cast("double").alias("prev")] if track_change else []),
        *[F.lit(None).cast("double").alias(c) for c in own],
    )
    kept = state.select(
        *keys, *by, "node", F.lit(0.0).alias("share"), "out_degree", "n_buckets", *carry,
        *([F.col("rank").alias("prev")] if track_change else []),
        *own,
    )
    totals = kept.unionByName(shares).groupBy(*keys, *by, "node").agg(
        F.sum("share").alias("total"),
        F.max("out_degree").alias("out_degree"),
        F.max("n_buckets").alias("n_buckets"),
        *[F.max(c).alias(c) for c in carry],
        *([F.max("prev").alias("prev")] if track_change else []),
        *[F.coalesce(F.max(c), F.lit(0.0)).alias(c) for c in own],
    )
    teleport, d = _damping(damping)
    if teleport_share:
        teleport = teleport * F.col(teleport_share)
    rank = teleport + d * F.col("total")
    return totals.select(
        *keys,
        *by,
        "node",
        rank.alias("rank"),
        F.coalesce(F.col("out_degree"), F.lit(0)).alias("out_degree"),
        F.coalesce(F.col("n_buckets"), F.lit(1)).alias("n_buckets"),
        *carry,
        *([F.abs(rank - F.coalesce(F.col("prev"), rank)).alias("change")] if track_change else []),
        *own,
    )


def iterate(
    graph: RankGraph,
    state: DataFrame,
    iterations: Iterations = DEFAULT_ITERATIONS,
    damping: Damping = DEFAULT_DAMPING,
    carry: Sequence[str] = (),
    on_step: Callable[[int, DataFrame], DataFrame | None] | None = None,
    until: Callable[[int, DataFrame, DataFrame], bool] | None = None,
    keys: Sequence[str] = (),
    track_change: bool = False,
    stored: bool = False,
    teleport_share: str | None = None,
) -> DataFrame:
    """Apply ``iterations`` synchronous steps; each state is checkpointed.

    ``iterations`` may name a per-group column: a group whose count is
    reached keeps its state unchanged while other groups go on.  ``on_step``
    sees every new state (step numbers from 1) and may return a replacement,
    for example the state as read back from a stored table.  ``until`` ends
    the loop early when it returns True for (step, previous, new).
    ``stored`` says that ``state`` is a checkpoint already.

    Over a marked graph and without ``on_step``, nodes without out-links are
    worked out in the last step only.  ``until`` is then asked about the nodes
    with out-links first, and about all nodes once it holds for those, so it
    must hold for a part of the nodes whenever it holds for all.
    """
    check_iterations(iterations)
    check_damping(damping)
    carry = list(carry)
    if isinstance(iterations, str):
        if iterations not in carry:
            carry.append(iterations)
        total = state.agg(F.max(iterations)).first()[0] or 0
    else:
        total = iterations
    state = state if stored else cut_lineage(state)
    first = 1
    if on_step is None and total > 1 and "leads" in graph.edges.columns:
        def advance(part: RankGraph, before: DataFrame) -> DataFrame:
            return cut_lineage(step(part, before.drop("change"), damping, carry, keys, track_change, teleport_share))

        if until is None:
            return _last_step_for_all(graph, state, iterations, total, advance)
        first, state = _settle_leading(graph, state, total, until, advance)
    finished: list[DataFrame] = []
    for k in range(first, total + 1):
        if isinstance(iterations, str):
            # Groups whose step count is reached stay in the stored state they
            # were last written to; only the others take part in later steps.
            finished.append(state.where(F.col(iterations) < k))
            state = state.where(F.col(iterations) >= k)
        new = cut_lineage(step(graph, state.drop("change"), damping, carry, keys, track_change, teleport_share))
        if on_step is not None:
            replaced = on_step(k, new)
            if replaced is not None:
                new = replaced
        stop = until is not None and until(k, state, new)
        state = new
        if stop:
            break
    for part in finished:
        state = state.unionByName(part)
    return state


def _leading_part(graph: RankGraph, state: DataFrame) -> tuple[RankGraph, DataFrame, DataFrame]:
    """The links between nodes with out-links, the state of those nodes, and that of the others."""
    inner = replace(graph, edges=graph.edges.where("leads"))
    return inner, state.where("out_degree > 0"), state.where("out_degree = 0")


def _last_step_for_all(graph: RankGraph, state: DataFrame, iterations: Iterations, total: int,
                       advance: Callable[[RankGraph, DataFrame], DataFrame]) -> DataFrame:
    """The state after each group's number of steps, of which only the last takes in all nodes."""
    inner, leading, ends = _leading_part(graph, state)
    if not isinstance(iterations, str):
        for _ in range(total - 1):
            leading = advance(inner, leading)
        return advance(graph, leading.unionByName(ends))
    steps = F.col(iterations)
    counts = {row[0] for row in state.select(iterations).distinct().collect()}
    done = state.where(steps < 1)
    for k in range(1, total + 1):
        if k in counts:
            done = done.unionByName(advance(graph, leading.unionByName(ends).where(steps == k)))
        if k < total:
            leading = advance(inner, leading.where(steps > k))
    return done


def _settle_leading(graph: RankGraph, state: DataFrame, total: int, until: Callable[[int, DataFrame, DataFrame], bool],
                    advance: Callable[[RankGraph, DataFrame], DataFrame]) -> tuple[int, DataFrame]:
    """Run steps on the nodes with out-links until ``until`` holds for them.

    Returns the number of the step in which it first held (or ``total``) and
    the state of all nodes before that step, from which the steps go on.
    """
    inner, leading, ends = _leading_part(graph, state)
    earlier = None
    for k in range(1, total + 1):
        new = advance(inner, leading)
        if k == total or until(k, leading, new):
            break
        earlier, leading = leading, new
    return k, state if earlier is None else advance(graph, earlier.drop("change").unionByName(ends))


def release(graph: RankGraph) -> None:
    """Drop the held edge table once the steps that need it have run."""
    graph.edges.unpersist()


def graph_from_state(state: DataFrame, by: Sequence[str] = (), **kwargs) -> RankGraph:
    """The graph of a typed state ``by..., node, rank, links`` (edges from links)."""
    edges = state.select(*by, F.col("node").alias("src"), F.explode("links").alias("dst"))
    return prepare_graph(edges, by, **kwargs)


def attach_links(ranks: DataFrame, links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., node, rank, links`` with ``[]`` for nodes that have no link row."""
    by = list(by)
    return ranks.select(*by, "node", "rank").join(links.select(*by, "node", "links"), [*by, "node"], "left").select(
        *by,
        "node",
        "rank",
        F.coalesce(F.col("links"), F.array().cast("array<string>")).alias("links"),
    )


# Typed-state operators ---------------------------------------------------------


def init_ranks(adjacency: DataFrame, n_nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each titled page with rank ``1/N`` and its merged links.

    ``n_nodes`` holds ``by..., n_nodes``.  When ``N`` is 0 there are no pages,
    so no row is produced and nothing is divided by zero.
    """
    by = list(by)
    if by:
        joined = join_small(adjacency, n_nodes, by)
    else:
        n = n_nodes.first()[0]
        joined = adjacency.withColumn("n_nodes", F.lit(n).cast("long"))
    return joined.where(F.col("n_nodes") > 0).select(
        *by, "node", F.try_divide(F.lit(1.0), F.col("n_nodes")).alias("rank"), "links"
    )


def rank_contributions(state: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per link occurrence: ``src, dst, out_degree, share = rank / out_degree``.

    Nodes without links give no rows.  The share is computed once per source,
    before the links are unnested.
    """
    by = list(by)
    with_share = state.where(F.size("links") > 0).select(
        *by,
        "node",
        "links",
        F.size("links").alias("out_degree"),
        (F.col("rank") / F.size("links")).alias("share"),
    )
    return with_share.select(
        *by, F.col("node").alias("src"), F.explode("links").alias("dst"), "out_degree", "share"
    )


def iterate_state(
    state: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    by: Sequence[str] = (),
    **graph_options,
) -> DataFrame:
    """Steps from a typed state to the typed state after ``iterations`` steps.

    Returns ``by..., node, rank, links``; nodes named only in links join with
    ``[]``.  ``iterations=0`` returns the state unchanged.
    """
    check_iterations(iterations)
    check_damping(damping)
    by = list(by)
    if iterations == 0:
        return state.select(*by, "node", "rank", "links")
    state = cut_lineage(state.select(*by, "node", "rank", "links"))
    numbers = number_names(state.select(*by, F.explode(F.concat(F.array("node"), "links")).alias("node")), by)
    graph = prepare_graph(numbered_edges(state, numbers), mark_leading=iterations > 1, **graph_options)
    start = as_numbers(state.select(*by, "node", "rank"), numbers)
    ranks = iterate(graph, engine_state(graph, start), iterations, damping)
    release(graph)
    return attach_links(as_names(ranks, numbers), state, by)


def rank_step(state: DataFrame, damping: float = DEFAULT_DAMPING, by: Sequence[str] = ()) -> DataFrame:
    """One step on a typed state: ``by..., node, rank, links``."""
    return iterate_state(state, 1, damping, by)
