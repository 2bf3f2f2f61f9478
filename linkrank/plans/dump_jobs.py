"""Jobs over one dump of the ``wiki_dump`` table.

Every job takes the Spark session, the folder holding the tables and the
dump's name, reads that dump's lines once per ``line_id`` (a null line is
read as empty) and returns a DataFrame.  Jobs that store or write something
take the target path; without one they use a new folder under the session's
checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import DEFAULT_DAMPING, DEFAULT_ITERATIONS
from linkrank.operators import graph as graph_ops
from linkrank.operators import rank as rank_ops
from linkrank.operators.order import sort_ranks as sort_state
from linkrank.operators.split_pages import join_split_pages as join_pages
from linkrank.plans import DEFAULT_DUMP
from linkrank.plans.ranking import ParsedDump, initial_ranks, parse_dump, rank_parsed
from linkrank.session import cut_lineage, require_new_path, scratch_path
from linkrank.sources.dump import dump_lines, loaded_lines
from linkrank.sources.ranking_file import read_ranking_file, write_ranking_file
from linkrank.sources.state_store import read_state, snapshot_state as store_and_read, write_state


def _raw_lines(spark: SparkSession, tables_dir: str, dump: str) -> DataFrame:
    """Lines of ``dump`` as loaded (copies removed later, after parsing)."""
    return loaded_lines(spark, tables_dir).where(F.col("dump_name") == F.lit(dump)).select("line_id", "value")


def parsed_dump(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP, stored: bool = True) -> ParsedDump:
    return parse_dump(_raw_lines(spark, tables_dir, dump), stored=stored)


def read_dump_lines(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP) -> DataFrame:
    """The dump as plain lines: ``line_id, file_name, line_no, value`` (null as '')."""
    return dump_lines(spark, tables_dir, dump)


def join_split_pages(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every dump with one line for each page: ``line_id, dump_name, file_name, line_no, lines, value``.

    Lines that belong to no titled page are written as a quarantine table.
    """
    require_new_path(spark, quarantine)
    columns = ["line_id", "dump_name", "file_name", "line_no", "value"]
    pages, rest = join_pages(dump_lines(spark, tables_dir, columns=columns))
    rest.write.mode("errorifexists").parquet(quarantine or scratch_path(spark, "pageless-lines"))
    return pages.select("line_id", "dump_name", "file_name", "line_no", "lines", "value")


def parse_pages(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP) -> DataFrame:
    """Page records: ``line_id, node, links`` for every titled line."""
    return parsed_dump(spark, tables_dir, dump, stored=False).records


def extract_edges(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP) -> DataFrame:
    """Every link occurrence of titled lines: ``src, dst``."""
    return parsed_dump(spark, tables_dir, dump, stored=False).edges()


def distinct_nodes(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP) -> DataFrame:
    """Every distinct title or link of any line: ``node``."""
    return graph_ops.distinct_nodes(parsed_dump(spark, tables_dir, dump, stored=False).parsed)


def count_nodes(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP) -> DataFrame:
    """The exact number of distinct names ``N``: one row ``n_nodes``."""
    return parsed_dump(spark, tables_dir, dump, stored=False).n_nodes()


def build_adjacency(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP) -> DataFrame:
    """One row per titled page with all its links: ``node, links``."""
    return graph_ops.build_adjacency(parsed_dump(spark, tables_dir, dump, stored=False).records)


def _initial_state(dump: ParsedDump, n_nodes: DataFrame | None = None) -> DataFrame:
    adjacency = graph_ops.build_adjacency(dump.records)
    return rank_ops.init_ranks(adjacency, dump.n_nodes() if n_nodes is None else n_nodes)


def init_ranks(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP) -> DataFrame:
    """The initial state: each titled page with rank ``1/N`` and its links."""
    return _initial_state(parsed_dump(spark, tables_dir, dump))


def rank_contributions(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP) -> DataFrame:
    """The shares of the initial state: ``src, dst, out_degree, share``."""
    parsed = parsed_dump(spark, tables_dir, dump)
    # Degrees are stored, so the join shuffles both sides and a portal page's edges can be split.
    degrees = cut_lineage(parsed.edges().groupBy("src").agg(F.count(F.lit(1)).cast("int").alias("out_degree")))
    ranks = initial_ranks(parsed).select(F.col("node").alias("src"), "rank")
    shares = degrees.join(ranks, "src").select("src", "out_degree", (F.col("rank") / F.col("out_degree")).alias("share"))
    return parsed.edges().join(cut_lineage(shares), "src").select("src", "dst", "out_degree", "share")


def rank_step(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP,
              damping: float = DEFAULT_DAMPING) -> DataFrame:
    """One step from the initial state: ``node, rank, links``."""
    return rank_ops.rank_step(init_ranks(spark, tables_dir, dump), damping)


def iterate_ranks(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP,
                  iterations: int = DEFAULT_ITERATIONS, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """The state after ``iterations`` steps: ``node, rank, links``."""
    return rank_ops.iterate_state(init_ranks(spark, tables_dir, dump), iterations, damping)


def _final_ranks(spark: SparkSession, tables_dir: str, dump: str, iterations: int = DEFAULT_ITERATIONS,
                 damping: float = DEFAULT_DAMPING, **options) -> DataFrame:
    return rank_parsed(parsed_dump(spark, tables_dir, dump), iterations, damping, **options).final


def snapshot_state(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP, steps: int = 4,
                   path: str | None = None) -> DataFrame:
    """Store the state after ``steps`` steps at ``path`` and return it as read back."""
    state = iterate_ranks(spark, tables_dir, dump, steps)
    return store_and_read(state, path or scratch_path(spark, "snapshot"))


def sort_ranks(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP) -> DataFrame:
    """The ranking after ten steps: ``position, node, rank``, every node kept."""
    return sort_state(_final_ranks(spark, tables_dir, dump))


def top_ranked_pages(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP, k: int = 100) -> DataFrame:
    """The first ``k`` rows of the ranking: ``position, node, rank``."""
    return sort_state(_final_ranks(spark, tables_dir, dump), limit=k)


def write_ranking(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP,
                  path: str | None = None) -> DataFrame:
    """Write the ranking file and return what it holds: ``line_no, node, rank``."""
    path = path or scratch_path(spark, "ranking")
    write_ranking_file(sort_state(_final_ranks(spark, tables_dir, dump)), path)
    return read_ranking_file(spark, path)


def rank_with_params(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP,
                     damping: float = DEFAULT_DAMPING, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Ranks with a chosen damping and step count: ``node, rank``."""
    rank_ops.check_damping(damping)
    rank_ops.check_iterations(iterations)
    return _final_ranks(spark, tables_dir, dump, iterations, damping).select("node", "rank")


def rank_trace(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP,
               iterations: int = DEFAULT_ITERATIONS, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """Every node's rank after each step 0..iterations: ``step, node, rank``."""
    states: list[DataFrame] = []
    run = rank_parsed(parsed_dump(spark, tables_dir, dump), iterations, damping, named_steps=False,
                      on_step=lambda k, s: states.append(s.select(F.lit(k).alias("step"), "node", "rank")))
    trace = run.initial.select(F.lit(0).alias("step"), "node", "rank")
    if not states:
        return trace
    return trace.unionByName(graph_ops.as_names(reduce(DataFrame.unionByName, states), run.numbers))


def _step_delta(k: int, after: DataFrame) -> DataFrame:
    """``step, nodes, total_rank, max_change`` of a state carrying ``change``."""
    return after.agg(
        F.lit(k).alias("step"),
        F.count(F.lit(1)).alias("nodes"),
        F.sum("rank").alias("total_rank"),
        F.max("change").alias("max_change"),
    )


def rank_step_deltas(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP,
                     iterations: int = DEFAULT_ITERATIONS, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """Per step: ``step, nodes, total_rank, max_change`` (a node absent before a step changes by 0 in it)."""
    deltas: list[DataFrame] = []

    def record(k: int, new: DataFrame) -> None:
        deltas.append(_step_delta(k, new))

    rank_parsed(parsed_dump(spark, tables_dir, dump), iterations, damping, on_step=record, track_change=True,
                named_steps=False)
    out = deltas[0]
    for d in deltas[1:]:
        out = out.unionByName(d)
    return out.select(F.col("step").cast("int"), "nodes", "total_rank", "max_change")


def rank_until_converged(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP,
                         epsilon: float = 1e-6, max_steps: int = 100,
                         damping: float = DEFAULT_DAMPING) -> DataFrame:
    """Steps until no rank moves by ``epsilon`` or more (at most ``max_steps``).

    Returns ``node, rank, steps``, where ``steps`` is the number of steps run.
    The largest change comes from the stored state of each step, so checking
    it costs one small aggregate, not a join of consecutive states.
    """
    done = {"steps": 0}

    def converged(k: int, before: DataFrame, after: DataFrame) -> bool:
        done["steps"] = k
        largest = after.agg(F.max("change")).first()[0]
        return largest is None or largest < epsilon

    final = _final_ranks(spark, tables_dir, dump, max_steps, damping, until=converged, track_change=True)
    return final.select("node", "rank", F.lit(done["steps"]).cast("int").alias("steps"))


def rank_dump(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP,
              output: str | None = None, iterations: int = DEFAULT_ITERATIONS,
              damping: float = DEFAULT_DAMPING) -> DataFrame:
    """Rank every node of the dump and write the ranking file: ``node, rank``, highest first."""
    require_new_path(spark, output)
    ranking = sort_state(_final_ranks(spark, tables_dir, dump, iterations, damping))
    write_ranking_file(ranking, output or scratch_path(spark, "ranking"))
    return ranking.select("node", "rank")


def build_initial_state(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP,
                        path: str | None = None) -> DataFrame:
    """Store the initial state with N for the rank steps: ``node, rank, links, n_nodes``."""
    require_new_path(spark, path)
    dump_ = parsed_dump(spark, tables_dir, dump)
    n = dump_.n_nodes().first()[0]
    print(f"Number of nodes: {n}")
    state = _initial_state(dump_, spark.range(1).select(F.lit(n).alias("n_nodes"))).withColumn("n_nodes", F.lit(n).cast("long"))
    return store_and_read(state, path or scratch_path(spark, "state0"))


def advance_rank_state(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP, steps: int = 0,
                       damping: float = DEFAULT_DAMPING, source: str | None = None,
                       target: str | None = None) -> DataFrame:
    """One step from a stored state to a newly stored state: ``node, rank, links``.

    ``source`` is a stored state table; without it the initial state of the
    dump advanced ``steps`` steps is stored first and used.
    """
    if source is None:
        source = scratch_path(spark, f"state{steps}")
        write_state(iterate_ranks(spark, tables_dir, dump, steps, damping), source)
    state = read_state(spark, source).select("node", "rank", "links")
    nxt = rank_ops.rank_step(state, damping)
    return store_and_read(nxt, target or scratch_path(spark, f"state{steps + 1}"))


def write_final_ranking(spark: SparkSession, tables_dir: str, dump: str = DEFAULT_DUMP,
                        source: str | None = None, output: str | None = None) -> DataFrame:
    """The stored final state as the ranking file: ``position, node, rank``.

    ``source`` is the stored state after the last step; without it the dump is
    ranked and its final state stored first.
    """
    require_new_path(spark, output)
    if source is None:
        source = scratch_path(spark, "final-state")
        write_state(_final_ranks(spark, tables_dir, dump).select("node", "rank"), source)
    ranking = sort_state(read_state(spark, source).select("node", "rank"))
    write_ranking_file(ranking, output or scratch_path(spark, "ranking"))
    return ranking
