"""Jobs over many dumps and runs at once.

Several graphs are ranked in one job by grouping every operator on the dump
(or run) columns: the steps of all graphs share each shuffle, so ranking
every dump costs one job, not one job per dump.  Runs over the same dump share
the dump's stored graph and keep separate rank states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank import DEFAULT_DAMPING, DEFAULT_ITERATIONS
from linkrank.functions import legacy as legacy_fmt
from linkrank.operators.common import join_small
from linkrank.operators.graph import as_names
from linkrank.operators.loading import input_of_runs
from linkrank.operators.order import sort_ranks
from linkrank.operators.rank import RankGraph, engine_state, graph_from_state, iterate, release
from linkrank.plans.ranking import ParsedDump, parse_dump, rank_parsed
from linkrank.session import cut_lineage, scratch_path
from linkrank.sources.dump import loaded_lines
from linkrank.sources.parts import append_part, finished_parts, next_part
from linkrank.sources.tables import read_table

DUMP = ["dump_name"]


def _parsed_dumps(spark: SparkSession, tables_dir: str, dumps: list[str] | None = None) -> ParsedDump:
    lines = loaded_lines(spark, tables_dir).select("dump_name", "line_id", "value")
    if dumps is not None:
        lines = lines.where(F.col("dump_name").isin(dumps))
    return parse_dump(lines, DUMP)


def rank_each_dump(spark: SparkSession, tables_dir: str, iterations: int = DEFAULT_ITERATIONS,
                   damping: float = DEFAULT_DAMPING) -> DataFrame:
    """Every dump ranked on its own lines: ``dump_name, node, rank``."""
    run = rank_parsed(_parsed_dumps(spark, tables_dir), iterations, damping)
    return run.final.select("dump_name", "node", "rank")


def rank_change_between_dumps(spark: SparkSession, tables_dir: str, old: str = "selwiki-20261101",
                              new: str = "selwiki-20261201") -> DataFrame:
    """How ranks moved between two dumps: ``node, rank_old, rank_new, change``."""
    run = rank_parsed(_parsed_dumps(spark, tables_dir, [old, new]))
    ranks = run.final.select("dump_name", "node", "rank")
    before = ranks.where(F.col("dump_name") == old).select("node", F.col("rank").alias("rank_old"))
    after = ranks.where(F.col("dump_name") == new).select("node", F.col("rank").alias("rank_new"))
    both = before.join(after, "node", "full_outer")
    return both.select("node", "rank_old", "rank_new", (F.col("rank_new") - F.col("rank_old")).alias("change"))


def rank_change_sources(spark: SparkSession, tables_dir: str, old: str = "selwiki-20261101",
                        new: str = "selwiki-20261201", iterations: int = DEFAULT_ITERATIONS,
                        damping: float = DEFAULT_DAMPING) -> DataFrame:
    """What each linking page gave a page in the last step of either dump's ranking.

    Returns ``node, source, given_old, given_new``, 0 where a dump has no such
    link.  A node's rank is ``1 - damping`` plus all that it was given.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be >= 1, got {iterations}")
    dumps = _parsed_dumps(spark, tables_dir, [old, new])
    before_last = rank_parsed(dumps, iterations - 1, damping).final.where("out_degree > 0").select(
        "dump_name", F.col("node").alias("src"), (damping * F.col("rank") / F.col("out_degree")).alias("per_link")
    )
    links = dumps.edges().groupBy("dump_name", "src", "dst").agg(F.count(F.lit(1)).alias("mult"))
    given = links.join(before_last, ["dump_name", "src"]).withColumn("amount", F.col("per_link") * F.col("mult"))

    def total(dump: str) -> Column:
        return F.sum(F.when(F.col("dump_name") == dump, F.col("amount")).otherwise(0.0))

    return given.groupBy(F.col("dst").alias("node"), F.col("src").alias("source")).agg(
        total(old).alias("given_old"), total(new).alias("given_new")
    )


def dump_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump: line, name, page, node and edge counts, and the rank sum after ten steps."""
    lines = (
        loaded_lines(spark, tables_dir).groupBy("dump_name").agg(F.count_distinct("line_id").alias("lines"))
    )
    dumps = _parsed_dumps(spark, tables_dir)
    found: list[DataFrame] = []

    def measure(graph: RankGraph) -> None:
        mult = F.col("mult")
        found.append(cut_lineage(graph.edges.groupBy(F.col("src").alias("node")).agg(
            F.sum(mult).alias("edges"),
            F.count(F.lit(1)).alias("distinct_edges"),
            F.sum(F.when(F.col("src") == F.col("dst"), mult).otherwise(0)).cast("long").alias("self_links"),
        )))

    run = rank_parsed(dumps, on_graph=measure)
    links = as_names(found[0], run.numbers).groupBy("dump_name").agg(
        *[F.sum(c).alias(c) for c in ("edges", "distinct_edges", "self_links")]
    )
    pages = run.initial.groupBy("dump_name").agg(F.count(F.lit(1)).alias("titled_pages"))
    shape = run.final.groupBy("dump_name").agg(
        F.count(F.lit(1)).alias("ranked_nodes"),
        F.sum((F.col("out_degree") == 0).cast("long")).alias("no_out_links"),
        F.max("out_degree").alias("max_out_degree"),
        F.sum("rank").alias("rank_sum"),
    )
    out = (
        lines.join(dumps.n_nodes(), "dump_name", "left")
        .join(pages, "dump_name", "left")
        .join(shape, "dump_name", "left")
        .join(links, "dump_name", "left")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "dump_name",
        F.col("lines").cast("long"),
        F.coalesce("n_nodes", zero).alias("n_nodes"),
        F.coalesce("titled_pages", zero).alias("titled_pages"),
        F.coalesce("ranked_nodes", zero).alias("ranked_nodes"),
        F.coalesce("edges", zero).alias("edges"),
        F.coalesce("distinct_edges", zero).alias("distinct_edges"),
        F.coalesce("self_links", zero).alias("self_links"),
        F.coalesce("no_out_links", zero).alias("no_out_links"),
        F.coalesce("max_out_degree", zero).alias("max_out_degree"),
        F.coalesce("rank_sum", F.lit(0.0)).alias("rank_sum"),
    )


# Most dump names turned into a scan filter; longer lists become a semi-join.
MAX_FILTER_NAMES = 1_000


def _lines_of_dumps(lines: DataFrame, dumps: DataFrame) -> DataFrame:
    """Lines of the dumps named in ``dumps``; a short list is pushed into the scan."""
    names = [r[0] for r in dumps.limit(MAX_FILTER_NAMES + 1).collect()]
    if len(names) <= MAX_FILTER_NAMES:
        return lines.where(F.col("dump_name").isin(names))
    return join_small(lines, dumps, DUMP, "left_semi")


def _runs(spark: SparkSession, tables_dir: str, status: str) -> DataFrame:
    return read_table(spark, tables_dir, "rank_runs").where(F.col("status") == status)


def run_input_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of its dump each logged run could see: ``log_id, dump_name, started_at, last_loaded_at, lines_seen, lines_missed``."""
    return input_of_runs(read_table(spark, tables_dir, "rank_run_log"), loaded_lines(spark, tables_dir))


def rank_queued_runs(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every queued run on its dump with its own damping, steps and row limit.

    Returns ``run_id, position, node, rank``; ``top_k`` keeps positions up to
    it.  Each run's ranking is also written as its own folder
    ``<output>/run_id=<id>/`` (Parquet, ``position, node, rank``).  Runs that
    differ only in ``top_k`` share one ranking, named after the first of them.
    """
    alike = Window.partitionBy("dump_name", "damping", "iterations")
    runs = cut_lineage(_runs(spark, tables_dir, "queued").select(
        "run_id", "dump_name", "damping", "iterations", "top_k", F.min("run_id").over(alike).alias("ranking")
    ))
    lines = _lines_of_dumps(loaded_lines(spark, tables_dir), runs.select("dump_name").distinct())
    parsed = parse_dump(lines.select("dump_name", "line_id", "value"), DUMP)
    run = rank_parsed(
        parsed,
        iterations="iterations",
        damping="damping",
        runs=runs.select("ranking", "dump_name", "damping", "iterations").distinct(),
        keys=["ranking"],
        carry=["damping"],
    )
    ranking = _positions_per_run(run.final, runs, "ranking")
    ranking.write.mode("errorifexists").partitionBy("run_id").parquet(output or scratch_path(spark, "run-rankings"))
    return ranking


def _positions_per_run(final: DataFrame, runs: DataFrame, state: str = "run_id") -> DataFrame:
    """Every run's ranking up to its ``top_k``; column ``state`` says which rows of ``final`` are a run's."""
    ranking = sort_ranks(final.select(state, "node", "rank"), by=[state])
    limited = join_small(ranking, runs.select(*{state, "run_id"}, "top_k"), [state])
    return limited.where(F.col("top_k").isNull() | (F.col("position") <= F.col("top_k"))).select(
        "run_id", "position", "node", "rank"
    )


def _continue_runs(spark: SparkSession, state: DataFrame, runs: DataFrame, save_to: str) -> DataFrame:
    """Run the remaining steps of each run from its typed state and save each step.

    ``state``: ``run_id, node, rank, links`` at step ``s`` of each run;
    ``runs``: ``run_id, s, damping, iterations, top_k``.  Links never change,
    so they are saved once and each new step saves only the ranks;
    :func:`saved_states` puts them together.
    """
    runs = runs.withColumn("remaining", F.greatest(F.col("iterations") - F.col("s"), F.lit(0)))
    state = cut_lineage(state)
    graph = graph_from_state(state, ["run_id"])
    params = runs.select("run_id", "damping", "remaining", "s")
    seeded = join_small(state.select("run_id", "node", "rank"), params, ["run_id"])
    initial = engine_state(graph, seeded, carry=["damping", "remaining", "s"])
    append_part(state.select("run_id", "node", "links"), f"{save_to}/links", next_part(spark, f"{save_to}/links"))
    first = next_part(spark, f"{save_to}/ranks")

    def save(k: int, new: DataFrame) -> None:
        # rows of runs still running at step k are the new state of step s + k
        ranks = new.where(F.col("remaining") >= k).select("run_id", (F.col("s") + F.lit(k)).cast("int").alias("step"), "node", "rank")
        append_part(ranks, f"{save_to}/ranks", first + k)

    final = iterate(graph, initial, "remaining", "damping", carry=["damping", "s"], on_step=save)
    release(graph)
    return _positions_per_run(final, runs)


def _saved_ranks(spark: SparkSession, save_to: str) -> DataFrame:
    return finished_parts(spark, f"{save_to}/ranks", "run_id long, step int, node string, rank double")


def saved_states(spark: SparkSession, save_to: str) -> DataFrame:
    """The typed states that resumed runs saved in ``save_to``: ``run_id, step, node, rank, links``."""
    ranks = _saved_ranks(spark, save_to).dropDuplicates(["run_id", "step", "node"])
    return _with_links(spark, ranks, save_to).select("run_id", "step", "node", "rank", "links")


def _with_links(spark: SparkSession, ranks: DataFrame, save_to: str) -> DataFrame:
    links = finished_parts(spark, f"{save_to}/links", "run_id long, node string, links array<string>").drop("part")
    return ranks.join(links.dropDuplicates(["run_id", "node"]), ["run_id", "node"], "left").withColumn(
        "links", F.coalesce("links", F.array().cast("array<string>"))
    )


def resume_stopped_runs(spark: SparkSession, tables_dir: str, save_to: str | None = None) -> DataFrame:
    """Finish stopped runs from their last complete saved state: ``run_id, position, node, rank``.

    Every new step is saved in ``save_to``.  Given the same folder after
    another stop, each run goes on from its last step finished there, or from
    ``rank_checkpoints`` if that holds a later one.
    """
    save_to = save_to or scratch_path(spark, "resumed-state")
    runs = _runs(spark, tables_dir, "stopped").where(F.col("last_complete_step").isNotNull()).select(
        "run_id", F.col("last_complete_step").alias("s"), "damping", "iterations", "top_k"
    )
    ranks = _saved_ranks(spark, save_to)
    last = ranks.groupBy("run_id").agg(F.max("step").alias("resumed"))
    runs = cut_lineage(runs.join(last, "run_id", "left").withColumn("here", F.coalesce(F.col("resumed") > F.col("s"), F.lit(False))))
    columns = ["run_id", "node", "rank", "links"]

    def at_last_step(saved: DataFrame, step: str, here: bool) -> DataFrame:
        chosen = runs.where(F.col("here") == here).select("run_id", F.col(step).alias("last"))
        return join_small(saved, chosen, ["run_id"]).where(F.col("step") == F.col("last")).dropDuplicates(["run_id", "node"])

    state = at_last_step(read_table(spark, tables_dir, "rank_checkpoints"), "s", False).select(*columns)
    if not runs.where("here").isEmpty():
        state = state.unionByName(_with_links(spark, at_last_step(ranks, "resumed", True), save_to).select(*columns))
    return _continue_runs(spark, state, runs.withColumn("s", F.greatest("s", "resumed")).drop("resumed", "here"), save_to)


def checkpoint_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each run's saved state holds and whether it can resume.

    ``run_id, last_complete_step, nodes_at_last, duplicate_rows, ignored_rows, resumable``.
    """
    runs = read_table(spark, tables_dir, "rank_runs").select("run_id", "last_complete_step")
    saved = read_table(spark, tables_dir, "rank_checkpoints")
    per_pair = saved.groupBy("run_id", "step", "node").agg(F.count(F.lit(1)).alias("copies"))
    with_last = join_small(per_pair, runs, ["run_id"], "left")
    at_last = F.col("step") == F.col("last_complete_step")
    agg = with_last.groupBy("run_id").agg(
        F.first("last_complete_step", ignorenulls=True).alias("last_complete_step"),
        F.sum(F.when(at_last, 1).otherwise(0)).cast("long").alias("nodes_at_last"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
        F.sum(F.when(at_last, 0).otherwise(F.col("copies"))).cast("long").alias("ignored_rows"),
    )
    return agg.select(
        "run_id",
        F.col("last_complete_step").cast("int"),
        "nodes_at_last",
        "duplicate_rows",
        "ignored_rows",
        (F.col("last_complete_step").isNotNull() & (F.col("nodes_at_last") > 0)).alias("resumable"),
    )


def decode_legacy_state(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Decode legacy state lines into typed rows; bad lines go to a quarantine table.

    Returns ``run_id, step, file_name, line_no, node, rank, links``.
    """
    lines = read_table(spark, tables_dir, "legacy_state_lines")
    good, bad = split_legacy_lines(lines)
    bad.write.mode("errorifexists").parquet(quarantine or scratch_path(spark, "legacy-quarantine"))
    return good


def split_legacy_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid lines decoded, and the invalid lines as they came."""
    value = F.col("value")
    checked = lines.withColumn("_ok", F.coalesce(legacy_fmt.is_well_formed(value), F.lit(False)))
    good = checked.where(F.col("_ok")).select(
        "run_id",
        "step",
        "file_name",
        "line_no",
        legacy_fmt.node_part(value).alias("node"),
        legacy_fmt.rank_text(value).try_cast("double").alias("rank"),
        legacy_fmt.links_part(value).alias("links"),
    )
    bad = checked.where(~F.col("_ok")).select("run_id", "step", "file_name", "line_no", "value")
    return good, bad


def resume_legacy_runs(spark: SparkSession, tables_dir: str, save_to: str | None = None,
                       quarantine: str | None = None) -> DataFrame:
    """Finish runs stopped under the old system from their legacy state files."""
    runs = _runs(spark, tables_dir, "stopped").where(F.col("last_complete_step").isNotNull()).select(
        "run_id", F.col("last_complete_step").alias("s"), "damping", "iterations", "top_k"
    )
    lines = read_table(spark, tables_dir, "legacy_state_lines")
    lines = join_small(lines, runs.select("run_id", "s"), ["run_id"]).where(F.col("step") == F.col("s"))
    good, bad = split_legacy_lines(lines.drop("s"))
    bad.write.mode("errorifexists").parquet(quarantine or scratch_path(spark, "legacy-quarantine"))
    # a node on two lines: the line first in (file_name, line_no) order wins
    state = good.groupBy("run_id", "node").agg(
        F.min_by(F.struct("rank", "links"), F.struct("file_name", "line_no")).alias("v")
    ).select("run_id", "node", "v.rank", "v.links")
    return _continue_runs(spark, state, runs, save_to or scratch_path(spark, "resumed-legacy-state"))


def top_ranked_each_dump(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The first ``k`` nodes of every dump's ranking: ``dump_name, position, node, rank``.

    Positions come from a range-partitioned sort, so no dump's ranking meets
    in one task, however large ``k`` is.
    """
    if k < 0:
        raise ValueError(f"k must be >= 0, got {k}")
    return sort_ranks(rank_each_dump(spark, tables_dir), by=DUMP, limit=k)


def category_rank_summary(spark: SparkSession, tables_dir: str, dump: str = "selwiki-20261201",
                          prefix: str = "Category:") -> DataFrame:
    """Per category link target of a dump: its member pages and their ranks after ten steps.

    A page is a member of category ``C`` when one of its links is exactly
    ``C`` (names are exact, so ``Category:X#History`` is its own target).
    Returns ``category, member_pages, rank_sum, rank_max``.
    """
    lines = loaded_lines(spark, tables_dir).where(F.col("dump_name") == F.lit(dump)).select("line_id", "value")
    parsed = parse_dump(lines)
    ranks = rank_parsed(parsed).final.select(F.col("node").alias("src"), "rank")
    members = parsed.edges().where(F.col("dst").startswith(prefix)).select("src", F.col("dst").alias("category")).distinct()
    return members.join(ranks, "src").groupBy("category").agg(
        F.count(F.lit(1)).alias("member_pages"),
        F.sum("rank").alias("rank_sum"),
        F.max("rank").alias("rank_max"),
    )
