"""From dump lines to ranks: the composed ranking job, usable on any lines.

``rank_lines`` parses the lines once (the parsed names are stored, so the
dump text is scanned a single time), counts the distinct names ``N`` exactly,
seeds every titled page with ``1/N``, stores the graph and runs the steps.  The
steps work on numbers that stand for the names, so no step moves a name.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank import DEFAULT_DAMPING, DEFAULT_ITERATIONS
from linkrank.operators.common import join_small
from linkrank.operators.graph import (
    NameNumbers,
    as_names,
    as_numbers,
    count_nodes,
    distinct_nodes,
    extract_edges,
    number_names,
    numbered_edges,
    parse_lines,
    records_from_parsed,
    store_parsed,
    titled_pages,
)
from linkrank.operators.order import sort_ranks
from linkrank.operators.rank import (
    Damping,
    Iterations,
    RankGraph,
    check_damping,
    check_iterations,
    engine_state,
    iterate,
    prepare_graph,
    release,
)
from linkrank.session import cut_lineage, require_new_path
from linkrank.sources.ranking_file import write_ranking_file


@dataclass(frozen=True)
class ParsedDump:
    """A dump parsed once: every line's names, page records and the count N."""

    by: tuple[str, ...]
    parsed: DataFrame
    records: DataFrame

    def n_nodes(self) -> DataFrame:
        return count_nodes(self.parsed, self.by)

    def edges(self) -> DataFrame:
        return extract_edges(self.records, self.by)


def parse_dump(lines: DataFrame, by: Sequence[str] = (), stored: bool = True) -> ParsedDump:
    """Parse ``lines`` (``by..., line_id, value``) and drop copies of a line.

    The result is stored for jobs that read it more than once.
    """
    by = tuple(by)
    parsed = store_parsed(lines, by) if stored else parse_lines(lines, by, dedupe=True)
    return ParsedDump(by=by, parsed=parsed, records=records_from_parsed(parsed, by))


@dataclass(frozen=True)
class RankRun:
    """A ranking with the states before and after its steps.

    ``numbers`` tells which names the numbers in ``graph`` stand for.
    """

    dump: ParsedDump
    graph: RankGraph
    numbers: NameNumbers
    initial: DataFrame
    final: DataFrame


def initial_ranks(dump: ParsedDump, runs: DataFrame | None = None, n_nodes: DataFrame | None = None) -> DataFrame:
    """``by..., node, rank = 1/N`` for every titled page (``runs`` adds run columns)."""
    by = list(dump.by)
    pages = titled_pages(dump.records, by)
    n_nodes = dump.n_nodes() if n_nodes is None else n_nodes
    if by:
        # one row per group, stored so the size check and the join share it
        seeded = join_small(pages, cut_lineage(n_nodes), by)
    else:
        n = n_nodes.first()[0]
        seeded = pages.withColumn("n_nodes", F.lit(n).cast("long"))
    seeded = seeded.select(*by, "node", F.try_divide(F.lit(1.0), F.col("n_nodes")).alias("rank"))
    if runs is not None:
        seeded = join_small(seeded, runs, by)
    return seeded


def rank_parsed(
    dump: ParsedDump,
    iterations: Iterations = DEFAULT_ITERATIONS,
    damping: Damping = DEFAULT_DAMPING,
    runs: DataFrame | None = None,
    keys: Sequence[str] = (),
    carry: Sequence[str] = (),
    on_step: Callable[[int, DataFrame], None] | None = None,
    until: Callable[[int, DataFrame, DataFrame], bool] | None = None,
    track_change: bool = False,
    on_graph: Callable[[RankGraph], None] | None = None,
    named_steps: bool = True,
    **graph_options,
) -> RankRun:
    """Run the steps on a parsed dump.

    ``runs`` (one row per run: ``by..., keys..., carry...``) ranks the same
    graph several times with per-run parameters, for example a per-run
    ``damping`` and ``iterations`` named by those arguments.  ``on_graph``
    sees the stored graph while its edges are held; its nodes are numbers.
    ``on_step`` sees every state, with numbers for nodes unless ``named_steps``.
    """
    check_damping(damping)
    check_iterations(iterations)
    carry = list(carry)
    if isinstance(iterations, str) and iterations not in carry:
        carry.append(iterations)
    by = list(dump.by)
    numbers = number_names(distinct_nodes(dump.parsed, by), by)
    graph = prepare_graph(numbered_edges(dump.records, numbers), mark_leading=on_step is None, **graph_options)
    if on_graph is not None:
        on_graph(graph)
    counted = numbers.names.groupBy(*by).agg(F.count(F.lit(1)).alias("n_nodes"))
    seeded = as_numbers(initial_ranks(dump, runs, counted), numbers)
    initial = cut_lineage(engine_state(graph, seeded, carry=carry, keys=keys))
    seen = on_step
    if on_step is not None and named_steps:
        def seen(k: int, new: DataFrame) -> None:
            on_step(k, as_names(new, numbers))
    final = iterate(graph, initial, iterations, damping, carry=carry, on_step=seen, until=until, keys=keys,
                    track_change=track_change, stored=True)
    # The final state is stored, so the held edges are no longer needed.
    release(graph)
    return RankRun(dump=dump, graph=graph, numbers=numbers, initial=as_names(initial, numbers), final=as_names(final, numbers))


def rank_lines(
    lines: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    by: Sequence[str] = (),
    **options,
) -> RankRun:
    """Parse ``lines`` and rank them; ``final`` holds ``by..., node, rank, ...``."""
    return rank_parsed(parse_dump(lines, by), iterations, damping, **options)


def rank_dump(
    lines: DataFrame,
    output: str | None = None,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    limit: int | None = None,
    single_file: bool = True,
) -> DataFrame:
    """The whole job: dump lines to the ranking ``node, rank``, highest first.

    With ``output`` the ranking is also written there as one headerless
    ``node<TAB>rank`` text file (an existing path is an error).  The
    returned rows come in ranking order.
    """
    require_new_path(lines.sparkSession, output)
    run = rank_lines(lines, iterations, damping)
    ranking = sort_ranks(run.final, limit=limit)
    if output is not None:
        write_ranking_file(ranking, output, single_file=single_file)
    return ranking.select("node", "rank")
