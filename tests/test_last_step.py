"""Nodes without out-links are worked out in the last step only, with the same ranks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkrank.operators import rank
from linkrank.plans.ranking import initial_ranks, parse_dump, rank_parsed

LINES = [
    "<title>A</title> [[B]] [[C]] [[Red]] [[Red]]",
    "<title>B</title> [[A]] [[End]]",
    "<title>C</title> [[A]] [[C]] [[Other red]]",
    "<title>End</title> no links",
]


@pytest.fixture()
def dump(lines_of):
    return parse_dump(lines_of(LINES))


def ranks(df, *keys):
    return {tuple(r[k] for k in (*keys, "node")): pytest.approx(r["rank"], rel=1e-12) for r in df.collect()}


def every_state(dump, steps, **options):
    """States of all nodes after each step."""
    states = []
    rank_parsed(dump, steps, on_step=lambda k, new: states.append(new), **options)
    return states


def test_only_the_last_step_takes_in_all_nodes(dump, monkeypatch):
    sizes = []
    one_step = rank.step

    def counted(graph, state, *args):
        new = one_step(graph, state, *args)
        sizes.append(new.count())
        return new

    want = ranks(every_state(dump, 4)[-1])
    monkeypatch.setattr(rank, "step", counted)
    assert ranks(rank_parsed(dump, 4).final) == want
    assert sizes == [3, 3, 3, 6]


def test_runs_of_different_lengths_end_with_all_nodes(spark, dump):
    runs = spark.createDataFrame([(1, 0), (2, 1), (3, 3), (4, 3), (5, 5)], "run_id int, steps int")
    graph = rank.prepare_graph(dump.edges(), mark_leading=True)
    start = rank.engine_state(graph, initial_ranks(dump).crossJoin(runs), carry=["steps"], keys=["run_id"])
    got = ranks(rank.iterate(graph, start, "steps", keys=["run_id"]), "run_id")
    rank.release(graph)
    states = [initial_ranks(dump), *every_state(dump, 5)]
    want = {}
    for run, steps in runs.collect():
        want |= ranks(states[steps].withColumn("run_id", F.lit(run)), "run_id")
    assert got == want


@pytest.mark.parametrize("bound", [10.0, 0.05, 1e-3, 0.0])
def test_convergence_counts_all_nodes(dump, bound):
    states = every_state(dump, 12, track_change=True)
    first = next((k for k, s in enumerate(states, 1) if s.agg(F.max("change")).first()[0] < bound), 12)
    asked = []

    def settled(k, before, after):
        asked.append(k)
        return after.agg(F.max("change")).first()[0] < bound

    run = rank_parsed(dump, 12, until=settled, track_change=True)
    assert asked[-1] == first
    assert ranks(run.final) == ranks(states[first - 1])
