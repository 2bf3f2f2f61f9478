"""Rank steps move numbers instead of names, and equal runs share one ranking."""

from __future__ import annotations

import pytest

from linkrank.operators import rank
from linkrank.operators.rank import iterate_state
from linkrank.plans import run_jobs
from linkrank.plans.ranking import parse_dump, rank_parsed

LINES = ["<title>A</title> [[B]] [[C]] [[B]]", "<title>B</title> [[A]]", "<title>C</title> [[A]] [[Red]]", "[[Unranked]]"]


@pytest.fixture()
def moved(monkeypatch):
    """The columns of every state that a step is given."""
    types = []
    one_step = rank.step

    def watched(graph, state, *args):
        types.append(dict(state.dtypes))
        return one_step(graph, state, *args)

    monkeypatch.setattr(rank, "step", watched)
    return types


def test_steps_move_no_names(spark, lines_of, moved):
    lines = lines_of(LINES).selectExpr("line_id", "value", "'a' as dump_name")
    lines = lines.union(lines.where("line_id < 2").selectExpr("line_id + 10", "value", "'b'"))
    ranks = {(r["dump_name"], r["node"]): r["rank"] for r in rank_parsed(parse_dump(lines, ["dump_name"]), 1).final.collect()}
    assert ranks == pytest.approx({
        ("a", "A"): 0.15 + 0.85 * (1 / 5 + 1 / 10), ("a", "B"): 0.15 + 0.85 * 2 / 15, ("a", "C"): 0.15 + 0.85 / 15, ("a", "Red"): 0.15 + 0.85 / 10,
        ("b", "A"): 0.15 + 0.85 / 3, ("b", "B"): 0.15 + 0.85 * 2 / 9, ("b", "C"): 0.15 + 0.85 / 9,
    })
    iterate_state(spark.createDataFrame([("A", 1.0, ["B"]), ("B", 1.0, ["A", "A"])], "node string, rank double, links array<string>"), 2)
    assert moved and all("string" not in t.values() for t in moved)


def test_runs_that_differ_in_their_limit_share_a_ranking(spark, lines_of, scratch, monkeypatch):
    lines_of(LINES).selectExpr("line_id", "value", "'a' as dump_name").write.parquet(f"{scratch}/wiki_dump.parquet")
    runs = [(1, "a", 0.85, 2, None), (2, "a", 0.85, 2, 1), (3, "a", 0.5, 2, 2), (4, "a", 0.85, 0, 2), (5, "none", 0.85, 2, None)]
    spark.createDataFrame(runs, "run_id long, dump_name string, damping double, iterations int, top_k int").selectExpr(
        "*", "'queued' as status").write.parquet(f"{scratch}/rank_runs.parquet")
    ranked = []

    def watched(parsed, runs, **options):
        ranked.extend(runs.where("dump_name = 'a'").collect())
        return rank_parsed(parsed, runs=runs, **options)

    monkeypatch.setattr(run_jobs, "rank_parsed", watched)
    got = run_jobs.rank_queued_runs(spark, scratch).collect()
    assert len(ranked) == 3
    nodes = {run: [r["node"] for r in sorted(got, key=lambda r: r["position"]) if r["run_id"] == run] for run in range(1, 6)}
    assert nodes == {1: ["A", "B", "C", "Red"], 2: ["A"], 3: ["A", "B"], 4: ["A", "B"], 5: []}
