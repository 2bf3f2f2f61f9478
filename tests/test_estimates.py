"""Estimates against exact answers, and the convergence loop against fixed steps."""

from __future__ import annotations

import os

import pytest

from linkrank.plans import dump_jobs
from tests.conftest import data_root

DIRS = [d for d in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), d))]


def test_convergence_stops_at_first_small_change(spark):
    tables_dir = os.path.join(data_root(), "sf0.001")
    out = dump_jobs.rank_until_converged(spark, tables_dir, epsilon=1e-4, max_steps=60).collect()
    steps = out[0]["steps"]
    assert all(r["steps"] == steps for r in out)
    deltas = {r["step"]: r["max_change"] for r in dump_jobs.rank_step_deltas(spark, tables_dir, iterations=steps).collect()}
    assert deltas[steps] < 1e-4 and all(deltas[k] >= 1e-4 for k in range(1, steps))
    fixed = {r["node"]: r["rank"] for r in dump_jobs.rank_with_params(spark, tables_dir, iterations=steps).collect()}
    assert {r["node"]: r["rank"] for r in out} == pytest.approx(fixed, rel=1e-12)


def test_rank_with_params_edges(spark):
    tables_dir = os.path.join(data_root(), "sf0.001")
    ones = dump_jobs.rank_with_params(spark, tables_dir, damping=0.0, iterations=3).collect()
    assert ones and all(r["rank"] == 1.0 for r in ones)
    start = dump_jobs.rank_with_params(spark, tables_dir, iterations=0).collect()
    n = dump_jobs.count_nodes(spark, tables_dir).first()["n_nodes"]
    assert all(r["rank"] == 1.0 / n for r in start)
    with pytest.raises(ValueError):
        dump_jobs.rank_with_params(spark, tables_dir, damping=-0.1)
