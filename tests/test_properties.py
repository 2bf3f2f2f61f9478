"""Laws of the step rule, checked on generated graphs against a plain Python model."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkrank.operators.graph import build_adjacency
from linkrank.operators.rank import init_ranks, iterate_state
from linkrank.plans.ranking import parse_dump, rank_lines
from linkrank.sources.state_store import snapshot_state

NAMES = ["A", "B", "C", "a", " A", "\u00dc", "x|y", "D#h", "L\u2028S", "[B"]


def model_ranks(lines: list[str], steps: int, d: float) -> dict[str, float]:
    """Brute-force model of the job: parse with Python regexes, step with dicts."""
    import re

    title_re = re.compile(r"<title>([^\n\r\x85\u2028\u2029]*?)</title>")
    link_re = re.compile(r"\[\[[^\n\r\x85\u2028\u2029]*?\]\]")
    names, adjacency = set(), {}
    for line in lines:
        titles = title_re.findall(line)
        links = [m.replace("[[", "").replace("]]", "") for m in link_re.findall(line)]
        links = [x for x in links if x]
        names.update(titles, links)
        if titles:
            adjacency.setdefault(titles[0], []).extend(links)
    if not names:
        return {}
    ranks = {p: 1.0 / len(names) for p in adjacency}
    for _ in range(steps):
        total = {v: 0.0 for v in ranks}
        for u, r in ranks.items():
            out = adjacency.get(u, [])
            for v in out:
                total[v] = total.get(v, 0.0) + r / len(out)
        ranks = {v: (1 - d) + d * s for v, s in total.items()}
    return ranks


def make_lines(seed: int, n_lines: int) -> list[str]:
    rng = random.Random(seed)
    lines = []
    for _ in range(n_lines):
        parts = []
        if rng.random() < 0.85:
            parts.append(f"<title>{rng.choice(NAMES)}</title>")
        if rng.random() < 0.1:
            parts.append(f"<title>{rng.choice(NAMES)}</title>")
        for _ in range(rng.randint(0, 5)):
            parts.append(f"[[{rng.choice(NAMES)}]]")
        if rng.random() < 0.1:
            parts.append("[[]]")
        lines.append(" text ".join(parts))
    return lines


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), n_lines=st.integers(0, 12), steps=st.integers(0, 4),
       damping=st.sampled_from([0.0, 0.5, 0.85, 1.0]))
def test_matches_brute_force_model(lines_of, seed, n_lines, steps, damping):
    lines = make_lines(seed, n_lines)
    got = {r["node"]: r["rank"] for r in rank_lines(lines_of(lines), steps, damping).final.collect()}
    want = model_ranks(lines, steps, damping)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_rank_floor_and_sum_law(lines_of):
    lines = lines_of(make_lines(7, 40))
    dump = parse_dump(lines)
    state = init_ranks(build_adjacency(dump.records), dump.n_nodes())
    prev = {r["node"]: (r["rank"], len(r["links"])) for r in state.collect()}
    nxt = iterate_state(state, 1).collect()
    assert all(r["rank"] >= 0.15 - 1e-15 for r in nxt)
    passed = sum(r for r, k in prev.values() if k > 0)
    assert sum(r["rank"] for r in nxt) == pytest.approx(0.15 * len(nxt) + 0.85 * passed, rel=1e-12)


def test_single_steps_equal_one_call(lines_of):
    dump = parse_dump(lines_of(make_lines(11, 30)))
    state = init_ranks(build_adjacency(dump.records), dump.n_nodes())
    stepped = state
    for _ in range(3):
        stepped = iterate_state(stepped, 1)
    once = {r["node"]: r["rank"] for r in iterate_state(state, 3).collect()}
    again = {r["node"]: r["rank"] for r in stepped.collect()}
    assert once.keys() == again.keys()
    for k in once:
        assert again[k] == pytest.approx(once[k], rel=1e-12)


def test_snapshot_resume_equals_uninterrupted(lines_of, scratch):
    dump = parse_dump(lines_of(make_lines(3, 30)))
    state = init_ranks(build_adjacency(dump.records), dump.n_nodes())
    stored = snapshot_state(iterate_state(state, 4), f"{scratch}/state4")
    resumed = {r["node"]: r["rank"] for r in iterate_state(stored, 6).collect()}
    straight = {r["node"]: r["rank"] for r in iterate_state(state, 10).collect()}
    assert resumed.keys() == straight.keys()
    for k in straight:
        assert resumed[k] == pytest.approx(straight[k], rel=1e-12)


def test_line_order_and_partitioning_do_not_matter(lines_of):
    texts = make_lines(5, 30)
    a = {r["node"]: r["rank"] for r in rank_lines(lines_of(texts)).final.collect()}
    shuffled = lines_of(list(reversed(texts))).repartition(5)
    b = {r["node"]: r["rank"] for r in rank_lines(shuffled).final.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert b[k] == pytest.approx(a[k], rel=1e-12)


def test_split_hub_sources_give_the_same_ranks(lines_of):
    """A portal page with many targets is split into buckets; ranks do not change."""
    texts = ["<title>Hub</title> " + " ".join(f"[[T{i}]]" for i in range(60)) + " [[T1]] [[Hub]]"]
    texts += [f"<title>T{i}</title> [[Hub]] [[T{(i * 7) % 60}]]" for i in range(60)]
    plain = {r["node"]: r["rank"] for r in rank_lines(lines_of(texts)).final.collect()}
    run = rank_lines(lines_of(texts), min_split_targets=4)
    assert run.graph.sources.where("n_buckets > 1").count() >= 1
    split = {r["node"]: r["rank"] for r in run.final.collect()}
    assert plain.keys() == split.keys()
    for k in plain:
        assert split[k] == pytest.approx(plain[k], rel=1e-12)


def test_invalid_parameters_raise(lines_of):
    with pytest.raises(ValueError):
        rank_lines(lines_of(["<title>A</title>"]), iterations=-1)
    with pytest.raises(ValueError):
        rank_lines(lines_of(["<title>A</title>"]), damping=1.5)
