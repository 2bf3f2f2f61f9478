"""Golden cases: small dumps whose ranks follow from the step rule by exact fractions."""

from __future__ import annotations

import pytest

from linkrank.operators.graph import build_adjacency, count_nodes, parse_lines, records_from_parsed
from linkrank.operators.rank import init_ranks, iterate_state
from linkrank.plans.ranking import parse_dump, rank_dump, rank_lines

TOL = 1e-11


def ranks(lines, iterations=10, damping=0.85):
    return {r["node"]: r["rank"] for r in rank_lines(lines, iterations, damping).final.collect()}


def n_nodes(lines):
    return parse_dump(lines).n_nodes().first()[0]


def close(got, want):
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=TOL), k


BASIC = [
    "<title>A</title> [[B]] [[C]]",
    "<title>B</title> [[C]]",
    "<title>C</title> [[A]]",
    "<title>D</title> [[C]]",
]


def test_basic_graph_one_and_ten_steps(lines_of):
    lines = lines_of(BASIC)
    assert n_nodes(lines) == 4
    close(ranks(lines, 1), {"C": 0.68125, "A": 0.3625, "B": 0.25625, "D": 0.15})
    close(ranks(lines, 10), {"C": 1.339322042839, "A": 1.255662605066, "B": 0.664392139072, "D": 0.15})


def test_basic_graph_output_order_and_teleport(lines_of, scratch):
    ranking = rank_dump(lines_of(BASIC)).collect()
    assert [r["node"] for r in ranking] == ["C", "A", "B", "D"]
    assert ranking[-1]["rank"] == 1 - 0.85 == 0.15000000000000002


IRREGULAR = [
    "<title>A</title> [[B]] [[B]] [[A]] [[X]]",
    "<title>B</title> no links",
    "<title>C</title> [[A]]",
    "<title>C</title> [[B]]",
    "<title>D</title><title>E</title>",
    "",
    "no title [[Y]]",
]


def test_irregular_graph(lines_of):
    lines = lines_of(IRREGULAR)
    assert n_nodes(lines) == 7
    dump = parse_dump(lines)
    state0 = {r["node"]: (r["rank"], sorted(r["links"]))
              for r in init_ranks(build_adjacency(dump.records), dump.n_nodes()).collect()}
    assert state0 == {
        "A": (1 / 7, ["A", "B", "B", "X"]),
        "B": (1 / 7, []),
        "C": (1 / 7, ["A", "B"]),
        "D": (1 / 7, []),
    }
    close(ranks(lines, 1), {"B": 0.271428571429, "A": 0.241071428571, "X": 0.180357142857, "C": 0.15, "D": 0.15})
    close(ranks(lines, 10), {"B": 0.329107089213, "A": 0.271428544607, "X": 0.207678544607, "C": 0.15, "D": 0.15})


def test_cycle_keeps_start_value_and_step_count(lines_of):
    lines = lines_of(["<title>A</title> [[B]]", "<title>B</title> [[C]]", "<title>C</title> [[A]]"])
    for k in (1, 10):
        want = 1 - (2 / 3) * 0.85 ** k
        close(ranks(lines, k), {"A": want, "B": want, "C": want})
    assert [r["node"] for r in rank_dump(lines).collect()] == ["A", "B", "C"]


# [line, title, links]; None: the line gives no page
EXTRACTION = [
    ("<title> A </title>[[ B ]]", " A ", [" B "]),
    ("<title></title>[[B]]", "", ["B"]),
    ("[[B]]", None, ["B"]),
    ("<TITLE>A</TITLE>[[B]]", None, ["B"]),
    ('<title lang="en">A</title>', None, []),
    ("<title>A</title>[[B|label]] [[B#s]] [[b]] [[Category:K]]", "A", ["B|label", "B#s", "b", "Category:K"]),
    ("<title>A</title>[[]] [[ ]]", "A", [" "]),
    ("<title>A</title>[[File:x|see [[B]] end]]", "A", ["File:x|see B"]),
    ("<title>A</title>[[[B]]]", "A", ["[B"]),
    ("<title>A</title>[[a][[]b]]", "A", ["ab"]),
    ("<title>A</title>[[B", "A", []),
    ("<title>A [[B]]</title>", "A [[B]]", ["B"]),
    ("<title>A&amp;B</title><!-- [[C]] -->", "A&amp;B", ["C"]),
    ("<title>A</title>[[B\u2028C]] [[\u00e9]]", "A", ["\u00e9"]),
]


@pytest.mark.parametrize("line,title,links", EXTRACTION)
def test_extraction(lines_of, line, title, links):
    parsed = parse_lines(lines_of([line]), dedupe=False)
    records = records_from_parsed(parsed).collect()
    if title is None:
        assert records == []
        all_links = parsed.collect()
        assert (all_links[0]["links"] if all_links else []) == links
    else:
        assert [(r["node"], r["links"]) for r in records] == [(title, links)]


def test_repeated_title_with_linkless_record_has_no_phantom_node(lines_of):
    for texts in (["<title>A</title>", "<title>A</title> [[B]]"], ["<title>A</title> [[B]]", "<title>A</title>"]):
        close(ranks(lines_of(texts)), {"B": 0.2775, "A": 0.15})


@pytest.mark.parametrize(
    "texts,n,want",
    [
        ([], 0, {}),
        (["[[B]]"], 1, {}),
        (["<title>A</title>"], 1, {"A": 0.15}),
        (["<title>A</title>[[A]]"], 1, {"A": 1.0}),
        (["<title>A</title>[[x###&&&&&&###y]]"], 2, {"x###&&&&&&###y": 0.2775, "A": 0.15}),
    ],
)
def test_degenerate_inputs(lines_of, texts, n, want):
    lines = lines_of(texts)
    assert n_nodes(lines) == n
    close(ranks(lines), want)


def test_empty_dump_counts_zero_and_ranks_nothing(spark):
    empty = spark.createDataFrame([], "line_id long, value string")
    assert count_nodes(parse_lines(empty)).collect()[0]["n_nodes"] == 0
    assert rank_dump(empty).collect() == []


def test_null_and_copied_lines(spark):
    lines = spark.createDataFrame(
        [(1, "<title>A</title> [[B]]"), (1, "<title>A</title> [[B]]"), (2, None), (3, "<title>B</title>[[A]]")],
        "line_id long, value string",
    )
    got = ranks(lines, 1)
    # the copy of line 1 must not double A's edge to B
    close(got, {"A": 0.15 + 0.85 * 0.5, "B": 0.15 + 0.85 * 0.5})


def test_typed_state_steps_keep_links(lines_of):
    dump = parse_dump(lines_of(BASIC))
    state = init_ranks(build_adjacency(dump.records), dump.n_nodes())
    out = {r["node"]: sorted(r["links"]) for r in iterate_state(state, 2).collect()}
    assert out == {"A": ["B", "C"], "B": ["C"], "C": ["A"], "D": ["C"]}
