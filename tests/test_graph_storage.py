"""How parsed lines, numbered names and links are stored."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkrank.operators import graph
from linkrank.operators.rank import prepare_graph, release
from linkrank.plans.ranking import parse_dump, rank_parsed
from tests.test_plans import plan_text


def test_links_are_numbered_without_a_join(spark):
    pages = spark.createDataFrame([("a", "A", ["B", "B"]), ("b", "A", ["A"]), ("b", "C", [])], "dump_name string, node string, links array<string>")
    names = pages.select("dump_name", F.explode(F.concat(F.array("node"), "links")).alias("node"))
    numbers = graph.number_names(names, ["dump_name"])
    edges = graph.numbered_edges(pages, numbers)
    assert "Join" not in plan_text(edges) and "Exchange" not in plan_text(edges)
    named = {r["id"]: (r["dump_name"], r["node"]) for r in numbers.names.collect()}
    assert sorted(named.values()) == [("a", "A"), ("a", "B"), ("b", "A"), ("b", "C")]
    assert sorted((named[r["src"]], named[r["dst"]]) for r in edges.collect()) == [(("a", "A"), ("a", "B"))] * 2 + [(("b", "A"), ("b", "A"))]


def test_names_that_meet_in_a_number_get_another_seed(lines_of, monkeypatch):
    dump = parse_dump(lines_of(["<title>A</title> [[B]] [[C]]", "<title>B</title> [[A]]"]))
    expected = {r["node"]: r["rank"] for r in rank_parsed(dump, 2).final.collect()}
    whole = graph._name_hash
    monkeypatch.setattr(graph, "_name_hash", lambda seed, by, node: whole(seed, by, node) if seed > 1 else F.length(node).cast("long"))
    run = rank_parsed(dump, 2)
    assert run.numbers.seed == 2
    assert {r["node"]: r["rank"] for r in run.final.collect()} == expected


def test_copies_of_a_line_go_without_moving_the_other_lines(lines_of, monkeypatch):
    lines = lines_of(["<title>A</title> [[B]]", "<title>B</title>", "<title>C</title> [[A]]"])
    other = lines_of(["<title>D</title>"]).withColumn("line_id", F.lit(2).cast("long"))
    delivered = lines.union(lines.where("line_id > 0")).union(lines.where("line_id = 1")).union(other)
    for limit in (100, 1):
        monkeypatch.setattr(graph, "BROADCAST_ROW_LIMIT", limit)
        parsed = graph.store_parsed(delivered)
        assert sorted((r["line_id"], r["titles"], r["links"]) for r in parsed.collect()) == [
            (0, ["A"], ["B"]), (1, ["B"], []), (2, ["C"], ["A"]), (2, ["D"], [])
        ]
        assert "Exchange hashpartitioning" not in plan_text(parsed)


def test_repeated_links_are_counted_in_the_partition_of_their_source(spark):
    pairs = [("A", "B")] * 3 + [("A", "C"), ("A", "D"), ("B", "A"), ("B", "A"), ("B", "A"), ("C", "A")]
    stored = prepare_graph(spark.createDataFrame(pairs, "src string, dst string"), min_split_targets=2, mark_leading=True)
    edges = stored.edges.collect()
    assert sorted((r["src"], r["dst"], r["mult"], r["leads"]) for r in edges) == [
        ("A", "B", 3, True), ("A", "C", 1, True), ("A", "D", 1, False), ("B", "A", 3, True), ("C", "A", 1, True)
    ]
    # Only A has more than two distinct targets; B merely repeats one.
    assert {r["node"]: (r["out_degree"], r["n_buckets"]) for r in stored.sources.collect()} == {"A": (5, 2), "B": (3, 1), "C": (1, 1)}
    assert all(0 <= r["bucket"] < 2 for r in edges) and {r["bucket"] for r in edges if r["src"] != "A"} == {0}
    release(stored)
