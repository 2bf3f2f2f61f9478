"""Regions, redirects, topic ranks and joined pages on small graphs made up for the tests."""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from linkrank.operators.loading import input_of_runs
from linkrank.operators.mentions import suggest_links
from linkrank.operators.order import running
from linkrank.operators.redirects import follow_redirects, named_pages, redirect_targets
from linkrank.operators.regions import link_regions
from linkrank.operators.reports import link_totals
from linkrank.operators.split_pages import join_split_pages
from linkrank.plans import dump_jobs, topic_jobs
from linkrank.plans.ranking import rank_lines
from tests.test_plans import plan_text

LINE = "line_id long, dump_name string, file_name string, line_no long, value string"


def model_regions(names, edges):
    """Plain search from every node."""
    out = {n: {d for s, d in edges if s == n} for n in names}
    back = {n: {s for s, d in edges if d == n} for n in names}

    def reached(start, *ways):
        seen, todo = set(start), list(start)
        while todo:
            n = todo.pop()
            for m in set().union(*(way[n] for way in ways)) - seen:
                seen.add(m)
                todo.append(m)
        return seen

    cores = [reached([n], out) & reached([n], back) for n in names]
    core = min(cores, key=lambda c: (-len(c), min(c)))
    places = {n: "separate" for n in names}
    places |= {n: "attached" for n in reached(core, out, back)}
    places |= {n: "out" for n in reached(core, out)} | {n: "in" for n in reached(core, back)}
    return places | {n: "core" for n in core}


@pytest.mark.parametrize("seed", range(4))
def test_regions_match_plain_search_and_swap_when_links_are_reversed(spark, seed):
    rng = random.Random(seed)
    names = [f"n{i:02}" for i in range(rng.choice([1, 9, 24]))]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(int(len(names) * rng.choice([0, 0.8, 1.3])))]
    table = spark.createDataFrame(edges, "src string, dst string")
    titles = spark.createDataFrame([(n,) for n in names], "node string")
    got = {r["node"]: r["region"] for r in link_regions(table, titles).collect()}
    assert got == model_regions(names, edges)
    if seed < 2:
        swapped = link_regions(table.select(F.col("dst").alias("src"), F.col("src").alias("dst")).union(table.limit(0)), titles)
        other = {"in": "out", "out": "in"}
        assert {r["node"]: other.get(r["region"], r["region"]) for r in swapped.collect()} == got


def test_regions_of_equal_circles_go_to_the_smallest_name(spark):
    edges = [("x", "y"), ("y", "x"), ("b", "c"), ("c", "b"), ("c", "x"), ("p", "q"), ("q", "p")]
    got = {r["node"]: r["region"] for r in link_regions(spark.createDataFrame(edges, "src string, dst string"), spark.createDataFrame([("b",)], "node string")).collect()}
    assert got == {"b": "core", "c": "core", "x": "out", "y": "out", "p": "separate", "q": "separate"}


def test_long_redirect_chains_end_and_circles_lead_nowhere(lines_of):
    def redirect(a, b):
        return f"<title>{a}</title> <text>#Redirect [[{b}]]</text>"

    texts = [redirect(f"R{i}", f"r{i + 1}|label") for i in range(37)] + ["<title>R37</title> <text>real [[R0]] [[ r5#part]] [[C1]] [[D]] [[#only]]</text>"]
    texts += [redirect("C1", "C2"), redirect("C2", "C3"), redirect("C3", "C1"), redirect("D", "C2"), redirect("Two", "Zed"), redirect("Two", "Abc")]
    texts += ["<title>No link</title> <text>#REDIRECT nowhere</text>", "<title>ßa</title> [[two]] [[ßa]]"]
    pages = named_pages(lines_of(texts)).cache()
    targets = {r["node"]: r["target"] for r in redirect_targets(pages).collect()}
    assert {targets.pop(f"R{i}") for i in range(37)} == {"R37"}
    assert targets == {"C1": None, "C2": None, "C3": None, "D": None, "Two": "Abc"}
    edges, titles = follow_redirects(pages)
    assert sorted(map(tuple, edges.collect())) == [("R37", "R37"), ("R37", "R37"), ("ßa", "Abc"), ("ßa", "ßa")]
    assert sorted(r["node"] for r in titles.collect()) == ["No link", "R37", "ßa"]


def test_topic_ranks_stay_within_the_whole_ranking(spark, scratch):
    rng = random.Random(1)
    rows = [(i, "d", "f", i, f"<title>P{i}</title> " + " ".join(f"[[P{rng.randrange(40)}]]" for _ in range(3)) + (" [[Category:A]]" * (i % 4 == 0))) for i in range(30)]
    spark.createDataFrame(rows, LINE).write.parquet(f"{scratch}/wiki_dump.parquet")
    whole = {r["node"]: r["rank"] for r in dump_jobs.rank_dump(spark, scratch, "d").collect()}
    topic = topic_jobs.rank_around_topic(spark, scratch, "d").collect()
    assert {r["node"] for r in topic} == set(whole) and all(r["rank"] <= whole[r["node"]] + 1e-12 for r in topic)
    assert sorted(r["node"] for r in topic if r["member"]) == sorted(f"P{i}" for i in range(0, 30, 4))
    assert {r["rank"] for r in topic_jobs.rank_around_topic(spark, scratch, "d", category="Category:None").collect()} == {0.0}
    assert topic_jobs.rank_around_topic(spark, scratch, "no such dump").count() == 0


def test_pages_run_on_over_partitions_and_every_line_is_placed(spark):
    texts = ["stray", "<title>Long</title> [[A]]"] + [f"more [[L{i}]]" for i in range(60)] + ["", "<TITLE>bad</TITLE>", "its text", "<title>Cut", "off</title>", "<title>Long</title> again"]
    rows = [(1000 - i, "d", name, i, t) for name in ("f", "g") for i, t in enumerate(texts)]
    rows = [(line + (name == "g") * 5000, d, name, i, t) for line, d, name, i, t in rows]
    lines = spark.createDataFrame(rows, LINE).repartition(5)
    placed = running(lines, ["line_no"], ["file_name"], sums={"total": "line_no"})
    assert placed.where("line_no > 1 and total != line_no * (line_no + 1) / 2").isEmpty()
    assert placed.select(F.spark_partition_id()).distinct().count() > 2
    pages, rest = join_split_pages(lines)
    got = {(r["file_name"], r["line_no"]): (r["line_id"], r["lines"], r["value"]) for r in pages.collect()}
    assert set(got) == {(f, n) for f in "fg" for n in (1, 65, 67)}
    assert got["f", 1] == (999, 62, " ".join(texts[1:63])) and got["g", 65] == (5935, 2, "<title>Cut off</title>")
    assert sorted((r["file_name"], r["line_no"], r["reason"]) for r in rest.collect()) == [
        (f, n, why) for f in "fg" for n, why in ((0, "before the first page"), (63, "page without a title"), (64, "page without a title"))]
    ranks = {r["node"] for r in rank_lines(pages.where("file_name = 'f'"), 1).final.collect()}
    assert ranks == {"Long", "Cut off", "A"} | {f"L{i}" for i in range(60)}


def test_pageless_lines_come_from_the_stored_pages(spark):
    rows = [(1, "d", "f", 1, "<title>A</title>"), (2, "d", "f", 2, "more")]
    pages, rest = join_split_pages(spark.createDataFrame(rows, LINE))
    for part in (pages, rest):
        assert "Join" not in plan_text(part) and "Exchange" not in plan_text(part)


def test_odd_lines_are_placed_as_any_other(spark):
    rows = [(1, "d", "no page", 1, "a"), (2, "d", "no page", 2, ""), (3, "d", "no page", 2, "a"), (4, "d", None, 1, "<title>N</title>"),
            (5, "d", None, 2, "lost"), (None, "d", "f", 1, "<title>No id</title>"), (6, "d", "f", 2, "b"), (7, "d", "f", 3, "<title>"), (8, "d", "f", 3, "</title>")]
    pages, rest = join_split_pages(spark.createDataFrame(rows, LINE))
    assert [(*r,) for r in pages.orderBy("line_id").collect()] == [(4, "d", None, 1, 1, "<title>N</title>"), (7, "d", "f", 3, 2, "<title> </title>")]
    assert [(r["line_id"], r["value"], r["reason"]) for r in rest.orderBy("line_id").collect()] == [
        (i, t, "before the first page") for i, t in ((1, "a"), (2, ""), (3, "a"), (6, "b"))]
    assert all(part.isEmpty() for part in join_split_pages(spark.createDataFrame([], LINE)))


def test_a_run_sees_what_was_loaded_up_to_its_start(spark):
    def at(hour):
        return datetime(2026, 12, 1, hour)

    lines = [(i, "d", at(h)) for i, h in enumerate([3, 3, 5, 9])] + [(0, "d", at(3)), (7, "d", None), (8, "other", at(1))]
    runs = [(1, "d", at(2)), (2, "d", at(3)), (2, "d", at(3)), (3, "d", at(8)), (4, "d", at(8)), (5, "none", at(8)), (6, "d", at(9))]
    report = input_of_runs(spark.createDataFrame(runs, "log_id long, dump_name string, started_at timestamp"),
                           spark.createDataFrame(lines, "line_id long, dump_name string, loaded_at timestamp"))
    got = {r["log_id"]: (r["last_loaded_at"] and r["last_loaded_at"].hour, r["lines_seen"], r["lines_missed"]) for r in report.collect()}
    assert got == {1: (None, 0, 4), 2: (3, 2, 2), 3: (5, 3, 1), 4: (5, 3, 1), 5: (None, 0, 0), 6: (9, 4, 0)}


def test_link_totals_tell_missing_values_from_totals(spark):
    day = datetime(2026, 12, 1, 23)
    edges = [("d", day, "A", "File:x"), ("d", day, "A", "B"), ("d", None, "A", "B"), ("e", None, "A", "B"), ("e", None, "A", ":B")]
    table = spark.createDataFrame(edges, "dump_name string, loaded_at timestamp, src string, dst string")
    got = {tuple(r)[:6]: tuple(r)[6:] for r in link_totals(table).collect()}
    assert got[None, None, None, True, True, True] == (5, 1, 3)
    assert got[None, None, None, True, False, False] == (2, 1, 1)  # links without namespace and load day
    assert got[None, None, None, True, False, True] == (3, 1, 1) and got[None, None, None, True, True, False] == (3, 1, 2)
    assert got["d", None, date(2026, 12, 1), False, False, False] == (1, 1, 1) and got[None, "", None, True, False, True] == (1, 1, 1)
    assert link_totals(table.limit(0)).count() == 0


def test_suggested_links_are_whole_unlinked_mentions(lines_of):
    texts = [
        "<title>Kave</title> the KAVE Treaty, kave's kave [[Old|x]] treaty and Old; old Ulm<br>hall",
        "<title>Kave Treaty</title> signed in Kave (river) [[Ulm Hall#History|there]] ulm hall",
        "<title>Ulm Hall</title>", "<title>ulm-hall</title> Ulm Hall", "<title>Old</title>", "<title>!?</title> !?", "Kave without a title",
        "<title>Kave</title> kave treaty",
    ]
    got = {(r["node"], r["suggested"]): r["mentions"] for r in suggest_links(lines_of(texts)).collect()}
    assert got == {("Kave", "Kave Treaty"): 2, ("Kave Treaty", "Kave"): 1}
