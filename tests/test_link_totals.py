"""Distinct names of link totals are counted over as many tasks as their number needs."""

from __future__ import annotations

from linkrank.operators import reports
from tests.test_plans import plan_text


def test_tasks_grow_with_the_names_to_count(spark, monkeypatch):
    rows = [("a", None, "A", "Category:X"), ("a", None, "A", "Category:X"), ("a", None, "B", "A"), ("b", None, "A", "Category:X")]
    edges = spark.createDataFrame(rows, "dump_name string, loaded_at timestamp, src string, dst string")
    monkeypatch.setattr(reports, "NAMES_PER_TASK", 2, raising=False)
    totals = reports.link_totals(edges)
    # Three different links at eight levels, two names a task.
    assert "12), REPARTITION_BY_NUM" in plan_text(totals)
    got = {
        (r["dump_name"], r["namespace"], r["all_dumps"], r["all_namespaces"]): (r["links"], r["pages"], r["targets"])
        for r in totals.where("not all_days").collect()
    }
    assert got == {
        ("a", "Category", False, False): (2, 1, 1), ("a", None, False, False): (1, 1, 1), ("b", "Category", False, False): (1, 1, 1),
        ("a", None, False, True): (3, 2, 2), ("b", None, False, True): (1, 1, 1),
        (None, "Category", True, False): (3, 1, 1), (None, None, True, False): (1, 1, 1), (None, None, True, True): (4, 2, 2),
    }


def test_no_links_give_no_totals(spark):
    edges = spark.createDataFrame([], "dump_name string, loaded_at timestamp, src string, dst string")
    assert reports.link_totals(edges).where("not all_dumps").collect() == []
    assert reports.link_totals(edges).collect() == []


def test_names_move_once_for_all_totals(spark):
    edges = spark.createDataFrame([("a", None, "A", "B")], "dump_name string, loaded_at timestamp, src string, dst string")
    below = plan_text(reports.link_totals(edges)).split("REPARTITION_BY_NUM")[1:]
    assert len(below) == 1 and "Generate" not in below[0]


def test_missing_names_and_dumps_are_counted(spark):
    rows = [(None, None, "A", "X:1"), ("a", None, None, "X:1"), ("a", None, None, None), ("a", None, "A", None), ("a", None, "A", None)]
    edges = spark.createDataFrame(rows, "dump_name string, loaded_at timestamp, src string, dst string")
    got = {
        (r["dump_name"], r["namespace"], r["all_dumps"], r["all_namespaces"]): (r["links"], r["pages"], r["targets"])
        for r in reports.link_totals(edges).where("all_days").collect()
    }
    assert got == {
        (None, "X", False, False): (1, 1, 1), ("a", "X", False, False): (1, 1, 1), ("a", None, False, False): (3, 2, 1),
        (None, None, False, True): (1, 1, 1), ("a", None, False, True): (4, 2, 2),
        (None, "X", True, False): (2, 2, 1), (None, None, True, False): (3, 2, 1), (None, None, True, True): (5, 2, 2),
    }
