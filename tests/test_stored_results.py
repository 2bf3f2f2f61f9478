"""Stored results after crashes: replays, half-finished publications, second stops.

Lines and runs here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from linkrank.functions.legacy import NODE_SEPARATOR, RANK_SEPARATOR
from linkrank.plans import dump_jobs, run_jobs
from linkrank.sources import parts
from linkrank.sources.ranking_file import read_ranking_file, write_ranking_file
from linkrank.streaming import jobs, upsert

LINE = "line_id long, dump_name string, file_name string, line_no long, loaded_at timestamp, value string"


def add_lines(spark, folder, rows):
    rows = [(i, dump, "f", i, datetime(2026, 12, day, 10), value) for i, dump, day, value in rows]
    spark.createDataFrame(rows, LINE).coalesce(1).write.mode("append").parquet(f"{folder}/wiki_dump.parquet")


def names(df, *columns):
    return sorted(tuple(r[c] if not isinstance(r[c], list) else tuple(r[c]) for c in columns) for r in df.collect())


def test_replayed_parts_count_once_and_unfinished_ones_stay_hidden(spark, scratch):
    path, schema = f"{scratch}/t", "dump_name string, n int"
    table = spark.createDataFrame([("020261201", 1), ("x", 2)], schema)

    def latest(**options):
        return names(parts.latest_result(spark, path, schema, ["dump_name"], **options), "dump_name", "n")

    assert latest() == [] and parts.next_part(spark, path) == 0
    for _ in range(2):
        parts.append_part(table, path, 0)
    assert latest() == [("020261201", 1), ("x", 2)]
    # A part that stops before it is listed as finished leaves only rows behind.
    table.selectExpr("dump_name", "9 as n", "1L as part").write.mode("append").parquet(f"{path}/rows")
    assert latest() == [("020261201", 1), ("x", 2)] and parts.next_part(spark, path) == 2
    parts.append_part(table.where("n = 1").withColumn("n", F.lit(5)), path, 2)
    assert latest() == [("020261201", 5)] and latest(replaced_by=["dump_name"]) == [("020261201", 5), ("x", 2)]


def test_merge_stopped_half_way_adds_nothing_twice(spark, scratch):
    add_lines(spark, scratch, [(1, "007", 1, "<title>A</title> [[B]]"), (2, "007", 2, "<title>A</title> [[C]]"), (3, "007", 2, "<title>D</title> [[C]] [[B]]")])
    table = f"{scratch}/adjacency"
    # A merge of the second day that stopped after one of its two pages.
    half = spark.createDataFrame([("007", "A", ["C"], [2], "2026-12-02")], upsert.LINKS)
    half.write.partitionBy("loaded").parquet(table)
    for _ in range(2):
        assert names(upsert.upsert_adjacency(spark, scratch, table), "dump_name", "node", "links") == [("007", "A", ("B", "C")), ("007", "D", ("B", "C"))]
    assert spark.read.parquet(table).count() == 3
    add_lines(spark, scratch, [(i, "007", 2, f"<title>P{i}</title> [[A]]") for i in range(10, 60)])
    assert upsert.upsert_adjacency(spark, scratch, table).count() == 52


def test_streams_take_lines_that_arrive_between_runs(spark, scratch):
    add_lines(spark, scratch, [(1, "020261201", 1, "<title>A</title> [[B]]"), (2, "quiet", 1, "no names")])
    paths = {name: {"output": f"{scratch}/{name}", "checkpoint": f"{scratch}/{name}-progress"} for name in ("counts", "ranks", "hours", "pages")}
    assert names(jobs.stream_count_nodes(spark, scratch, **paths["counts"]), "dump_name", "n_nodes") == [("020261201", 2), ("quiet", 0)]
    jobs.stream_rank_dump(spark, scratch, iterations=2, **paths["ranks"])
    jobs.stream_lines_per_hour(spark, scratch, **paths["hours"])
    jobs.stream_parse_pages(spark, scratch, **paths["pages"])
    add_lines(spark, scratch, [(3, "020261201", 2, "<title>B</title> [[C]]"), (1, "020261201", 1, "<title>A</title> [[B]]")])
    assert names(jobs.stream_count_nodes(spark, scratch, **paths["counts"]), "dump_name", "n_nodes") == [("020261201", 3), ("quiet", 0)]
    ranked = names(jobs.stream_rank_dump(spark, scratch, iterations=2, **paths["ranks"]), "dump_name", "node")
    assert ranked == [("020261201", "A"), ("020261201", "B"), ("020261201", "C")]
    assert names(jobs.stream_lines_per_hour(spark, scratch, **paths["hours"]), "lines") == [(1,), (1,), (1,)]
    assert names(jobs.stream_parse_pages(spark, scratch, **paths["pages"]), "node") == [("A",), ("B",)]


def stopped_run(spark, folder, last_step, states):
    """One stopped run of three pages, and its saved states by step."""
    links = {"A": ["B", "C"], "B": ["A"], "C": []}
    rows = [(1, step, n, r, links[n], None) for step, ranks in states.items() for n, r in ranks.items()]
    spark.createDataFrame(rows, "run_id long, step int, node string, rank double, links array<string>, written_at timestamp").write.parquet(
        f"{folder}/rank_checkpoints.parquet")
    spark.createDataFrame([(1, "d", 0.85, 8, None, last_step, "stopped", None)],
        "run_id long, dump_name string, damping double, iterations int, top_k int, last_complete_step int, status string, started_at timestamp").write.parquet(
        f"{folder}/rank_runs.parquet")


def same_ranking(got, want):
    return [r[:2] for r in got] == [r[:2] for r in want] and all(abs(a[2] - b[2]) < 1e-12 for a, b in zip(got, want))


def test_a_second_stop_resumes_from_the_saved_steps(spark, scratch, monkeypatch):
    stopped_run(spark, scratch, 2, {2: {"A": 0.5, "B": 0.3, "C": 0.2}})
    want = names(run_jobs.resume_stopped_runs(spark, scratch), "position", "node", "rank")
    whole, saved = run_jobs.append_part, f"{scratch}/saved"
    for steps in (2, 1):
        left = [steps]

        def stop(rows, path, part):
            if path.endswith("ranks"):
                if not left[0]:
                    rows.selectExpr("*", f"{part}L as part").write.mode("append").parquet(f"{path}/rows")
                    raise RuntimeError("stopped")
                left[0] -= 1
            whole(rows, path, part)

        monkeypatch.setattr(run_jobs, "append_part", stop)
        with pytest.raises(RuntimeError):
            run_jobs.resume_stopped_runs(spark, scratch, saved)
    monkeypatch.setattr(run_jobs, "append_part", whole)
    assert same_ranking(names(run_jobs.resume_stopped_runs(spark, scratch, saved), "position", "node", "rank"), want)
    states = run_jobs.saved_states(spark, saved)
    assert states.groupBy("step").count().orderBy("step").collect() == [(step, 3) for step in range(3, 9)]
    assert {r["node"]: r["links"] for r in states.where("step = 8").collect()} == {"A": ["B", "C"], "B": ["A"], "C": []}


def test_a_later_state_in_the_table_goes_before_the_saved_steps(spark, scratch):
    stopped_run(spark, scratch, 7, {7: {"A": 0.9, "B": 0.4, "C": 0.7}})
    parts.append_part(spark.createDataFrame([(1, 4, "A", 9.0)], "run_id long, step int, node string, rank double"), f"{scratch}/saved/ranks", 0)
    got = names(run_jobs.resume_stopped_runs(spark, scratch, f"{scratch}/saved"), "position", "node", "rank")
    assert len(got) == 3 and same_ranking(got, names(run_jobs.resume_stopped_runs(spark, scratch), "position", "node", "rank"))


def test_legacy_lines_are_decoded_or_quarantined(spark, scratch):
    line = lambda node, rank: f"{node}{NODE_SEPARATOR}{rank}{RANK_SEPARATOR}"
    values = [line("ok", "3.66E-7"), line(f"a{RANK_SEPARATOR}b", "0.5"), line("big", "1E999"), line("odd", "0.5 "), line("nan", "NaN"), "cut"]
    rows = [(1, 0, "f", i, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, "run_id long, step int, file_name string, line_no long, value string").write.parquet(f"{scratch}/legacy_state_lines.parquet")
    good = run_jobs.decode_legacy_state(spark, scratch, f"{scratch}/bad")
    assert names(good, "node", "rank") == [(f"a{RANK_SEPARATOR}b", 0.5), ("ok", 3.66e-7)]
    assert names(spark.read.parquet(f"{scratch}/bad"), "line_no") == [(2,), (3,), (4,), (5,)]


def test_late_lines_change_silences_and_a_restart_repeats_none(spark, scratch):
    def at(line_id, dump, *hours):
        rows = [(line_id + i, dump, "f", i, h and datetime(2026, 12, 1 + h // 24, h % 24), "x") for i, h in enumerate(hours)]
        spark.createDataFrame(rows, LINE).coalesce(1).write.mode("append").parquet(f"{scratch}/wiki_dump.parquet")

    def found():
        rows = jobs.stalled_deliveries(spark, scratch, f"{scratch}/out", f"{scratch}/progress").collect()
        hour = lambda t: t and (t.day - 1) * 24 + t.hour
        return sorted((r["dump_name"], hour(r["silent_from"]), hour(r["silent_until"])) for r in rows)

    at(1, "a", 1, 3, 8, 20, None)
    at(10, "b", 2)
    assert found() == [("a", 8, 20), ("b", 2, None)] == found()
    at(20, "a", 13, 3)  # splits one silence into a short one and a shorter one
    at(30, "b", 19)
    assert found() == [("a", 13, 20), ("b", 2, 19)]
    at(40, "a", 16)
    assert found() == [("b", 2, 19)]
    assert spark.read.parquet(f"{scratch}/out/rows").groupBy("part").count().agg(F.max("count")).first()[0] <= 6


def test_ranking_parts_and_taken_paths(spark, scratch):
    ranking = spark.range(500).selectExpr("concat('n', id) as node", "double(1000 - id) as rank").orderBy(F.desc("rank")).repartitionByRange(7, F.desc("rank"))
    write_ranking_file(ranking.sortWithinPartitions(F.desc("rank")), f"{scratch}/parts", single_file=False)
    back = read_ranking_file(spark, f"{scratch}/parts").orderBy("line_no").collect()
    assert [r["node"] for r in back] == [f"n{i}" for i in range(500)]
    with pytest.raises(FileExistsError):
        dump_jobs.rank_dump(spark, "/no/such/tables", output=f"{scratch}/parts")


def test_plans_without_link_lists_or_one_task_rankings(spark, scratch, capsys):
    add_lines(spark, scratch, [(i, "selwiki-20261201", 1, f"<title>P{i % 5}</title> [[P{i % 3}]] [[P{i % 7}]]") for i in range(40)])
    for df in (dump_jobs.rank_contributions(spark, scratch), dump_jobs.write_final_ranking(spark, scratch)):
        df.explain()
        assert "collect_list" not in capsys.readouterr().out
    top = run_jobs.top_ranked_each_dump(spark, scratch, k=1001)
    top.explain()
    assert "row_number" not in capsys.readouterr().out and top.count() == 7
