"""Physical plans: built-in expressions only, and no plan growth with the step count."""

from __future__ import annotations

from linkrank.operators.rank import engine_state, prepare_graph, release, step
from linkrank.plans.ranking import initial_ranks, parse_dump, rank_lines
from linkrank.plans.search import ranked_words


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_step_plan_has_no_python_and_reads_stored_edges(lines_of):
    dump = parse_dump(lines_of(["<title>A</title> [[B]] [[C]]", "<title>B</title> [[A]]"]))
    graph = prepare_graph(dump.edges())
    state = engine_state(graph, initial_ranks(dump))
    plan = plan_text(step(graph, state))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    assert "InMemoryTableScan" in plan
    release(graph)


def test_state_plan_does_not_grow_with_steps(lines_of):
    lines = lines_of(["<title>A</title> [[B]] [[C]]", "<title>B</title> [[A]]", "<title>C</title> [[A]]"])
    short = rank_lines(lines, iterations=2)
    long = rank_lines(lines, iterations=8)
    assert len(plan_text(long.final)) <= len(plan_text(short.final)) + 50


def test_dump_filter_and_columns_reach_the_scan(spark):
    import os

    from linkrank.plans.dump_jobs import _raw_lines

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = plan_text(_raw_lines(spark, tables, "selwiki-20261201"))
    assert "PushedFilters: [IsNotNull(dump_name), EqualTo(dump_name,selwiki-20261201)]" in plan
    assert "ReadSchema: struct<line_id:bigint,dump_name:string,value:string>" in plan


def test_words_of_the_search_index_are_counted_where_their_page_lies(spark, lines_of):
    ranks = spark.createDataFrame([("A", 0.5), ("B", 0.25)], "node string, rank double")
    lines = lines_of(["<title>A</title> one One two", "<title>A</title> two", "<title>B</title> one", "untitled one"])
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as for more ranks than a task could hold
    try:
        words = ranked_words(lines, ranks)
        after_the_cut = plan_text(words).split("Generate")[0]
        assert "HashAggregate" in after_the_cut and "Exchange" not in after_the_cut
        assert {tuple(r) for r in words.collect()} == {
            ("a", "A", 2, 0.5), ("one", "A", 2, 0.5), ("two", "A", 2, 0.5), ("b", "B", 1, 0.25), ("one", "B", 1, 0.25)
        }
    finally:
        spark.conf.set(limit, before)
