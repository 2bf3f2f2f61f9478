"""Streaming jobs resume from their checkpoint without repeating lines."""

from __future__ import annotations

import os

from linkrank.streaming import jobs
from tests.conftest import data_root


def test_parse_stream_resumes_without_repeats(spark, scratch):
    tables_dir = os.path.join(data_root(), "sf0.001")
    out, ck = f"{scratch}/records", f"{scratch}/records-ck"
    first = jobs.stream_parse_pages(spark, tables_dir, output=out, checkpoint=ck).count()
    again = jobs.stream_parse_pages(spark, tables_dir, output=out, checkpoint=ck)
    assert again.count() == first
    assert again.select("line_id").distinct().count() == first


def test_count_stream_resumes(spark, scratch):
    tables_dir = os.path.join(data_root(), "sf0.001")
    out, ck = f"{scratch}/counts", f"{scratch}/counts-ck"
    first = sorted(jobs.stream_count_nodes(spark, tables_dir, output=out, checkpoint=ck).collect())
    again = sorted(jobs.stream_count_nodes(spark, tables_dir, output=out, checkpoint=ck).collect())
    assert first == again


def test_adjacency_merge_rerun_adds_nothing_twice(spark, scratch):
    from linkrank.streaming.upsert import upsert_adjacency

    tables_dir = os.path.join(data_root(), "sf0.001")
    table = f"{scratch}/adjacency"
    first = sorted((r["dump_name"], r["node"], tuple(r["links"])) for r in upsert_adjacency(spark, tables_dir, table).collect())
    again = sorted((r["dump_name"], r["node"], tuple(r["links"])) for r in upsert_adjacency(spark, tables_dir, table).collect())
    assert first == again


def test_rank_stream_publishes_latest_version(spark, scratch):
    tables_dir = os.path.join(data_root(), "sf0.001")
    out, ck = f"{scratch}/rankings", f"{scratch}/rankings-ck"
    first = jobs.stream_rank_dump(spark, tables_dir, output=out, checkpoint=ck)
    n = first.count()
    assert first.select("dump_name", "node").distinct().count() == n
    assert jobs.stream_rank_dump(spark, tables_dir, output=out, checkpoint=ck).count() == n
