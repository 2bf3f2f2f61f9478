"""The ranking file and the stored state: format, order, single file, no overwrite."""

from __future__ import annotations

import glob
import os

import pytest

from linkrank.plans.ranking import rank_dump
from linkrank.sources.dump import read_dump
from linkrank.sources.ranking_file import read_ranking_file
from linkrank.sources.state_store import snapshot_state


def test_ranking_file_is_one_ordered_headerless_tab_file(lines_of, scratch):
    lines = lines_of([
        "<title>A</title> [[B]] [[C]]", "<title>B</title> [[C]]", "<title>C</title> [[A]]", "<title>D</title> [[C]]",
        '<title>T\tab "q",x</title> [[A]]',
    ])
    out = f"{scratch}/ranking"
    ranking = rank_dump(lines, output=out).collect()
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as f:
        text = f.read().splitlines()
    assert text[0].startswith("C\t")
    assert text[-2:] == ['D\t0.15000000000000002', 'T\tab "q",x\t0.15000000000000002'] or \
        text[-1] == 'T\tab "q",x\t0.15000000000000002'
    assert [line.rsplit("\t", 1)[0] for line in text] == [r["node"] for r in ranking]


def test_ranking_file_reads_back_exactly(spark, lines_of, scratch):
    lines = lines_of(["<title>A</title> [[B]] [[B]] [[C\td]]", "<title>B</title> [[A]]"])
    out = f"{scratch}/ranking"
    ranking = rank_dump(lines, output=out).collect()
    back = read_ranking_file(spark, out).collect()
    assert [(r["line_no"], r["node"], r["rank"]) for r in back] == [
        (i + 1, r["node"], r["rank"]) for i, r in enumerate(ranking)
    ]


def test_existing_output_path_is_an_error(lines_of, scratch):
    lines = lines_of(["<title>A</title> [[B]]"])
    out = f"{scratch}/ranking"
    rank_dump(lines, output=out).collect()
    with pytest.raises(Exception):
        rank_dump(lines, output=out).collect()


def test_snapshot_keeps_values_bit_for_bit(spark, scratch):
    state = spark.createDataFrame(
        [("A", 0.1 + 0.2, ["B", "B"]), ("B", 3.66e-7, [])], "node string, rank double, links array<string>"
    )
    back = snapshot_state(state, f"{scratch}/s").orderBy("node").collect()
    assert [(r["node"], r["rank"], r["links"]) for r in back] == [("A", 0.1 + 0.2, ["B", "B"]), ("B", 3.66e-7, [])]


def test_read_dump_scans_text_lines(spark, scratch):
    path = f"{scratch}/dump.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("<title>A</title> [[B]]\n\n<title>B</title>\n")
    assert [r["value"] for r in read_dump(spark, path).collect()] == ["<title>A</title> [[B]]", "", "<title>B</title>"]
