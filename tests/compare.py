"""Compare a Spark result with a DuckDB result as multisets of rows.

Floating-point columns match within a relative tolerance; list columns can
be compared as sorted lists where their element order is not defined.
"""

from __future__ import annotations

import math

import duckdb

TABLES = ["wiki_dump", "rank_runs", "rank_checkpoints", "legacy_state_lines", "article_dump", "rank_run_log"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, sort_lists: bool):
    if isinstance(v, (list, tuple)):
        items = [_norm(x, sort_lists) for x in v]
        return tuple(sorted(items) if sort_lists else items)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def assert_same_rows(spark_rows, duck_rows, columns, sort_lists=False, rel=1e-9, abs_=1e-12):
    """Rows equal as multisets; floats within tolerance."""
    a = [tuple(_norm(v, sort_lists) for v in r) for r in spark_rows]
    b = [tuple(_norm(v, sort_lists) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"

    def key(r):
        return tuple((0, "") if v is None else ((1, "") if isinstance(v, float) else (2, repr(v))) for v in r)

    a.sort(key=key)
    b.sort(key=key)
    for ra, rb in zip(a, b):
        for c, va, vb in zip(columns, ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                assert va is not None and vb is not None, f"{c}: {va} vs {vb} in {ra} / {rb}"
                assert math.isclose(va, vb, rel_tol=rel, abs_tol=abs_), f"{c}: {va} != {vb} in {ra} / {rb}"
            else:
                assert va == vb, f"{c}: {va!r} != {vb!r} in {ra} / {rb}"
