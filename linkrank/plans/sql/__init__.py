"""DuckDB SQL of the expected result for the jobs, used by the tests to check them.

Each file computes what the job of the same purpose returns, over the tables
registered as views under their own names.  A line ``-- include: NAME`` is
replaced by the common table expressions of ``NAME.sql``; ``$DUMP``,
``$STEPS`` and ``$DAMPING`` are replaced by the job's parameters.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str, dump: str = "selwiki-20261201", steps: int = 10, damping: float = 0.85) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    lines = []
    for line in text.splitlines():
        if line.startswith("-- include: "):
            lines.append((_HERE / f"{line.split(': ', 1)[1].strip()}.sql").read_text())
        else:
            lines.append(line)
    text = "\n".join(lines)
    return (
        text.replace("$DUMP", dump.replace("'", "''"))
        .replace("$STEPS", str(int(steps)))
        .replace("$DAMPING", repr(float(damping)))
    )


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
