"""Reference SQL of the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file is a DuckDB query over the stored tables,
registered as views under their table names, written independently of the
Spark code from the job's definition.  The tests run both and compare rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{job name: DuckDB SQL}`` for every job with reference SQL."""
    folder = resources.files("coursepulse.plans").joinpath("sql")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
