"""Reference SQL for queries whose result plain SQL can state, used to test the Spark jobs.

Each ``sql/<query>.sql`` file computes the same table as the job of that name,
over views named like the input tables (DuckDB dialect).
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Reference SQL of every job that has one, keyed by job name."""
    folder = resources.files("panelcast.plans") / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
