"""DuckDB reference SQL of the jobs whose result is fully determined by the input tables.

One file per job, named after it. The SQL reads views named like the input tables and is
used by the tests to check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """``{job name: SQL text}`` for every reference query shipped with the package."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
