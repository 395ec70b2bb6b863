"""Reference SQL for DuckDB, one file per query, named after the query.

Each file computes the query's result directly from the input tables, which
are expected as views named after them (``feed_pages``, ``lap_times``, ...).
The test suite runs them next to the Spark plans and compares the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text for every reference query shipped."""
    folder = resources.files(__package__)
    return {f.name[:-4]: f.read_text(encoding="utf-8")
            for f in sorted(folder.iterdir(), key=lambda p: p.name) if f.name.endswith(".sql")}
