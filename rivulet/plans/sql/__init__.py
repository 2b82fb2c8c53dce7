"""Reference SQL (DuckDB dialect) stating what each query returns.

One file per query, named after it, over views named like the recorded
tables, with timestamps as UTC wall-clock values.  A file whose header says
``estimates`` computes a distinct count exactly where the query estimates it;
compare such a column with a tolerance, not for equality.
"""

from __future__ import annotations

from importlib import resources

ESTIMATE_MARK = "-- estimates:"


def all_sql() -> dict[str, str]:
    """Query name to SQL text, for every query that has reference SQL."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))


def is_estimate(sql: str) -> bool:
    return ESTIMATE_MARK in sql


def queries() -> dict[str, str]:
    """Reference SQL of the queries whose every column the SQL states exactly."""
    return {name: sql for name, sql in all_sql().items() if not is_estimate(sql)}
