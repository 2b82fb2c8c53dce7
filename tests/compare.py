"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "text_lines", "word_lines", "visit_lines", "profile_lines", "age_lines",
    "feed_messages", "polled_messages", "people", "region_values",
]

# Columns that hold estimated distinct counts.
ESTIMATED = {"uv", "word_count"}


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(v.tolist() if isinstance(v, np.ndarray) else v)
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None) if v.tzinfo else v
    return v


def normalise(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    rows = []
    for rec in df[cols].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, estimated: bool = False) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    est = [c for c in actual.columns if estimated and c in ESTIMATED]
    exact = [c for c in actual.columns if c not in est]
    for c in actual.columns:
        if pd.api.types.is_datetime64_any_dtype(actual[c]) or pd.api.types.is_datetime64_any_dtype(expected[c]):
            actual[c] = pd.to_datetime(actual[c]).astype("datetime64[us]")
            expected[c] = pd.to_datetime(expected[c]).astype("datetime64[us]")
    a = normalise(actual, exact + est)
    e = normalise(expected, exact + est)
    k = len(exact)
    mismatches = [(x, y) for x, y in zip(a, e) if x[:k] != y[:k]]
    assert not mismatches, mismatches[:5]
    for x, y in zip(a, e):
        for got, want in zip(x[k:], y[k:]):
            assert abs(got - want) <= max(1, 0.15 * want), (x, y)
