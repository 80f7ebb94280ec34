"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["movie_ratings", "rating_queries", "viewers", "specimens", "landed_lines"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, tol: float) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not (
        isinstance(a, bool) or isinstance(b, bool)
    ):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, tol: float = 1e-7) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows."""
    cols, expected = duck_rows(sql, data_dir)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    want = [tuple(_norm(x) for x in r) for r in expected]
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, tol)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
    return len(got)
