"""Compare a Spark result with DuckDB over the same stored tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "readings", "feed_lines", "corpus_lines", "page_dump", "rank_state",
    "train_rows", "validation_rows", "score_rows",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v.asDict().values())
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_matches(df, data_dir: str, sql: str, rel: float = 1e-9, digits: int = 6) -> int:
    """Assert the Spark DataFrame and the SQL give the same rows (as a multiset)."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = [tuple(_norm(v, 12) for v in r) for r in df.collect()]
    want = [tuple(_norm(v, 12) for v in r) for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    def key(r):
        return tuple(str(_norm(v, digits)) for v in r)

    got.sort(key=key)
    want.sort(key=key)
    for g, w in zip(got, want):
        assert _close(g, w, rel), (g, w)
    return len(got)
