"""Compare a Spark result with rows from a reference query, ignoring row order."""

from __future__ import annotations

import math

TOLERANCE = 1e-6


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if hasattr(v, "as_py"):
        v = v.as_py()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        fa, fb = float(a), float(b)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= TOLERANCE * max(1.0, abs(fa), abs(fb))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(actual: list[tuple], expected: list[tuple], limit: int = 5) -> list[str]:
    """Human-readable differences between two multisets of rows (empty when equal)."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    problems = []
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != {len(e)}")
    for ra, re_ in zip(a, e):
        if not _close(ra, re_):
            problems.append(f"{ra!r} != {re_!r}")
            if len(problems) >= limit:
                break
    return problems


def duckdb_rows(tables_dir: str, sql: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


PROJECT_TABLES = ["review_lines", "incoming_reviews", "stop_word_lines", "count_runs", "count_lines",
                  "model_lines", "documents", "labels"]
