"""Comparison helpers for tests: Spark rows against DuckDB rows with float tolerance."""

from __future__ import annotations

import math

import duckdb

PROJECT_TABLES = ["observations", "text_lines", "page_dump", "players", "batting", "salaries",
                  "matrix_cells", "checklists", "checklists_unlabelled"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(v):
    if isinstance(v, float):
        return (1, round(v, 6))
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    if v is None:
        return (0, 0)
    return (3, str(v))


def _close(a, b, rel, abs_):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def same_rows(spark_rows, other_rows, rel=1e-9, abs_=1e-6):
    """Multiset equality of rows, floats compared with tolerance; returns a message or None."""
    a = sorted((_norm(tuple(r)) for r in spark_rows), key=lambda r: tuple(_key(x) for x in r))
    b = sorted((_norm(tuple(r)) for r in other_rows), key=lambda r: tuple(_key(x) for x in r))
    if len(a) != len(b):
        return f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y, rel, abs_):
            return f"first difference: {x} vs {y}"
    return None


def moved_rows(df, metric="shuffleRecordsWritten"):
    """Rows (or another ``metric``) that a query, just collected without adaptive execution, wrote to its shuffles."""
    todo, total = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply(metric).value()
        todo += [node.children().apply(k) for k in range(node.children().size())]
    return total
