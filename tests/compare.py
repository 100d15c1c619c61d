"""Compare Spark results with DuckDB reference SQL as bags of rows."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["place_lines", "roster_lines", "text_lines", "tally_runs", "score_runs"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def bag_diff(spark_rows: list[tuple], duck_rows: list[tuple]) -> str | None:
    """None when both bags hold the same rows (floats compared closely)."""
    if len(spark_rows) != len(duck_rows):
        return f"row counts differ: spark {len(spark_rows)} vs duckdb {len(duck_rows)}"

    def key(r):
        return tuple("" if x is None else (round(x, 6) if isinstance(x, float) else str(x)) for x in r)

    left = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=key)
    right = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=key)
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return f"first difference: spark {a!r} vs duckdb {b!r}"
    return None


def compare(df, sql: str, sf_dir: str) -> str | None:
    spark_rows = [tuple(r) for r in df.collect()]
    con = duck(sf_dir)
    duck_rows = [tuple(r) for r in con.execute(sql).fetchall()]
    cols = df.columns
    if len(cols) != len(con.description):
        return f"column counts differ: {cols} vs {[d[0] for d in con.description]}"
    return bag_diff(spark_rows, duck_rows)
