"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

PACKAGE = Path(__file__).resolve().parent.parent / "pregao"


def reference_sql(name: str) -> str:
    for sub in ("plans", "streaming"):
        path = PACKAGE / sub / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise FileNotFoundError(name)


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _coarse(v):
    if isinstance(v, float) and not math.isnan(v):
        return ("f", float(f"{v:.6g}"))
    return ("v", str(v))


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(x) and math.isnan(y))
    return _norm(x) == _norm(y)


def _close_rows(got, expected) -> bool:
    """Row multisets equal up to float summation order (relative 1e-9)."""
    def key(row):
        return tuple(_coarse(v) for v in row)
    for g, e in zip(sorted(got, key=key), sorted(expected, key=key)):
        if len(g) != len(e) or not all(_close(x, y) for x, y in zip(g, e)):
            return False
    return True


def assert_same(spark_df, root: str, sql: str) -> None:
    cols, expected = duck_rows(root, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (
        spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalise(got), normalise(expected)
    if a != b and len(got) == len(expected) and _close_rows(got, expected):
        return
    if a != b:
        extra = list((a - b).items())[:5]
        missing = list((b - a).items())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected\nextra: {extra}\nmissing: {missing}")
