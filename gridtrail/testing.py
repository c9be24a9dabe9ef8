"""Helpers to compare a Spark result with a DuckDB reference query.

Rows are normalised (arrays and structs turned into tuples, timestamps kept)
and compared as sorted multisets, so the comparison ignores row order but not
repeats.  Floats sort by a rounded key and compare with a relative
tolerance, so results that differ only in summation order still match.
"""

from __future__ import annotations

import datetime as _dt
import math
from pathlib import Path

from pyspark.sql import DataFrame

SORT_DIGITS = 8
REL_TOL = 1e-9
ABS_TOL = 1e-12


def _norm(v):
    if v is None:
        return (0, None)
    if isinstance(v, bool):
        return (1, v)
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        if math.isinf(v):
            return (2, "inf" if v > 0 else "-inf")
        return (3, float(f"{v:.{SORT_DIGITS}g}") + 0.0, v)
    if isinstance(v, int):
        return (3, float(v), float(v))
    if isinstance(v, _dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dict):
        return (5, tuple(_norm(x) for x in v.values()))
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "asDict"):
        return (5, tuple(_norm(x) for x in v))
    return (6, str(v))


def spark_rows(df: DataFrame, columns: list[str] | None = None) -> list[tuple]:
    cols = columns or df.columns
    return sorted(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duckdb_rows(sql: str, tables_dir: str, columns: list[str]) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW \"{p.stem}\" AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted(tuple(_norm(r[i]) for i in idx) for r in rows)


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 3:
        return math.isclose(a[2], b[2], rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if a[0] == 5:
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def first_difference(left: list[tuple], right: list[tuple]) -> str | None:
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        if not all(_close(x, y) for x, y in zip(a, b)):
            return f"first differing row:\n  {a}\n  {b}"
    return None
