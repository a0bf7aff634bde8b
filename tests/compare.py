"""Compare a Spark result with a DuckDB result of expected-result SQL as multisets of rows.

Non-float values must be equal (decimals compared by value); floats are compared with a
relative tolerance, since summation order differs between engines."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import duckdb

PROJECT_TABLES = ("batch_records", "alias_rules", "plant_registry", "product_catalog")
REL_TOL = 1e-9
ABS_TOL = 1e-12


def duck(source_dir: str, tables=PROJECT_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _exact(v):
    if isinstance(v, float):
        return "<float>" if not math.isnan(v) else "nan"
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _floats(row) -> tuple:
    return tuple(v for v in row if isinstance(v, float) and not math.isnan(v))


def _split(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(_exact(v) for v in r)].append(_floats(r))
    return {k: sorted(v) for k, v in groups.items()}


def _close(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=REL_TOL, abs_tol=ABS_TOL) for x, y in zip(a, b))


def diff(spark_rows, duck_rows, show: int = 5) -> str:
    a, b = _split(spark_rows), _split(duck_rows)
    bad = []
    for key in set(a) | set(b):
        fa, fb = a.get(key, []), b.get(key, [])
        if len(fa) != len(fb) or not all(_close(x, y) for x, y in zip(fa, fb)):
            bad.append((key, fa[:3], fb[:3]))
    if not bad:
        return ""
    return (
        f"spark rows={len(spark_rows)} duckdb rows={len(duck_rows)} mismatching groups={len(bad)}\n"
        + "\n".join(f"{k}: spark {x} duckdb {y}" for k, x, y in bad[:show])
    )
