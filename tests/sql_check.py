"""Comparing a job's DataFrame with the SQL statement of what it computes, run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import importlib
import math
import os
import pkgutil

import duckdb

import eventide.plans


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{f}')")
    return con


def job_sql_pairs():
    """(module, job name) for every job `name` with a `NAME_SQL` statement beside it."""
    pairs = []
    for info in pkgutil.iter_modules(eventide.plans.__path__):
        mod = importlib.import_module(f"eventide.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                pairs.append((mod.__name__, attr[:-4].lower()))
    return sorted(pairs)


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def normalized(rows) -> list:
    """Rows with plain Python values, in a stable order (floats compared approximately)."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got, want) -> bool:
    return len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want))


def compare(df, con, sql: str) -> tuple[bool, str]:
    got = normalized([tuple(r) for r in df.collect()])
    want = normalized(con.execute(sql).fetchall())
    if same_rows(got, want):
        return True, ""
    a, b = set(got), set(want)
    return False, f"{len(got)} vs {len(want)} rows; job only {list(a - b)[:3]}; sql only {list(b - a)[:3]}"
