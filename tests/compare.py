"""Helpers to compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as _dt
import decimal
import math

import duckdb

RAW_TABLES = ("eligibility", "claim_headers", "claim_lines", "remits", "providers", "payers")


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the raw tables of ``sf_dir`` registered as views."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(round(x, 2)) if isinstance(x, float) else str(x)) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff(spark_rows, duck_rows, limit: int = 3) -> str:
    """Empty when both results hold the same rows (floats compared with a tolerance)."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(a) != len(b):
        return f"row counts differ: spark={len(a)} duckdb={len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_same(p, q) for p, q in zip(x, y))]
    if not bad:
        return ""
    return f"{len(bad)} rows differ, e.g. " + "; ".join(f"spark={x} duckdb={y}" for x, y in bad[:limit])
