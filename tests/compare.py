"""Comparing a Spark DataFrame with rows computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

REL_TOL = 1e-9


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        # Both engines give exact decimals; compare them as numbers whatever their scale.
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=1e-9)
    return a == b


def diff(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between the two results, as readable lines; empty when equal."""
    names, drows = duck_rows(con, sql)
    problems = []
    if [n.lower() for n in names] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: spark {spark_df.columns} duckdb {names}")
    a, b = normalise(spark_rows(spark_df)), normalise(drows)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} duckdb {len(b)}")
    mismatched = 0
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            mismatched += 1
            if mismatched <= limit:
                problems.append(f"spark {x} != duckdb {y}")
    if mismatched:
        problems.append(f"{mismatched} differing rows")
    return problems
