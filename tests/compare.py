"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else \
            value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _same(a, b, rel=1e-9, abs_=1e-6):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        return False
    return a == b


def spark_rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def duck_rows(con, sql: str) -> list[dict]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict], key: list[str],
                     columns: list[str] | None = None, rel=1e-9, abs_=1e-6):
    """Rows match one to one by ``key`` and every compared column is equal."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    cols = columns or list(expected[0].keys()) if expected else columns or []

    def k(row):
        return tuple(str(_norm(row[c])) for c in key)

    exp = {k(r): r for r in expected}
    assert len(exp) == len(expected), "expected rows repeat a key"
    for row in actual:
        other = exp.get(k(row))
        assert other is not None, f"unexpected row {row}"
        for c in cols:
            assert _same(row[c], other[c], rel, abs_), f"{c}: {row[c]!r} != {other[c]!r} at {k(row)}"
