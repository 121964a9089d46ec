"""Row-set comparison of Spark results with DuckDB statements or hand-written rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import time

_LOCAL_IS_UTC = time.timezone == 0 and time.altzone == 0


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            # Spark hands back naive local times; the tests run with a UTC clock.
            return v if _LOCAL_IS_UTC else v.astimezone().astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (type(v).__name__, v)) for v in row)


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df, columns=None) -> list[tuple]:
    if columns is not None:
        df = df.select(*columns)
    return normalize(tuple(r) for r in df.collect())


def duck_rows(con, sql: str, columns=None) -> list[tuple]:
    rel = con.sql(sql)
    if columns is not None:
        rel = rel.select(*[f'"{c}"' for c in columns])
    return normalize(rel.fetchall())


def assert_same(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"{label}: row {i} width {len(a)} vs {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), f"{label}: row {i} col {j}: {a} vs {e}"
            else:
                assert x == y, f"{label}: row {i} col {j}: {a} != {e}"


def assert_matches_sql(df, con, sql: str, label: str = "") -> None:
    """The DataFrame holds exactly the rows of the DuckDB statement, column for column."""
    assert_same(spark_rows(df), duck_rows(con, sql, df.columns), label)
