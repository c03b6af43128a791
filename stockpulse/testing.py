"""Helpers for comparing report output with a reference statement in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from collections.abc import Iterable

from stockpulse.schemas import RAW_TABLES


def normalise(value):
    """A value in a form that compares equal across Spark and DuckDB results."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, decimal.Decimal)):
        d = decimal.Decimal(value)
        return str(int(d)) if d == d.to_integral_value() else str(d.quantize(decimal.Decimal("0.01")))
    if isinstance(value, float):
        return repr(round(value, 6))
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


def row_multiset(rows: Iterable[tuple]) -> Counter:
    """Rows as a multiset of normalised tuples."""
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the staging tables of ``root`` as views."""
    import duckdb

    con = duckdb.connect()
    try:
        for t in RAW_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root.rstrip('/')}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def diff_summary(got: Counter, want: Counter, limit: int = 5) -> str:
    """A short description of how two row multisets differ."""
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return (f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}")
