"""Bag comparison of a Spark DataFrame with a DuckDB query over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
from collections import Counter

import duckdb

RAW_TABLES = ("bank_transactions", "bank_users", "txn_state_updates", "fraud_reports", "report_reviews", "card_messages", "mcc_codes", "country_codes")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_TABLES:
        # A table is one file or several numbered parts of one feed; a feed may be absent.
        if not glob.glob(f"{folder}/{table}*.parquet"):
            continue
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}*.parquet')")
    return con


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def norm(value, digits: int = 9):
    """A comparable form: floats to ``digits`` significant digits, instants to UTC micros."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - _EPOCH
        return ("ts", (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds)
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    return value


def bag(rows, digits: int = 9) -> Counter:
    return Counter(tuple(norm(v, digits) for v in row) for row in rows)


def spark_rows(df, digits: int = 9) -> tuple[list[str], Counter]:
    return list(df.columns), bag([tuple(r) for r in df.collect()], digits)


def duck_rows(con, sql: str, digits: int = 9) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, bag(cur.fetchall(), digits)


def _close(a, b, rel: float) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def _shape(row) -> tuple:
    return tuple(v if not isinstance(v, float) else "<float>" for v in row)


def _pair_within_tolerance(s_rows: Counter, d_rows: Counter, rel: float) -> tuple[Counter, Counter]:
    """Remove pairs of rows that differ only by floats within ``rel``."""
    left, right = s_rows - d_rows, d_rows - s_rows
    by_shape: dict[tuple, list] = {}
    for row, n in right.items():
        by_shape.setdefault(_shape(row), []).extend([row] * n)
    unmatched = Counter()
    for row, n in left.items():
        pool = by_shape.get(_shape(row), [])
        for _ in range(n):
            hit = next((i for i, cand in enumerate(pool) if _close(row, cand, rel)), None)
            if hit is None:
                unmatched[row] += 1
            else:
                pool.pop(hit)
    rest = Counter()
    for pool in by_shape.values():
        for row in pool:
            rest[row] += 1
    return unmatched, rest


def diff(spark_result, duck_result, limit: int = 5, rel: float = 1e-7) -> str | None:
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    if s_rows == d_rows:
        return None
    left, right = _pair_within_tolerance(s_rows, d_rows, rel)
    if not left and not right:
        return None
    only_s = list((s_rows - d_rows).items())[:limit]
    only_d = list((d_rows - s_rows).items())[:limit]
    return (
        f"{sum(s_rows.values())} vs {sum(d_rows.values())} rows; "
        f"only in spark {sum((s_rows - d_rows).values())}: {only_s}; "
        f"only in sql {sum((d_rows - s_rows).values())}: {only_d}"
    )
