"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import decimal

import duckdb

SOURCE_TABLES = ("sensor_messages", "bronze_readings", "device_payloads")


class Result:
    """Rows and column names of a DuckDB result, as native Python values."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows

    def __len__(self) -> int:
        return len(self.rows)


def duckdb_result(folder: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return Result([d[0] for d in cur.description], cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_result(res: Result) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in res.rows]


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def row_sort_key(row):
    # Floats sort by a coarse rendering, so rows that differ only in the last
    # bits of a sum still line up; the pairwise comparison then uses a tolerance.
    return tuple((x is None, str(type(x)), f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def values_match(g, w) -> bool:
    if isinstance(g, float) and isinstance(w, float):
        return math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-12)
    return g == w


def assert_same_rows(spark_df, expected: Result, ordered: bool = False):
    got = rows_of_spark(spark_df)
    want = rows_of_result(expected)
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, list(expected.columns))
    if not ordered:
        got, want = sorted(got, key=row_sort_key), sorted(want, key=row_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(values_match(a, b) for a, b in zip(g, w)), f"{g} != {w}"
