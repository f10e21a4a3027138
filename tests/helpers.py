"""Shared test helpers: row normalisation and DuckDB evaluation of SQL statements."""

import datetime
import decimal
import os

import duckdb

TABLES = ["missing_persons", "case_updates", "export_lines", "precincts"]


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def assert_same_rows(actual, expected):
    a, b = sorted(actual, key=_key), sorted(expected, key=_key)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only actual: {list(sa - sb)[:5]}; only expected: {list(sb - sa)[:5]}"
        )
