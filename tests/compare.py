"""Helpers to compare a Spark result with DuckDB reference SQL as multisets of rows."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from ratebook.sources.tables import SCHEMAS


def duckdb_rows(sql: str, path: str):
    con = duckdb.connect()
    for name in SCHEMAS:
        f = os.path.join(path, f"{name}.parquet")
        if os.path.exists(f):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, sql, path, check_names=True):
    cols, expected = duckdb_rows(sql, path)
    got = [tuple(r) for r in df.collect()]
    if check_names:
        assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    e, g = norm_rows(expected), norm_rows(got)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing sample {list(missing)[:3]}; extra sample {list(extra)[:3]}"
    )
    return len(got)
