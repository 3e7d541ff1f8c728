"""Helpers that run a report's reference SQL in DuckDB over the same Parquet tables and
compare its rows with the Spark report's rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from bundlelytics.plans import bundles
from bundlelytics.sources.tables import TABLE_NAMES, table_path


def data_root(sf: str) -> str:
    """Folder of one scale of the sample tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = table_path(root, t)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def compare(df, root: str, sql: str, ordered: bool = False) -> tuple[int, list]:
    """Rows of ``df`` and of ``sql`` as normalized multisets; returns the row count and
    up to 10 differences (empty when they agree)."""
    cols, want = duck_rows(root, sql)
    got = [tuple(norm(x) for x in r) for r in df.select(*cols).collect()]
    want = [tuple(norm(x) for x in r) for r in want]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    diff = []
    if got != want:
        gs, ws = list(got), list(want)
        for r in list(gs):
            if r in ws:
                ws.remove(r)
                gs.remove(r)
        diff = [("spark", r) for r in gs[:5]] + [("sql", r) for r in ws[:5]]
        if not diff and ordered:
            diff = [("order differs", None)]
    return len(want), diff
