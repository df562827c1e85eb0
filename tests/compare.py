"""Multiset comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

TABLES = ["businesses", "contacts", "leads", "invoices", "contact_lead_history"]


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df):
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def duck_rows(sql: str, source_dir: str, history: str | None = None):
    con = duckdb.connect()
    for t in TABLES:
        path = history if (t == "contact_lead_history" and history) else os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    return cols, Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, sql: str, source_dir: str, history: str | None = None):
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(sql, source_dir, history)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    if srows != drows:
        only_s = list((srows - drows).items())[:5]
        only_d = list((drows - srows).items())[:5]
        raise AssertionError(f"rows differ: {sum(srows.values())} vs {sum(drows.values())}; "
                             f"only in Spark {only_s}; only in SQL {only_d}")
