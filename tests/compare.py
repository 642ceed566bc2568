"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

TABLES = ["context_log", "context_feed", "text_lines", "labelled_sentences", "run_settings"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


def _norm(v, digits: int):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dict):
        return {str(k): _norm(x, digits) for k, x in sorted(v.items(), key=lambda kv: str(kv[0]))}
    if isinstance(v, (list, tuple)):
        return [_norm(x, digits) for x in v]
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    return v


def spark_rows(df) -> list[dict]:
    rows = []
    for r in df.collect():
        d = r.asDict(recursive=True)
        rows.append(d)
    return rows


def duck_rows(con, sql: str) -> list[dict]:
    rel = con.sql(sql)
    cols = rel.columns
    out = []
    for tup in rel.fetchall():
        d = {}
        for c, v in zip(cols, tup):
            if isinstance(v, list) and v and isinstance(v[0], tuple) and len(v[0]) == 2 and c in ("location", "situation"):
                v = dict(v)
            d[c] = v
        out.append(d)
    return out


def multiset(rows: list[dict], columns: list[str], digits: int = 6) -> Counter:
    return Counter(json.dumps([_norm(r[c], digits) for c in columns], sort_keys=True, ensure_ascii=False) for r in rows)


def diff(spark_df, con, sql: str, digits: int = 6) -> tuple[int, int, list[str], list[str]]:
    """(rows in Spark, rows in DuckDB, samples only in Spark, samples only in DuckDB)."""
    columns = spark_df.columns
    a = multiset(spark_rows(spark_df), columns, digits)
    b = multiset(duck_rows(con, sql), columns, digits)
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return sum(a.values()), sum(b.values()), only_a, only_b
