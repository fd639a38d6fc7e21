"""Row comparison between a Spark DataFrame and a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
from collections import Counter

import duckdb

TABLES = [
    "responses", "messages", "tenants", "signups", "watch_requests", "trade_files",
    "exchange_configs", "anchorages",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v, json_cols: bool = False):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.replace(microsecond=v.microsecond)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if json_cols and isinstance(v, str):
        return json.dumps(json.loads(v), sort_keys=True)
    return v


def rows_of_spark(df, cols, json_cols=()):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(_norm(r[c], c in json_cols) for c in cols))
    return out


def rows_of_duck(con, sql, cols, json_cols=()):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(row[i], cols[j] in json_cols) for j, i in enumerate(idx)) for row in rel.fetchall()]


def assert_same(df, con, sql, json_cols=(), limit_report=5):
    cols = df.columns
    duck_cols = con.sql(sql).columns
    assert sorted(cols) == sorted(duck_cols), f"columns differ: {cols} vs {duck_cols}"
    a = Counter(rows_of_spark(df, cols, json_cols))
    b = Counter(rows_of_duck(con, sql, cols, json_cols))
    only_spark = list((a - b).elements())[:limit_report]
    only_duck = list((b - a).elements())[:limit_report]
    assert a == b, f"rows differ ({sum(a.values())} vs {sum(b.values())}); spark only {only_spark}; sql only {only_duck}"
