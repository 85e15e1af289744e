"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("articles", "page_fetches", "page_records", "record_dumps", "lemmas", "stop_words",
          "word_vectors")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def rows_of(values, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in values), key=repr)


def sql_rows(root: str, sql: str, digits=6):
    return rows_of(duck(root).execute(sql).fetchall(), digits)


def spark_rows(df, digits=6):
    return rows_of([tuple(r) for r in df.collect()], digits)


def diff(a, b, limit=5):
    sa, sb = set(a), set(b)
    return {"only_left": sorted(sa - sb, key=repr)[:limit], "only_right": sorted(sb - sa, key=repr)[:limit],
            "n_left": len(a), "n_right": len(b)}
