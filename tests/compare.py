"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("pings", "main_summary", "search_log", "cipher_key", "ping_lines", "stored_enrolments", "stored_events")


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        return float(f"{f:.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            return ("map", tuple(sorted(((canon(k), canon(x)) for k, x in zip(v["key"], v["value"])), key=repr)))
        if not v or all(isinstance(k, tuple) for k in v):
            return ("map", tuple(sorted(((canon(k), canon(x)) for k, x in v.items()), key=repr)))
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def canon_rows(rows) -> list:
    return sorted((canon(tuple(r)) for r in rows), key=repr)


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def diff(spark_rows: list, duck_rows: list, limit: int = 5) -> str:
    a, b = canon_rows(spark_rows), canon_rows(duck_rows)
    if a == b:
        return ""
    sa, sb = set(map(repr, a)), set(map(repr, b))
    only_a = [r for r in map(repr, a) if r not in sb][:limit]
    only_b = [r for r in map(repr, b) if r not in sa][:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows\nonly spark: {only_a}\nonly duckdb: {only_b}"
