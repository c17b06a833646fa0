"""Runs a reference SQL statement in DuckDB over the Parquet tables of a folder."""

from __future__ import annotations

import decimal
import os

import duckdb

TABLES = ["meta_records", "upstream_requests", "upstream_responses", "meta_lines", "api_calls"]


def norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v)
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    return v


def rows(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return rows(con.sql(sql).fetchall())
