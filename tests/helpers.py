"""Helpers for building small table sets and comparing results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from barhouse import schemas as S

TS = dt.datetime.fromisoformat


def write_tables(spark, folder: str, **rows_by_table) -> str:
    """Write small tables (lists of tuples in declared column order) as <folder>/<name>.parquet."""
    schemas = {"bar_log": S.BAR_LOG, "quote_payloads": S.QUOTE_PAYLOADS, "watchlist": S.WATCHLIST,
               "load_runs": S.LOAD_RUNS}
    for name, schema in schemas.items():
        rows = rows_by_table.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list:
    return sorted(repr(tuple(norm(x) for x in r)) for r in df.collect())


def duck_rows(tables_dir: str, sql: str) -> tuple[list, list]:
    """Run reference SQL in DuckDB over views named after the tables."""
    con = duckdb.connect()
    for t in ("bar_log", "quote_payloads", "watchlist", "load_runs"):
        path = f"{tables_dir}/{t}.parquet"
        if os.path.isdir(path):
            path += "/*.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    cols = [c[0] for c in result.description]
    return cols, sorted(repr(tuple(norm(x) for x in r)) for r in result.fetchall())
