"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duck_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ("trip_records", "legacy_trips", "object_listing", "gold_csv_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM "
                    f"read_parquet('{tables_dir}/{t}.parquet', can_have_nan=true)")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if c is None else (1, str(c)) for c in row)


def same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> list[str]:
    """Differences between two multisets of rows; doubles within ``rel``."""
    a = sorted((tuple(_cell(c) for c in r) for r in actual), key=_key)
    b = sorted((tuple(_cell(c) for c in r) for r in expected), key=_key)
    if len(a) != len(b):
        return [f"row count {len(a)} != {len(b)}"]
    problems = []
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) <= rel * max(1.0, abs(u), abs(v)):
                    continue
            elif isinstance(u, dt.datetime) and isinstance(v, dt.datetime):
                if u == v:
                    continue
            elif isinstance(u, int) and isinstance(v, float) and u == v:
                continue
            elif u == v:
                continue
            problems.append(f"{x} != {y}")
            break
        if len(problems) > 5:
            break
    return problems


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]
