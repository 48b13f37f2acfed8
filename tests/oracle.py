"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dict):
        return tuple(sorted((k, _plain(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _plain(value.asDict(recursive=True), digits)
    if isinstance(value, (list, tuple)) or type(value).__name__ == "ndarray":
        return tuple(_plain(v, digits) for v in value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _plain(value.item(), digits)
    if hasattr(value, "isoformat"):
        return value.isoformat()[:10] if type(value).__name__ == "date" else value.isoformat()
    return value


def rows_of_spark(df, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_plain(v, digits) for v in row) for row in df.collect()), key=repr)


def rows_of_duck(con, sql: str, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_plain(v, digits) for v in row) for row in con.execute(sql).fetchall()), key=repr)


def compare(df, con, sql: str, digits: int = 6) -> tuple[bool, str]:
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, digits)
    if got == want:
        return True, f"{len(got)} rows"
    got_set, want_set = set(got), set(want)
    extra = [r for r in got if r not in want_set][:3]
    missing = [r for r in want if r not in got_set][:3]
    return False, f"spark {len(got)} rows, duckdb {len(want)}; extra {extra}; missing {missing}"
