"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("stop_history", "station_pages", "state_overrides", "train_type_map", "feed_snapshots",
          "call_log")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def rows_of_duck(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 3)) if isinstance(v, float) else (2, str(v))
                 for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _equal_within_tolerance(s_rows: Counter, d_rows: Counter) -> bool:
    left = sorted(s_rows.elements(), key=_sort_key)
    right = sorted(d_rows.elements(), key=_sort_key)
    return len(left) == len(right) and all(
        len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)) for a, b in zip(left, right))


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal (floats within 1e-9 relative or 1e-6 absolute); else a short description
    of the difference."""
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_duck(con, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    if s_rows == d_rows or _equal_within_tolerance(s_rows, d_rows):
        return None
    only_s = list((s_rows - d_rows).elements())[:limit]
    only_d = list((d_rows - s_rows).elements())[:limit]
    return (f"rows differ: spark {sum(s_rows.values())} sql {sum(d_rows.values())}\n"
            f"only spark: {only_s}\nonly sql: {only_d}")
