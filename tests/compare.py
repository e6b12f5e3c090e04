"""Row-multiset comparison of a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(_norm(x) for x in r) for r in df.collect()]


def diff(df, sql: str, tables_dir: str, limit: int = 5) -> str:
    """Empty text when the rows agree; otherwise a short description of the mismatch."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(sql, tables_dir)
    if scols != dcols:
        return f"columns differ: spark {scols} duckdb {dcols}"
    a, b = Counter(srows), Counter(drows)
    if a == b:
        return ""
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (f"spark {len(srows)} rows, duckdb {len(drows)} rows\n only spark: {only_s}\n"
            f" only duckdb: {only_d}")
