"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["feed_messages", "archive_lines", "snapshot_files", "csv_exports", "written_segments", "sink_fields"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def diff(df, tables_dir: str, sql: str, ignore: tuple[str, ...] = ()) -> tuple[int, int, list, list]:
    """Rows only in Spark and rows only in DuckDB (counts and a few examples)."""
    cols, drows = duckdb_rows(tables_dir, sql)
    keep = [c for c in cols if c not in ignore]
    idx = [cols.index(c) for c in keep]
    d = normalized([tuple(r[i] for i in idx) for r in drows])
    s = normalized(spark_rows(df, keep))
    only_s = s - d
    only_d = d - s
    return sum(only_s.values()), sum(only_d.values()), list(only_s)[:3], list(only_d)[:3]
