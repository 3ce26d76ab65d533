"""Compare a Spark result with DuckDB SQL over the same stored tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> tuple[bool, str]:
    """True when both sides give the same rows (as a multiset unless ``ordered``)."""
    got = [tuple(r) for r in spark_df.collect()]
    rel = con.execute(sql)
    want = rel.fetchall()
    want_cols = [d[0] for d in rel.description]
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in want_cols]:
        return False, f"columns differ: {spark_df.columns} vs {want_cols}"
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in got]
        b = [tuple(_norm(v) for v in r) for r in want]
    else:
        a, b = normalised(got), normalised(want)
    if a == b:
        return True, f"{len(a)} rows"
    ca, cb = Counter(a), Counter(b)
    extra = list((ca - cb).elements())[:5]
    missing = list((cb - ca).elements())[:5]
    return False, f"{len(a)} vs {len(b)} rows; only spark: {extra}; only sql: {missing}"
