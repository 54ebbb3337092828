"""Compare a Spark result with a DuckDB reference query as multisets of canonical rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``data_dir`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, Row):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((str(k), canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    return v


def _key(row):
    return repr(row)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, sorted((tuple(canon(x) for x in r) for r in rows), key=_key)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(canon(x) for x in r) for r in cur.fetchall()), key=_key)


def diff(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> str | None:
    """None when the two agree; otherwise a short description of the first difference."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    if len(s_rows) != len(d_rows):
        return f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}"
    for a, b in zip(s_rows, d_rows):
        if a != b:
            return f"first differing row:\n spark {a}\n sql   {b}"
    return None
