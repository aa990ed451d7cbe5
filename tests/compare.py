"""Comparing a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from churnwise.sources.schemas import SOURCE_TABLES


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_connection(folder: str, tables=SOURCE_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def normalise(rows, digits: int = 7):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def diff_rows(spark_df, con, sql: str, digits: int = 7, limit: int = 5):
    """Multiset difference between the Spark result and the SQL result.

    Columns are matched by the Spark result's column order.  Returns
    (only_in_spark, only_in_sql) samples, both empty when equal.
    """
    cols = spark_df.columns
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    rel = con.sql(sql)
    names = [c.lower() for c in rel.columns]
    missing = [c for c in cols if c.lower() not in names]
    if missing:
        raise AssertionError(f"reference SQL lacks columns {missing}")
    idx = [names.index(c.lower()) for c in cols]
    want = normalise([tuple(r[i] for i in idx) for r in rel.fetchall()], digits)
    if got == want:
        return [], []
    from collections import Counter

    cg, cw = Counter(got), Counter(want)
    only_g = list((cg - cw).elements())
    only_w = list((cw - cg).elements())
    return only_g[:limit] + [f"... {len(only_g)} rows only in Spark of {len(got)}"], only_w[:limit] + [
        f"... {len(only_w)} rows only in SQL of {len(want)}"
    ]
