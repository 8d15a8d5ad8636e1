"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from pedalgrid.schemas import TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per landed table below ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0 or math.isinf(v):
            return v + 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(records, columns, digits: int) -> Counter:
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in records)


def compare(spark_df, con, sql: str, digits: int = 9, columns: list[str] | None = None) -> tuple[bool, str]:
    """(same, message): equal multisets of rows over ``columns`` after rounding."""
    cols = columns or spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.select(*cols).collect()], cols, digits)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    want = rows_of([dict(zip(names, r)) for r in rel.fetchall()], cols, digits)
    if got == want:
        return True, f"{sum(got.values())} rows match"
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return False, (
        f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
        f"only in spark {extra}; only in sql {missing}"
    )
