"""Compare a Spark result with a DuckDB query over the same Parquet tables.

Rows are compared as multisets after normalising values: doubles to 9
significant digits, arrays to tuples, maps to sorted pairs, dates and
timestamps to ISO text. Row order is not compared; queries that promise an
order expose it as a column (position, rank).
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from tracklab.schemas import TABLES


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return v
    if hasattr(v, "__float__") and type(v).__name__ == "Decimal":
        return float(f"{float(v):.9g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    res = con.execute(sql)
    out = []
    for r in res.fetchall():
        out.append(tuple(_norm(x) for x in r))
    con.close()
    return out


def diff(df, sql: str, tables_dir: str, limit: int = 5) -> str | None:
    """None when equal as multisets, else a short description of the difference."""
    a = Counter(spark_rows(df))
    b = Counter(duck_rows(sql, tables_dir))
    if a == b:
        return None
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark {sum(a.values())} rows, oracle {sum(b.values())} rows\nonly in spark: {only_a}\nonly in oracle: {only_b}"
