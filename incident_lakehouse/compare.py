"""Comparing a query's rows with the rows its reference SQL gives in DuckDB.

Rows are compared as multisets after normalising values: decimals and floats
are compared numerically with a relative tolerance, NaN equals NaN, and
timestamps are compared as naive UTC values.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

FEED_TABLES = ("incident_feed", "loss_feed", "market_feed", "landed_files", "file_notices")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the feed tables of ``root`` as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root.rstrip('/')}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if math.isinf(f):
            return f
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalise(rows: Iterable[Sequence], digits: int = 12) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df: DataFrame, columns: Sequence[str]) -> list[tuple]:
    return [tuple(r) for r in df.select(*columns).collect()]


def diff(spark_df: DataFrame, root: str, sql: str, ignore: Sequence[str] = (), digits: int = 12) -> str | None:
    """None when the query and its SQL agree; otherwise a short description."""
    cols, expected = duckdb_rows(root, sql)
    keep = [c for c in cols if c not in ignore]
    if list(spark_df.columns) != list(cols):
        return f"columns differ: {spark_df.columns} vs {cols}"
    idx = [cols.index(c) for c in keep]
    exp = normalise(([r[i] for i in idx] for r in expected), digits)
    got = normalise(spark_rows(spark_df, keep), digits)
    if exp == got:
        return None
    missing = list((exp - got).elements())[:3]
    extra = list((got - exp).elements())[:3]
    return f"{sum(got.values())} rows vs {sum(exp.values())}; only in SQL: {missing}; only in Spark: {extra}"
