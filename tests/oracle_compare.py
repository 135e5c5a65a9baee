"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(tables: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("station_snapshots", "feed_payloads", "station_info_versions"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].astype(object).itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    cols = sdf.columns
    pdf = pd.DataFrame([r.asDict() for r in sdf.collect()], columns=cols)
    return cols, rows(pdf, cols)


def diff(spark_df, duck: pd.DataFrame, limit: int = 5) -> str:
    cols, left = spark_rows(spark_df)
    missing = [c for c in cols if c not in duck.columns]
    if missing:
        return f"oracle lacks columns {missing}"
    right = rows(duck, cols)
    if left == right:
        return ""
    from collections import Counter

    lc, rc = Counter(left), Counter(right)
    only_spark = list((lc - rc).elements())[:limit]
    only_duck = list((rc - lc).elements())[:limit]
    return (
        f"{len(left)} spark rows vs {len(right)} oracle rows\n"
        f"columns {cols}\nonly spark: {only_spark}\nonly oracle: {only_duck}"
    )
