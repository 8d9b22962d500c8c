"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd

TABLES = ("movement_log", "log_lines", "stations", "delay_codes", "carrier_rules", "tariff_tiers")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> list[str]:
    """Differences between the two results (empty when equal)."""
    left = spark_rows(spark_df)
    right = con.sql(sql).df()
    problems = []
    if list(left.columns) != list(right.columns):
        problems.append(f"columns differ: {list(left.columns)} vs {list(right.columns)}")
        cols = [c for c in left.columns if c in right.columns]
    else:
        cols = list(left.columns)
    a, b = _rows(left, cols), _rows(right, cols)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs duckdb {len(b)}")
    if a != b:
        from collections import Counter
        ca, cb = Counter(a), Counter(b)
        only_a = list((ca - cb).elements())[:limit]
        only_b = list((cb - ca).elements())[:limit]
        problems.append(f"only in spark: {only_a}")
        problems.append(f"only in duckdb: {only_b}")
    return problems
