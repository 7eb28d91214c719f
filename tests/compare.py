"""Helpers to compare a Spark result with a DuckDB check query over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from gridfare.sources.tables import TABLES, table_path


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) and not pd.isna(v)
                         else None for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, sql: str, data_dir: str):
    """Spark rows equal DuckDB rows as multisets, by column name; doubles to 6 decimals."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, data_dir)
    columns = list(spark_df.columns)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    g, w = rows_of(got, columns), rows_of(want, columns)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"first difference: spark {a} vs duckdb {b}"
