"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(table_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(table_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)) or type(value).__name__ == "ndarray":
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def normalized_rows(frame: pd.DataFrame) -> list[tuple]:
    rows = []
    for record in frame.astype(object).itertuples(index=False, name=None):
        rows.append(tuple(None if (v is pd.NaT or (isinstance(v, float) and pd.isna(v) and not math.isnan(v))) else _norm(v) for v in record))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_frame(df) -> pd.DataFrame:
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns)


def assert_same(spark_df, table_dir: str, sql: str, ordered: bool = False) -> None:
    expected = duckdb_frame(table_dir, sql)
    got = spark_frame(spark_df)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    if ordered:
        exp_rows = [tuple(_norm(v) for v in r) for r in expected.astype(object).itertuples(index=False, name=None)]
        got_rows = [tuple(_norm(v) for v in r) for r in got.astype(object).itertuples(index=False, name=None)]
    else:
        exp_rows, got_rows = normalized_rows(expected), normalized_rows(got)
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    for g, e in zip(got_rows, exp_rows):
        assert g == e, (g, e)
