"""Compare a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str, tables: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).where(pd.notna(pdf), None).itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(t):
    return tuple((0, "") if v is None else (1, str(v)) for v in t)


def assert_same_rows(spark_df, expected: pd.DataFrame, check_names: bool = True):
    got = spark_df.toPandas()
    if check_names:
        assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = sorted(rows_of(got), key=_key)
    b = sorted(rows_of(expected[list(got.columns)] if check_names else expected), key=_key)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
