"""Run DuckDB oracle SQL over raw tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["raw_meetings", "raw_sessions", "raw_drivers", "raw_laps", "raw_stints",
          "raw_pit", "raw_position", "raw_weather", "raw_championship_drivers",
          "raw_car_data", "raw_race_control", "ingest_objects"]


def run_sql(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        # DuckDB hands dates to pandas as midnight timestamps.
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, (bool,)):
        return bool(v)
    return v


def _sort_key(v):
    if v is None:
        return (1, "")
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        # Keys of many digits must not tie; fractions may differ in their last ones.
        return (0, f"{float(v):.{15 if float(v).is_integer() else 6}e}")
    return (0, str(v))


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns].astype(object).where(df[columns].notna(), None)
    rows = [tuple(_norm_value(v) for v in r) for r in df.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple(_sort_key(x) for x in r))


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same(spark_df, sql: str, root: str) -> None:
    got = spark_rows(spark_df)
    want = run_sql(sql, root)
    assert list(got.columns) == list(want.columns), (list(got.columns),
                                                     list(want.columns))
    g, w = _rows(got, list(got.columns)), _rows(want, list(want.columns))
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from the oracle"
    for a, b in zip(g, w):
        assert _same_row(a, b), f"\nspark:  {a}\noracle: {b}"


def _same_row(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        numeric = (isinstance(x, (int, float)) and not isinstance(x, bool)
                   and isinstance(y, (int, float)) and not isinstance(y, bool))
        if numeric:
            if not math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True
