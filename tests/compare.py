"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

RAW_TABLES = ["bikepoint_raw", "arrivals_raw", "tubestatus_raw", "feed_endpoints", "fetch_responses"]


def duckdb_frame(sql: str, raw_dir: str) -> pd.DataFrame:
    """Run DuckDB SQL over the raw tables; timestamps and dates come back as ISO text."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    con.execute(f"CREATE TEMP VIEW _result AS {sql}")
    cols = con.execute("DESCRIBE _result").fetchall()
    exprs = []
    for name, typ, *_ in cols:
        q = f'"{name}"'
        if typ.startswith("TIMESTAMP"):
            exprs.append(f"strftime({q}, '%Y-%m-%dT%H:%M:%S.%f') AS {q}")
        elif typ == "DATE":
            exprs.append(f"strftime({q}, '%Y-%m-%d') AS {q}")
        else:
            exprs.append(q)
    return con.execute(f"SELECT {', '.join(exprs)} FROM _result").fetch_df()


def spark_frame(df) -> pd.DataFrame:
    """Collect a Spark result; timestamps and dates are rendered as ISO text first."""
    from pyspark.sql import functions as F

    exprs = []
    for name, typ in df.dtypes:
        if typ.startswith("timestamp"):
            exprs.append(F.date_format(F.col(name), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(name))
        elif typ == "date":
            exprs.append(F.date_format(F.col(name), "yyyy-MM-dd").alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs).toPandas()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat() + "T00:00:00"
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, str) and len(v) >= 8 and v[:1].isdigit():
        head, sep, rest = v.partition("-")
        if sep and head.isdigit() and len(head) < 4 and rest[:2].isdigit():
            return head.zfill(4) + sep + rest
    if isinstance(v, int):
        return v
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, expected: pd.DataFrame, label: str = "") -> None:
    got = spark_frame(spark_df)
    cols = list(spark_df.columns)
    assert list(expected.columns) == cols, f"{label}: columns {list(expected.columns)} != {cols}"
    a, b = rows(got, cols), rows(expected, cols)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:5]
        only_b = [r for r in b if r not in sa][:5]
        raise AssertionError(f"{label}: {len(a)} rows vs {len(b)} expected; only spark {only_a}; only expected {only_b}")
