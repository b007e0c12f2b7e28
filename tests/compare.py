"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("pgn_lines", "lookup_batches", "account_replies", "case_lines", "case_verdicts")


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, np.ndarray):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, np.generic):
        return _norm(value.item())
    if isinstance(value, int):
        return float(value)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of(rows: list[tuple]) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in rows]


def spark_rows(df) -> list[tuple]:
    columns = df.columns
    out = []
    for row in df.collect():
        out.append(tuple(_norm(row[c]) for c in columns))
    return out


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same(spark_df, sql: str, tables_dir: str, ordered: bool = False) -> None:
    expected_columns, expected_rows = duck_rows(sql, tables_dir)
    columns = spark_df.columns
    assert expected_columns == columns, (expected_columns, columns)
    got = spark_rows(spark_df)
    expected = rows_of(expected_rows)
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert g == e, f"\n got      {g}\n expected {e}"
