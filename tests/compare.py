"""Helpers to compare a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb

from procurelens.sources.schemas import TABLE_NAMES
from tests.base_rows import relations


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        pattern = f"{folder}/{name}.parquet"
        pattern += "/*.parquet" if os.path.isdir(pattern) else ""
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')")
    for name, rows in relations(folder).items():
        con.register(name, rows)
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (date, str, int, bool)) or v is None:
        return v
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duck_rows(folder: str, sql: str):
    con = duck_connection(folder)
    try:
        rel = con.sql(sql)
        return rel.columns, rel.fetchall()
    finally:
        con.close()


def assert_same(spark_df, folder: str, sql: str):
    columns, expected = duck_rows(folder, sql)
    assert list(spark_df.columns) == list(columns), (spark_df.columns, columns)
    got = normalized(spark_df.collect())
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:3]
