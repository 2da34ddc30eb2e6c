"""Comparison helpers: rows normalised so Spark and DuckDB results compare exactly."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = ["buildings", "people", "units", "statements", "expenses", "payments", "fx_rates",
          "person_rows", "unit_links", "expense_docs", "instalment_docs", "bank_rows"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of `folder` registered as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def sorted_rows(rows) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, con, sql: str):
    d = con.execute(sql)
    duck_cols = [c[0] for c in d.description]
    duck_rows = sorted_rows(d.fetchall())
    assert spark_df.columns == duck_cols
    spark_rows = sorted_rows(spark_df.collect())
    if spark_rows != duck_rows:
        only_s = set(spark_rows) - set(duck_rows)
        only_d = set(duck_rows) - set(spark_rows)
        raise AssertionError(f"{len(spark_rows)} vs {len(duck_rows)} rows; only Spark: {list(only_s)[:3]}; "
                             f"only SQL: {list(only_d)[:3]}")
