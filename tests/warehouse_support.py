"""The data folders and comparisons with DuckDB statements of the expected results."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "pet_sale_csv", "pet_sale_staging", "star_fact_sale", "star_customer", "star_product",
    "star_store", "star_supplier", "star_date",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], digits: int = 4):
    """Multiset equality with floats compared to ``digits`` decimals."""
    a = Counter(tuple(_norm(v, digits) for v in r) for r in actual)
    e = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{len(actual)} vs {len(expected)} rows; missing {list(missing.items())[:5]}; "
        f"extra {list(extra.items())[:5]}"
    )


def assert_matches_sql(df, folder: str, sql: str, digits: int = 4):
    expected = duck_for(folder).sql(sql).fetchall()
    assert_same_rows(rows_of_spark(df), expected, digits)
