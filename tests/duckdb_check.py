"""Expected results from DuckDB SQL, and comparison of result sets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("opening_hours", "visit_records", "visit_files", "routed_messages")


def data_folder(name: str) -> str:
    """A folder of test tables under the directory named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    """Run DuckDB SQL with the folder's tables registered as views."""
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _normal(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(_normal(v) for v in row) for row in rows)


def assert_same_rows(actual_rows, expected_rows) -> None:
    """Compare two results as multisets of rows, reporting a few differences."""
    actual, expected = as_bag(actual_rows), as_bag(expected_rows)
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
