"""Shared fixtures: one local Spark session and the test data folder."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
from collections import Counter

import pytest

from deedflow.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="deedflow-test-")
    session = build_session(
        "local[4]",
        app="deedflow-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": scratch, "spark.driver.memory": "4g"},
    )
    yield session
    session.stop()


def normalize(value):
    """Comparable form of a value from Spark or DuckDB."""
    if isinstance(value, decimal.Decimal):
        return round(float(value), 2)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def duckdb_rows(sql: str, data_dir: str, tables) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()
