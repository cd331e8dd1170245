"""Shared fixtures: one local session for the whole test run and the input tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR. Every run takes a
fresh scratch folder for the session's shared checkpoint folder.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from arrivals_engine.session import RECOMMENDED_CONF

INPUT_TABLES = ("arrivals", "city_demographics", "state_temperatures", "postal_codes")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = SparkSession.builder.master("local[*]").appName("arrivals-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return data_dir("sf0.001")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if hasattr(value, "isoformat") and not isinstance(value, str):
        return str(value)[:10] if len(str(value)) >= 10 else str(value)
    if isinstance(value, (list, tuple)):
        return tuple(_normalise(v) for v in value)
    try:
        import numpy as np

        if isinstance(value, np.ndarray):
            return tuple(_normalise(v) for v in value.tolist())
        if isinstance(value, np.generic):
            return _normalise(value.item())
    except ImportError:
        pass
    return value


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_normalise(v) for v in row) for row in frame.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.columns) == list(expected.columns)
    got, want = rows_of(actual), rows_of(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
