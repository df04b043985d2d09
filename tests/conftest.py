"""Shared fixtures: one local Spark session and the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("trips_zone", "trips_gps", "deliveries", "zone_lookup")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    state = tempfile.mkdtemp(prefix="taxilake-test-")
    session = (SparkSession.builder.master("local[8]")
               .appName("taxilake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(state, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir(scale), f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    df = df[list(columns)].astype(object).where(pd.notna(df[list(columns)]), None)
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "to_pydatetime") or hasattr(b, "to_pydatetime"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df, sql: str, scale: str, columns=None):
    """The Spark result and the DuckDB result hold the same rows (floats within tolerance)."""
    got = spark_df.toPandas()
    want = duck(scale).execute(sql).df()
    columns = list(columns or got.columns)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g, w = _rows(got, columns), _rows(want, columns)
    for i, (rg, rw) in enumerate(zip(g, w)):
        assert all(_close(x, y) for x, y in zip(rg, rw)), f"row {i}: {rg} != {rw}"
