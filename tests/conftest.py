"""Shared fixtures: one local Spark session, table folders and DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLE_NAMES = [
    "api_responses",
    "pr_list",
    "pr_details",
    "pr_files",
    "pr_reviews",
    "contributors",
    "pr_info",
    "pr_features",
    "author_features",
    "pr_comment_info",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("mergewise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_rows, duck_rows, rel=1e-6):
    """Order-insensitive comparison with a float tolerance."""
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-6), (ra, rb)
            elif isinstance(y, float) and isinstance(x, (int,)):
                assert math.isclose(float(x), y, rel_tol=rel, abs_tol=1e-6), (ra, rb)
            else:
                assert x == y, (ra, rb)
