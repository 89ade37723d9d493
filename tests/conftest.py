"""Shared fixtures: a local Spark session, the test tables and a DuckDB comparison helper."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = (
    "jobs", "employees", "deposits", "loans", "salespeople", "buyers",
    "purchase_orders", "order_details", "employments",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tablekit-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tablekit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        return ("num", float(v))
    if isinstance(v, datetime.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if v is None:
        return ("null", None)
    return ("str", str(v))


def _key(row):
    return tuple((k, "" if v is None else repr(v)) for k, v in row)


def duckdb_rows(sql: str, data_dir: str, tables=TABLES):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(r) for r in res.fetchall()]


def assert_same_rows(spark_df, sql: str, data_dir: str, rel_tol: float = 1e-9):
    """The Spark result and the DuckDB result hold the same rows, as a multiset."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    got = [tuple(r) for r in spark_df.collect()]
    a = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if va[0] == "num" and vb[0] == "num":
                assert math.isclose(va[1], vb[1], rel_tol=rel_tol, abs_tol=1e-9), (ra, rb)
            else:
                assert va == vb, (ra, rb)
