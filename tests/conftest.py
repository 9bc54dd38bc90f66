"""Shared fixtures: one local Spark session, the test tables, and a DuckDB twin of them."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("sdp_log_lines", "sdp_messages", "log_field_specs", "published_report", "published_summary")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    # Python workers import the library from the same folder as the tests.
    os.environ["PYTHONPATH"] = os.pathsep.join(
        [os.path.dirname(os.path.dirname(os.path.abspath(__file__))), *filter(None, [os.environ.get("PYTHONPATH")])])
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("loglake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="loglake-ckpt-"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch():
    """A new folder for this test's outputs."""
    return tempfile.mkdtemp(prefix="loglake-test-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.quantize(decimal.Decimal("0.01"))))
    if isinstance(v, float):
        return ("f", round(v, 9) if not math.isnan(v) else "nan")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """The Spark result equals the SQL result as a multiset of rows, columns by position."""
    got = rows_as_multiset(spark_df.collect())
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = rows_as_multiset(res.fetchall())
    assert list(spark_df.columns) == want_cols, (spark_df.columns, want_cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
    return sum(want.values())
