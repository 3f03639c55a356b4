"""Shared fixtures: one local Spark session, the test tables and a DuckDB comparer."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest

from loadsmith.session import build_session

TABLES = ["trades", "deal_status", "trade_feed", "accounts", "matchcodes", "contracts",
          "positions", "position_changes", "cpty_snapshot", "dim_counterparty",
          "instrument_xml", "load_calendar"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("loadsmith-tests", "local[8]", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    })
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loadsmith-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_dir()}/odd"


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canonical(value):
    if isinstance(value, decimal.Decimal):
        return ("n", value.normalize() if value != 0 else decimal.Decimal(0))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, (int, float)):
        return ("n", decimal.Decimal(repr(round(float(value), 6))).normalize()
                if isinstance(value, float) else decimal.Decimal(value))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None))
    return ("v", value)


def as_multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(canonical(v) for v in row) for row in rows)


def assert_same_rows(df, sql: str, root: str) -> None:
    """The DataFrame holds exactly the rows (as a multiset) that the SQL returns."""
    expected = duck(root).execute(sql).fetchall()
    got = [tuple(r) for r in df.collect()]
    e, g = as_multiset(expected), as_multiset(got)
    missing, extra = e - g, g - e
    assert not missing and not extra, (
        f"{len(missing)} missing, e.g. {list(missing)[:3]}; {len(extra)} extra, e.g. {list(extra)[:3]}")
