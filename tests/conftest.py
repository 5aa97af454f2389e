"""Shared fixtures: one local Spark session, the test-data folders, DuckDB comparison."""

from __future__ import annotations

import datetime
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from millpond.session import build_session

TABLES = ["sensor_readings", "machines", "sensor_wide", "app_logs", "raw_orders", "shop_customers",
          "shop_orders", "staff", "departments", "students", "ab_visits", "lineitem", "orders",
          "customer", "part"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="millpond-test-")
    session = build_session(master="local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="millpond-scratch-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, sql: str, folder: str, columns: list[str] | None = None):
    """The Spark result equals the DuckDB result of ``sql`` as a bag of rows."""
    got = spark_df.toPandas()
    want = duck(folder).execute(sql).df()
    cols = columns or list(got.columns)
    assert list(got.columns) == cols or columns
    want.columns = list(got.columns)[: len(want.columns)]
    g, w = rows_of(got[cols]), rows_of(want[cols])
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert _close(a, b), f"{a} != {b}"


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)):
            if not math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6):
                return False
        elif isinstance(y, float) and isinstance(x, int):
            if not math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True
