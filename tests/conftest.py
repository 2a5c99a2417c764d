"""Shared fixtures: one local Spark session and DuckDB comparison helpers.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from gustline.session import build_session, checkpoint_dir


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8)
    checkpoint_dir(session)
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="gustline-test-")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of the folder registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    return v


def _key(row, digits):
    return repr(tuple(_norm(v, digits) for v in row))


def _close(a, b, digits):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=10.0 ** -digits, abs_tol=1e-12)
    return a == b


def rows_of_spark(df, columns=None, digits=9):
    columns = columns or df.columns
    return sorted((tuple(r[c] for c in columns) for r in df.select(*columns).collect()),
                  key=lambda row: _key(row, digits))


def rows_of_duck(con, sql, columns, digits=9):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(r[i] for i in idx) for r in rel.fetchall()), key=lambda row: _key(row, digits))


def assert_same(df, con, sql, columns=None, digits=9):
    """Same rows in any order; floats equal to ``digits`` significant digits."""
    columns = columns or df.columns
    got = rows_of_spark(df, columns, digits)
    want = rows_of_duck(con, sql, columns, digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert all(_close(a, b, digits) for a, b in zip(g, w)), (g, w)
