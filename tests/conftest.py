"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import math
import os
import tempfile

import pytest


def tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    """Folder of one scale ('sf0.001', 'sf0.01', 'sf0.1' or 'odd')."""
    return os.path.join(tables_root(), scale)


@pytest.fixture(scope="session")
def spark():
    from procura.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, app="procura-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def assert_same_rows(actual_rows, expected_rows, rel=1e-9):
    """Multiset equality of two row lists, floats compared to a relative tolerance."""
    a = sorted((tuple(_norm(x) for x in r) for r in actual_rows), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected_rows), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), (ra, re_)
            else:
                assert x == y, (ra, re_)


def duckdb_rows(sql: str, folder: str, tables=None):
    import duckdb

    con = duckdb.connect()
    names = tables or [
        "purchase_orders",
        "po_updates",
        "supplier_master",
        "invoices",
        "audit_watchlist",
        "category_rules",
        "seasonal_factors",
    ]
    for name in names:
        con.execute(f"create view {name} as select * from read_parquet('{folder}/{name}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return [tuple(float(x) if hasattr(x, "as_integer_ratio") and not isinstance(x, (int, bool, float)) else x for x in r) for r in rows]
