"""Shared fixtures: one local Spark session and the folder of input tables.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders (and ``odd``, a small copy with nulls and repeats).
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gaugeflow-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def canon(value):
    """A comparable text for one cell: numbers to 6 significant digits, dates as days."""
    if value is None:
        return "~null"
    try:
        import pandas as pd

        if value is pd.NA or value is pd.NaT:
            return "~null"
        if isinstance(value, pd.Timestamp):
            value = value.to_pydatetime()
    except ImportError:
        pass
    if isinstance(value, float):
        if math.isnan(value):
            return "~nan"
        return f"{value:.6g}"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if value.time() == dt.time(0):
            return value.date().isoformat()
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return canon(value.item())
    return str(value)


def canon_rows(rows) -> list[tuple]:
    """Rows as sorted tuples of :func:`canon` cells, for order-free comparison."""
    return sorted(tuple(canon(v) for v in r) for r in rows)


def _close(a: str, b: str) -> bool:
    if a == b:
        return True
    if a.lstrip("-").isdigit() and b.lstrip("-").isdigit():
        return False  # whole numbers are compared exactly
    try:
        x, y = float(a), float(b)
    except ValueError:
        return False
    return math.isclose(x, y, rel_tol=1e-5, abs_tol=1e-6)


def assert_same_rows(actual, expected) -> None:
    """Equal multisets of rows, with numbers equal to about five digits."""
    a, b = canon_rows(actual), canon_rows(expected)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb) and all(_close(x, y) for x, y in zip(ra, rb)), f"{ra} != {rb}"
