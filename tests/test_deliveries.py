"""Streams over a log that arrives week by week, against plain Python over the same readings."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from gaugeflow.streaming.state import current_state, upsert_latest
from gaugeflow.tables import load

FIVE, TWO = dt.timedelta(minutes=5), dt.timedelta(minutes=2)


def week(time: dt.datetime) -> dt.date:
    return time.date() - dt.timedelta(days=time.weekday())


@pytest.fixture
def root(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


def test_repeated_batches_change_nothing(spark):
    folder = tempfile.mkdtemp(prefix="state-") + "/state"
    batches = [[(None, 1, "a"), ("x", 5, "b")], [("x", 4, "late"), (None, 2, "c"), (None, 2, "c")], [("y", 1, "d")]]
    for i, batch in enumerate(batches):
        rows = spark.createDataFrame(batch, "device string, at int, text string")
        for _ in range(2):
            upsert_latest(rows, i, folder, ["device"], ["at"])
    got = sorted(map(tuple, current_state(spark, folder).select("device", "at", "text", "updates").collect()), key=str)
    assert got == [("x", 5, "b", 1), ("y", 1, "d", 1), (None, 2, "c", 2)]
