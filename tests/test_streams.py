"""Streams over several batches agree with plain expectations and with the batch plans."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import uuid

import pytest
from gaugeflow.plans import jobs
from gaugeflow.sinks.zones import write_report
from gaugeflow.sources.log import ENVELOPE_SCHEMA
from gaugeflow.tables import load

START = dt.datetime(2025, 3, 1, 12, 0)


def record(offset: int, minutes: float, value: float, sensor: str = "temperature", micros: int = 0):
    """A log record made up for the test, appended at its event time."""
    when = START + dt.timedelta(minutes=minutes)
    millis = int(when.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    body = {"sensor": sensor, "value": value, "unit": "C", "timestamp": millis, "source": "dev-1", "anomaly": False}
    stamp = when.replace(tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
    return sensor.encode(), json.dumps(body).encode(), "telemetry.readings", 0, offset, stamp, 0


def land(spark, folder: str, rows) -> None:
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="stream-") + f"/{uuid.uuid4().hex}"


def test_report_keeps_white_space(spark, folder):
    write_report(spark.createDataFrame([(" humidity", 1), ("humidity", 2)], "sensor string, n int"), folder)
    assert {r["sensor"] for r in spark.read.csv(folder, header=True).collect()} == {" humidity", "humidity"}


def test_alerts_are_not_repeated(spark, data_dir, folder):
    root = os.path.join(data_dir, "sf0.001")
    assert jobs.alerting_consumer(spark, root, group="new-group", state_dir=folder).count() > 0
    assert jobs.alerting_consumer(spark, root, group="new-group", state_dir=folder).count() == 0
