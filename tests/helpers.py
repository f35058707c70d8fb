"""Builders of small input tables for the tests.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.sources.log import ENVELOPE_SCHEMA, MAIN_TOPIC

T0 = dt.datetime(2025, 3, 10, 12, 0, tzinfo=dt.timezone.utc)
T0_MS = int(T0.timestamp() * 1000)


def envelopes(spark: SparkSession, payloads, topic: str = MAIN_TOPIC, partition: int = 0,
              key: str | None = None) -> DataFrame:
    """Records at offsets 0, 1, ... of one partition; ``payloads`` are text or ``(offset, text)``."""
    rows = []
    for i, p in enumerate(payloads):
        offset, text = p if isinstance(p, tuple) else (i, p)
        value = None if text is None else text.encode("utf-8")
        rows.append((key.encode() if key else None, value, topic, partition, offset,
                     T0 + dt.timedelta(seconds=offset), 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def reading(sensor="temperature", value=20.0, ts=T0_MS, unit="C", source="site-1", anomaly=False) -> str:
    """One reading payload as JSON text, with fields given as Python values (None gives JSON null)."""
    import json

    body = {"sensor": sensor, "value": value, "unit": unit, "timestamp": ts, "source": source, "anomaly": anomaly}
    return json.dumps(body)


def rules(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows or [("temperature", "C", -20.0, 45.0, 0.0, 35.0), ("humidity", "%", 0.0, 100.0, None, 90.0)]
    schema = ("sensor string, unit string, nominal_low double, nominal_high double, "
              "low_limit double, high_limit double")
    return spark.createDataFrame(rows, schema)
