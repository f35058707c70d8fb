"""Readings to message-log records and back.

A record carries the sensor as its UTF-8 key (so one sensor kind stays in
one log partition and in order) and the reading as a UTF-8 JSON object.
Null fields are left out of the JSON, and NaN / Infinity are written as
their tokens, which the reading parser reads back as numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.text import utf8_bytes
from gaugeflow.operators.parse import READING_COLUMNS


def to_records(readings: DataFrame, key: str | None = "sensor", carry=("partition", "offset"),
               fields=tuple(READING_COLUMNS)) -> DataFrame:
    """``key binary, value binary`` per reading, plus the ``carry`` columns."""
    value = utf8_bytes(F.to_json(F.struct(*fields)))
    k = utf8_bytes(F.col(key)) if key else F.lit(None).cast("binary")
    return readings.select(*carry, k.alias("key"), value.alias("value"))
