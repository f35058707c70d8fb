"""Payload parsing: JSON readings to typed columns, event time and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions import json as J
from gaugeflow.functions.time import calendar_parts, millis_to_timestamp

# The reading schema: field name and JSON type.
READING_FIELDS = {
    "sensor": "string",
    "value": "double",
    "unit": "string",
    "timestamp": "long",
    "source": "string",
    "anomaly": "boolean",
}

READING_COLUMNS = list(READING_FIELDS)


def reading_struct(payload: Column, fields: dict[str, str] | None = None) -> Column:
    """The payload text as a struct of typed reading fields (nulls when malformed)."""
    return J.typed_fields(payload, fields or READING_FIELDS)


def with_event_time(df: DataFrame, millis: str = "timestamp", out: str = "event_time") -> DataFrame:
    """Add ``event_time`` from epoch milliseconds; null when absent or out of range."""
    return df.withColumn(out, millis_to_timestamp(F.col(millis)))


def with_calendar(df: DataFrame, time_col: str = "event_time", hour: bool = True) -> DataFrame:
    """Add UTC ``year, month, day`` and optionally ``hour`` of ``time_col``."""
    return df.withColumns(calendar_parts(F.col(time_col), hour=hour))
