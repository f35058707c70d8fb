"""Quality gates for readings and the reasons a record is rejected.

The gates are parameters: which fields must be present and which value range
is plausible.  Every gate is a row-level filter, so it runs before any shuffle
and serves batch and streaming alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Gate:
    """Which readings to keep.

    ``required`` columns must be non-null; when ``low``/``high`` are set the
    value must lie in ``[low, high]``, and NaN always fails the range.
    """

    required: tuple[str, ...] = ("sensor", "value", "event_time")
    low: float | None = -100.0
    high: float | None = 2000.0

    def condition(self) -> Column:
        cond = F.lit(True)
        for name in self.required:
            cond = cond & F.col(name).isNotNull()
        if self.low is not None or self.high is not None:
            cond = cond & in_range(F.col("value"), self.low, self.high)
        return cond


DEFAULT_GATE = Gate()
# Streaming ETL: sensor and value only, no range and no event time needed.
SENSOR_AND_VALUE = Gate(required=("sensor", "value"), low=None, high=None)
# Lake ingestion: sensor and value in range; event time may be missing.
LAKE_GATE = Gate(required=("sensor", "value"))
# Integrated platform: only a value is needed.
VALUE_ONLY = Gate(required=("value",), low=None, high=None)


def in_range(value: Column, low: float | None, high: float | None) -> Column:
    """``low <= value <= high`` with NaN failing (either bound may be None)."""
    cond = ~F.isnan(value)
    if low is not None:
        cond = cond & (value >= low)
    if high is not None:
        cond = cond & (value <= high)
    return cond


def apply_gate(df: DataFrame, gate: Gate = DEFAULT_GATE) -> DataFrame:
    """Keep the rows that pass ``gate``."""
    return df.filter(gate.condition())


def drop_incomplete(df: DataFrame, required=("sensor", "value")) -> DataFrame:
    """Keep rows whose ``required`` columns are non-null (NaN counts as present)."""
    return apply_gate(df, Gate(required=tuple(required), low=None, high=None))


def within_range(df: DataFrame, low: float = -100.0, high: float = 2000.0) -> DataFrame:
    """Keep rows whose value lies in ``[low, high]``; NaN fails."""
    return df.filter(in_range(F.col("value"), low, high))


def rejection_reason(payload: Column, is_object: Column, gate: Gate = DEFAULT_GATE) -> Column:
    """The first reason a record fails curation, or null when it passes.

    Checked in order: tombstone, not_object, missing_sensor, missing_value,
    bad_time, out_of_range.
    """
    reason = F.when(payload.isNull(), "tombstone").when(~is_object, "not_object")
    checks = {"sensor": "missing_sensor", "value": "missing_value", "event_time": "bad_time"}
    for name, label in checks.items():
        if name in gate.required:
            reason = reason.when(F.col(name).isNull(), label)
    if gate.low is not None or gate.high is not None:
        reason = reason.when(~in_range(F.col("value"), gate.low, gate.high), "out_of_range")
    return reason
