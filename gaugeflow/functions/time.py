"""Epoch and calendar helpers.  Calendar parts assume a UTC session."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z,
# the range a Spark timestamp can hold.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; null when absent or out of range."""
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))


def timestamp_to_millis(ts: Column) -> Column:
    """A timestamp to epoch milliseconds, truncating sub-millisecond digits."""
    return F.unix_millis(ts)


def calendar_parts(ts: Column, hour: bool = True) -> dict[str, Column]:
    """UTC ``year, month, day`` (and ``hour``) columns of ``ts``."""
    parts = {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
    }
    if hour:
        parts["hour"] = F.hour(ts)
    return parts


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, microseconds kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def day_predicate(ts_start, ts_end) -> Column:
    """A ``make_date(year, month, day)`` range that covers ``[start, end)``.

    A filter on event time alone cannot prune calendar directories; this
    derived predicate on the directory columns can, and it never excludes a
    row that the time filter keeps.  ``ts_end`` may be None for no upper bound.
    """
    d = F.make_date(F.col("year"), F.col("month"), F.col("day"))
    cond = d >= F.to_date(F.lit(ts_start))
    if ts_end is not None:
        # The end is exclusive, so the last day needed is the day of (end - 1us).
        cond = cond & (d <= F.to_date(F.lit(ts_end) - F.expr("INTERVAL 1 MICROSECOND")))
    return cond
