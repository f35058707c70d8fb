"""Runs and gaps in per-device series, computed without gathering a series.

A device series (one source and sensor) can hold a large share of all
readings: the busy gateway does.  Ordering a whole series in one window
task would not scale, so series are cut into time buckets (an hour by
default):

1. a window *within* each (series, bucket) marks where runs start and sums
   each run there;
2. only the runs touching a bucket edge can continue into the neighbouring
   bucket, so at most two rows per bucket go to a second window over the
   series, which chains them across buckets.

Both windows are bounded by the bucket size or by the number of buckets,
never by the series length, and the result is exact.  Rows are ordered by
``(event_time, partition, offset)``; the bucket is a function of the event
time, so it never reorders rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = ("event_time", "partition", "offset")


def _bucket(time_col: str, grain: str) -> Column:
    return F.date_trunc(grain, F.col(time_col))


def runs(df: DataFrame, keys: Sequence[str], run_key: Column, order: Sequence[str] = ORDER,
         grain: str = "hour", time_col: str = "event_time") -> DataFrame:
    """Maximal stretches of consecutive rows (per ``keys``) with equal ``run_key``.

    Returns ``keys, run_key, run_start, run_end, readings, min_value,
    max_value`` per run; equality is null-safe.
    """
    keys = list(keys)
    rows = df.select(*keys, *order, "value", run_key.alias("_k"), _bucket(time_col, grain).alias("_b"))
    # 1. runs inside each bucket
    w = Window.partitionBy(*keys, "_b").orderBy(*order)
    starts = ~F.coalesce(F.col("_k").eqNullSafe(F.lag("_k").over(w)), F.lit(False))
    marked = rows.withColumn("_new", starts.cast("int")).withColumn("_seq", F.sum("_new").over(w))
    local = marked.groupBy(*keys, "_b", "_seq").agg(
        F.first("_k").alias("_k"),
        F.min(time_col).alias("run_start"),
        F.max(time_col).alias("run_end"),
        F.count(F.lit(1)).alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    wb = Window.partitionBy(*keys, "_b")
    local = local.withColumn("_last_seq", F.max("_seq").over(wb))
    # 2. chain edge runs across consecutive non-empty buckets
    edge = (F.col("_seq") == 1) | (F.col("_seq") == F.col("_last_seq"))
    inner = local.filter(~edge).drop("_b", "_seq", "_last_seq")
    edges = local.filter(edge)
    we = Window.partitionBy(*keys).orderBy("_b", "_seq")
    continues = (
        (F.col("_seq") == 1)
        & (F.lag("_b").over(we) != F.col("_b"))
        & (F.lag("_seq").over(we) == F.lag("_last_seq").over(we))
        & F.col("_k").eqNullSafe(F.lag("_k").over(we))
    )
    chained = edges.withColumn("_chain", F.sum((~F.coalesce(continues, F.lit(False))).cast("int")).over(we))
    merged = chained.groupBy(*keys, "_chain").agg(
        F.first("_k").alias("_k"),
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        F.sum("readings").alias("readings"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ).drop("_chain")
    return inner.unionByName(merged)


def sustained_faults(curated: DataFrame, min_minutes: float = 30.0, grain: str = "hour") -> DataFrame:
    """Runs of flagged readings per (source, sensor) lasting at least ``min_minutes``."""
    r = runs(curated, ["source", "sensor"], F.col("is_anomaly"), grain=grain)
    span = F.unix_micros("run_end") - F.unix_micros("run_start")
    return r.filter(F.col("_k") & (span >= int(min_minutes * 60_000_000))).select(
        "source", "sensor", "run_start", "run_end", "readings", "min_value", "max_value"
    )


def stuck_values(curated: DataFrame, min_readings: int = 10, grain: str = "hour") -> DataFrame:
    """Runs of at least ``min_readings`` equal consecutive values per (source, sensor)."""
    r = runs(curated, ["source", "sensor"], F.col("value"), grain=grain)
    return r.filter(F.col("readings") >= min_readings).select(
        "source", "sensor", F.col("_k").alias("value"), "run_start", "run_end", "readings"
    )


def reporting_gaps(curated: DataFrame, min_hours: float = 6.0, grain: str = "hour") -> DataFrame:
    """Gaps longer than ``min_hours`` between consecutive event times of a source.

    Two readings in one bucket are at most one bucket apart, so with buckets
    no longer than ``min_hours`` every such gap lies between the last time of
    one non-empty bucket and the first of the next.  Only per-bucket extremes
    (an aggregate) are ordered, never the readings.
    """
    limit_us = int(min_hours * 3600 * 1_000_000)
    per_bucket = (
        curated.filter(F.col("source").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("source", _bucket("event_time", grain).alias("_b"))
        .agg(F.min("event_time").alias("_first"), F.max("event_time").alias("_last"))
    )
    w = Window.partitionBy("source").orderBy("_b")
    nxt = per_bucket.withColumn("gap_end", F.lead("_first").over(w))
    gap_us = F.unix_micros("gap_end") - F.unix_micros("_last")
    return nxt.filter(gap_us > limit_us).select(
        "source", F.col("_last").alias("gap_start"), "gap_end", (gap_us / F.lit(1_000_000.0)).alias("gap_s")
    )
