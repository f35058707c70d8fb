"""Producer retries and corrected readings.

Both are "one row per identity" reductions with ``min_by`` / ``max_by`` over
a struct ordering, so they are plain hash aggregations with map-side
combining: a reading sent many times is reduced in each task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.windows import in_windows, window_stats
from gaugeflow.sinks.zones import write_parquet

PAYLOAD_IDENTITY = ["sensor", "value", "unit", "timestamp", "source", "anomaly"]
READING_IDENTITY = ["sensor", "source", "timestamp"]


def drop_retries(curated: DataFrame, columns) -> DataFrame:
    """One row per equal payload: the first delivered (record time, partition, offset).

    Grouping treats nulls as equal.  ``copies`` is the size of the group.
    ``curated`` needs ``record_time``.
    """
    first = F.min_by(F.struct(*columns), F.struct("record_time", "partition", "offset"))
    agg = curated.groupBy(*PAYLOAD_IDENTITY).agg(first.alias("_r"), F.count(F.lit(1)).alias("copies"))
    return agg.select(*[F.col("_r")[c].alias(c) for c in columns], "copies")


def latest_versions(curated: DataFrame, columns) -> DataFrame:
    """One row per (sensor, source, timestamp): the version with the greatest record time.

    Ties go to the greater partition and then offset.  ``versions`` counts
    the rows of the identity.  ``curated`` needs ``record_time``.
    """
    last = F.max_by(F.struct(*columns), F.struct("record_time", "partition", "offset"))
    agg = curated.groupBy(*READING_IDENTITY).agg(last.alias("_r"), F.count(F.lit(1)).alias("versions"))
    rest = [c for c in columns if c not in READING_IDENTITY]
    return agg.select(*READING_IDENTITY, *[F.col("_r")[c].alias(c) for c in rest], "versions")


def correct_windows(spark: SparkSession, table: str, latest: DataFrame, changes: str) -> DataFrame:
    """Bring a written window table up to date with the latest versions of its readings.

    ``table`` has window statistics in directories by date ``dt``; ``latest`` comes from
    :func:`latest_versions`.  Windows with a corrected reading are written to ``changes`` with their
    statistics before and after, which are returned, and the days they lie in are replaced.
    Running it again leaves the table as it is.
    """
    key, stats = ["window_start", "sensor"], ["window_end", "avg_value", "min_value", "max_value", "obs_count", "anomaly_count"]
    timed = in_windows(latest)
    touched = timed.filter(F.col("versions") > 1).select("window", F.col("sensor")).distinct()
    after = window_stats(timed.join(touched, ["window", "sensor"], "left_semi"), null_when_unflagged=False)
    before = spark.read.parquet(table)
    fresh = after.select(*key, F.struct(*stats).alias("after"))
    before.select(*key, "dt", F.struct(*stats).alias("before")).join(fresh, key).write.parquet(f"{changes}/windows")
    changed = spark.read.parquet(f"{changes}/windows")
    days = before.join(changed.select("dt").distinct(), "dt", "left_semi").join(changed.select(*key, "after"), key, "left")
    days.select(*key, *(F.when(F.col("after").isNull(), F.col(c)).otherwise(F.col("after")[c]).alias(c) for c in stats), "dt").write.parquet(f"{changes}/days")
    write_parquet(spark.read.parquet(f"{changes}/days"), table, ["dt"], mode="overwrite", dynamic_overwrite=True)
    shown = {"obs": "obs_count", "avg": "avg_value", "anomalies": "anomaly_count"}
    return changed.select(*key, *(F.col(when)[c].alias(f"{name}_{when}") for name, c in shown.items() for when in ("before", "after")))
