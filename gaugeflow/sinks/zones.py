"""Writers for the lake zones and reports.

Every writer targets a directory chosen by the caller.  Partitioned writes
ask Spark to *rebalance* on the directory columns first: adaptive execution
then splits a hot directory (one busy sensor-day) across several tasks and
merges small ones, so file sizes stay near the advisory partition size
whatever the skew, instead of one task per directory or one file per task
per directory.

Sensor texts come from payloads, so they can be empty, very long or differ only in
white space.  The files keep them as they are, and zones are cut by ``sensor_dir``, a
directory name made from the text (:func:`gaugeflow.functions.text.directory_name`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.text import directory_name

# Spark's JSON writer keeps milliseconds unless told otherwise; record times have microseconds.
JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
SENSOR_DIR = "sensor_dir"
CURATED_PARTITIONS = (SENSOR_DIR, "year", "month", "day")
HOURLY_PARTITIONS = ("year", "month", "day", "hour")
DAILY_ROLLUP_PARTITIONS = (SENSOR_DIR, "year", "month")


def with_directories(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``df`` with the ``sensor_dir`` column if it is to be partitioned by it."""
    if SENSOR_DIR not in partition_by or SENSOR_DIR in df.columns:
        return df
    return df.withColumn(SENSOR_DIR, directory_name(F.col("sensor")))


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``df`` rebalanced on its directory columns before a partitioned write."""
    return df.hint("rebalance", *partition_by) if partition_by else df.hint("rebalance")


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists",
                  dynamic_overwrite: bool = False) -> None:
    """Write ``df`` as Snappy Parquet, partitioned by ``partition_by``.

    ``mode`` defaults to refusing an existing path.  With
    ``dynamic_overwrite`` only the directories present in ``df`` are
    replaced and all others are left untouched.
    """
    rows = with_directories(df, partition_by)
    w = rebalanced(rows, partition_by).write.mode(mode).option("compression", "snappy")
    if dynamic_overwrite:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_json(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write ``df`` as JSON lines, partitioned by ``partition_by``."""
    w = rebalanced(df, partition_by).write.mode(mode).options(**JSON_TIMES)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)


def write_curated(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """The curated zone: Parquet by sensor and event year / month / day."""
    write_parquet(df, path, CURATED_PARTITIONS, mode)


def write_daily(df: DataFrame, path: str) -> None:
    """Replace the whole daily rollup table, by sensor / year / month.

    A rerun with the same input leaves the same table.
    """
    write_parquet(df, path, DAILY_ROLLUP_PARTITIONS, mode="overwrite")


def write_report(df: DataFrame, path: str, single_file: bool = True) -> None:
    """A CSV report with a header row; texts keep white space at their ends.

    Reports are small aggregates, so by default they are written as one
    file; pass ``single_file=False`` for a large one.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(
        header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(path)
