"""Anomaly flags: catalog band limits, the upper-limit preset and the sender's flag.

Rules are data: a sensor's alert limits come from the rules table, so adding a
sensor kind needs no code change.  Comparisons are strict, a null limit never
fires, and a NaN value exceeds any high limit (Spark orders NaN above every
number).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# The upper-limit preset: only temperature above 35 and humidity above 90.
UPPER_LIMIT_PRESET = [("temperature", None, 35.0), ("humidity", None, 90.0)]


def preset_rules(spark: SparkSession, rows=UPPER_LIMIT_PRESET) -> DataFrame:
    """A small rules table ``sensor, low_limit, high_limit`` from literal rows."""
    return spark.createDataFrame(rows, "sensor string, low_limit double, high_limit double")


def _limits(rules: DataFrame) -> DataFrame:
    return (
        rules.select(
            F.col("sensor").alias("_rule_sensor"),
            F.col("low_limit").alias("_low"),
            F.col("high_limit").alias("_high"),
        )
    )


def flag_band_limits(df: DataFrame, rules: DataFrame, out: str = "is_anomaly") -> DataFrame:
    """Flag rows outside their sensor's ``[low_limit, high_limit]`` band.

    Sensors match the rules exactly (case and spaces matter).  An unknown
    sensor is false; a null sensor keeps a null flag.  Rows are never removed.
    """
    joined = df.join(_limits(rules), F.col("sensor") == F.col("_rule_sensor"), "left")
    fires = F.coalesce(F.col("value") < F.col("_low"), F.lit(False)) | F.coalesce(
        F.col("value") > F.col("_high"), F.lit(False)
    )
    flag = F.when(F.col("sensor").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.col("_rule_sensor").isNotNull() & fires
    )
    return joined.withColumn(out, flag).drop("_rule_sensor", "_low", "_high")


def flag_upper_limits(df: DataFrame, out: str = "is_anomaly") -> DataFrame:
    """The upper-limit preset: temperature > 35 or humidity > 90, else false."""
    v = F.col("value")
    s = F.col("sensor")
    flag = ((s == "temperature") & (v > 35.0)) | ((s == "humidity") & (v > 90.0))
    return df.withColumn(out, F.coalesce(flag, F.lit(False)))


def flag_from_payload(df: DataFrame, out: str = "is_anomaly") -> DataFrame:
    """Trust the sender: the flag is the payload's ``anomaly`` (null when absent)."""
    return df.withColumn(out, F.col("anomaly"))
