"""Loading the input tables of a data folder: ``<root>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.sources.log import read_envelopes

TABLES = (
    "envelopes", "offset_commits", "submissions", "weather_responses",
    "sites", "keyed_lines", "sensor_rules", "cities",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table; envelopes are read with the log record schema."""
    if name == "envelopes":
        return read_envelopes(spark, table_path(root, name))
    return spark.read.parquet(table_path(root, name))
