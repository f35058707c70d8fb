"""Readers for the lake zones, with directory columns restored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.functions.text import directory_name
from gaugeflow.sinks.zones import JSON_TIMES, SENSOR_DIR

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("anomaly", T.BooleanType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("is_anomaly", T.BooleanType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("sensor", T.StringType()),
        T.StructField(SENSOR_DIR, T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("raw_json", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("ingestion_ts", T.TimestampType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
    ]
)


def of_sensor(df: DataFrame, sensor: str) -> DataFrame:
    """Rows of one sensor; of a zone cut by sensor, only that sensor's directory is listed and read."""
    rows = df.filter(F.col("sensor") == sensor)
    return in_directory(rows, sensor) if SENSOR_DIR in df.columns else rows


def read_zone(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet",
              sensor: str | None = None, merge_schema: bool = False) -> DataFrame:
    """A zone with its directory columns restored.

    With a ``schema`` the directory values are typed by it rather than
    inferred, so a directory named ``123`` stays text.  ``sensor`` keeps one
    sensor's rows (:func:`of_sensor`).
    """
    reader = spark.read.format(fmt)
    if fmt == "json":
        reader = reader.options(**JSON_TIMES)
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    df = reader.load(path)
    return df if sensor is None else of_sensor(df, sensor)


def read_curated(spark: SparkSession, path: str, sensor: str | None = None, extra: str = "") -> DataFrame:
    """The curated zone as written by :func:`gaugeflow.sinks.zones.write_curated`, with ``extra`` columns of its files."""
    more = T.StructType.fromDDL(extra).fields if extra else []
    return read_zone(spark, path, T.StructType(more + CURATED_SCHEMA.fields), sensor=sensor)


def read_footers(spark: SparkSession, path: str, schema: T.StructType = CURATED_SCHEMA) -> DataFrame:
    """A zone for counting rows: a count, filtered by directory columns at most, reads file footers only.

    Spark can do that with its newer Parquet reader, which this chooses for the returned table alone.
    """
    setting = "spark.sql.sources.useV1SourceList"
    before = spark.conf.get(setting)
    spark.conf.set(setting, ",".join(s for s in before.split(",") if s != "parquet"))
    try:
        return spark.read.schema(schema).parquet(path)
    finally:
        spark.conf.set(setting, before)


def in_directory(df: DataFrame, sensor: str) -> DataFrame:
    """Rows in the directory of one sensor, which holds no other sensor's rows."""
    return df.filter(F.col(SENSOR_DIR) == directory_name(F.lit(sensor)))


def register_zone(df: DataFrame, name: str) -> str:
    """Expose a zone to SQL as a temporary view; returns the view name."""
    df.createOrReplaceTempView(name)
    return name
