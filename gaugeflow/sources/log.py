"""Message-log records ("envelopes") as batch or streaming DataFrames.

An envelope has Spark's Kafka source schema: ``key binary, value binary,
topic string, partition int, offset long, timestamp timestamp,
timestampType int``.  Everything after the source works the same whether the
records come from Kafka or from an archive of envelope files, so the archive
doubles as a replayable copy of the log.

A record is identified by ``(topic, partition, offset)``; an archive may hold
the same record twice, and rows equal in those three columns are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.config import SCAN_PARTITIONS
from gaugeflow.functions.text import utf8_text

MAIN_TOPIC = "telemetry.readings"
LEGACY_TOPIC = "telemetry.legacy"

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

RECORD_ID = ["topic", "partition", "offset"]


def read_envelopes(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """An archive of envelopes (Parquet) as a batch DataFrame.

    ``partitions``, or else the session setting ``gaugeflow.scan.partitions``, deals the
    records into that many partitions before they are parsed.  Neither is set by default.
    """
    df = spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
    partitions = partitions or int(spark.conf.get(SCAN_PARTITIONS, None) or 0)
    return df.repartition(partitions) if partitions else df


def read_published(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Records of ``topic`` that :func:`gaugeflow.sinks.records.publish` wrote to a folder.

    They have no log partition.  A record is known by its ``file`` and its ``offset``, the row
    in that file, and its time is that of the file.
    """
    rows = spark.read.schema("key binary, value binary").parquet(f"{folder.rstrip('/')}/topic={topic}")
    return rows.select(
        "key", "value", F.lit(topic).alias("topic"), F.lit(None).cast("int").alias("partition"),
        F.col("_metadata.row_index").alias("offset"), F.col("_metadata.file_modification_time").alias("timestamp"),
        F.lit(0).alias("timestampType"), F.col("_metadata.file_path").alias("file"),
    )


def kafka_options(
    bootstrap_servers: str,
    topics: str | list[str],
    starting_offsets: str = "earliest",
    ending_offsets: str | None = None,
    fail_on_data_loss: bool = True,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source, reading whole topics by subscription."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topics if isinstance(topics, str) else ",".join(topics),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if ending_offsets is not None:
        opts["endingOffsets"] = ending_offsets
    if min_partitions is not None:
        opts["minPartitions"] = str(min_partitions)
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_topic(spark: SparkSession, bootstrap_servers: str, topics, **options) -> DataFrame:
    """Replay every retained record of a topic as a batch, committing nothing."""
    opts = kafka_options(bootstrap_servers, topics, ending_offsets="latest", **options)
    return spark.read.format("kafka").options(**opts).load()


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topics, **options) -> DataFrame:
    """Subscribe to a topic as a stream of envelopes."""
    return spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topics, **options)).load()


def of_topic(envelopes: DataFrame, topic: str | None) -> DataFrame:
    """Records of one topic (all topics when ``topic`` is None); pushed to the scan."""
    return envelopes if topic is None else envelopes.filter(F.col("topic") == topic)


def decode(envelopes: DataFrame) -> DataFrame:
    """Text key and payload with log position and record time.

    The key and payload are decoded as UTF-8 with invalid sequences replaced
    by U+FFFD; a null key or a tombstone stays null.  Nothing is parsed.
    """
    return envelopes.select(
        "topic",
        "partition",
        "offset",
        utf8_text(F.col("key")).alias("key_text"),
        utf8_text(F.col("value")).alias("payload"),
        F.col("timestamp").alias("record_time"),
    )
