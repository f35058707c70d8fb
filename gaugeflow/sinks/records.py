"""Publishing records to the message log.

A target is either a Kafka topic (through Spark's Kafka sink, with the
producer waiting for all in-sync replicas and retrying) or a folder of
Parquet files of keys and values.
Spark's Kafka sink does not return per-record offsets; read them back with
a replay of the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.max.in.flight.requests.per.connection": "1",
    "kafka.enable.idempotence": "true",
}


def kafka_write_options(bootstrap_servers: str, topic: str, **extra: str) -> dict[str, str]:
    """Options for Spark's Kafka sink: acknowledged by all replicas, ordered retries."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, **PRODUCER_OPTIONS, **extra}


def write_topic_kafka(records: DataFrame, bootstrap_servers: str, topic: str, **extra: str) -> None:
    """Publish ``key, value`` records to a Kafka topic."""
    records.select("key", "value").write.format("kafka").options(
        **kafka_write_options(bootstrap_servers, topic, **extra)
    ).save()


def publish(records: DataFrame, target: str, topic: str, **extra: str) -> None:
    """Publish ``key, value`` records to ``topic`` of ``target``.

    ``target`` is a Kafka bootstrap list (``host:port,...``) or a folder, to which the
    records are appended as Parquet for a later load.
    """
    if "/" in target:
        records.select("key", "value").write.mode("append").parquet(f"{target.rstrip('/')}/topic={topic}")
    else:
        write_topic_kafka(records, target, topic, **extra)
