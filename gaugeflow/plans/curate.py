"""The curate plan: message-log records to typed, gated, flagged readings.

One function builds the plan for batch and streaming inputs alike.  Its shape
matters at scale:

* parsing, gating and projection are row-level and run before any shuffle;
* the only shuffle is the removal of archive copies on ``(partition,
  offset)``, which carries the parsed columns rather than the raw payload and
  spreads evenly whatever the skew of sensors or sources;
* the rules are small, so Spark broadcasts them and the log is not shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.functions import json as J
from gaugeflow.functions.text import utf8_text
from gaugeflow.operators.flags import flag_band_limits, flag_from_payload, flag_upper_limits
from gaugeflow.operators.parse import READING_COLUMNS, READING_FIELDS, with_calendar
from gaugeflow.operators.quality import DEFAULT_GATE, Gate, apply_gate, rejection_reason
from gaugeflow.functions.time import millis_to_timestamp
from gaugeflow.sources.log import MAIN_TOPIC, of_topic

CURATED_COLUMNS = [
    "sensor", "value", "unit", "timestamp", "source", "anomaly", "event_time",
    "year", "month", "day", "hour", "is_anomaly", "partition", "offset",
]

PARSED_COLUMNS = [
    "partition", "offset", "sensor", "value", "unit", "timestamp", "source", "anomaly",
    "event_time", "year", "month", "day", "hour",
]


def parsed_schema() -> T.StructType:
    """The schema of :func:`parse_topic` rows, for reading a parsed zone back."""
    kinds = {"string": T.StringType(), "double": T.DoubleType(), "long": T.LongType(), "boolean": T.BooleanType()}
    fields = [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
    fields += [T.StructField(n, kinds[k]) for n, k in READING_FIELDS.items()]
    fields += [T.StructField("event_time", T.TimestampType())]
    fields += [T.StructField(n, T.IntegerType()) for n in ("year", "month", "day", "hour")]
    return T.StructType(fields)


def _typed_readings(rows: DataFrame, text: str, fields: dict[str, str], carry: list[str],
                    keep_payload: bool) -> DataFrame:
    exploded = J.explode_typed(rows, text, fields, flag="is_object" if keep_payload else None)
    extra = [text, "is_object"] if keep_payload else []
    out = exploded.select(*carry, *extra, *fields)
    return out.withColumn("event_time", millis_to_timestamp(F.col("timestamp")))


def log_readings(envelopes: DataFrame, topic: str | None = MAIN_TOPIC, fields: dict[str, str] | None = None,
                 keep_payload: bool = False, with_key: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Row-level parse of one topic: log position, record time, typed fields, event time.

    Archive copies are *not* removed here, so callers can filter and project
    first and remove copies on the smallest rows.  With ``keep_payload`` the
    decoded ``payload`` text and an ``is_object`` flag are kept too, with
    ``with_key`` the text of the message ``key``, and any columns named by ``carry``.
    """
    fields = fields or READING_FIELDS
    key = [utf8_text(F.col("key")).alias("key")] if with_key else []
    rows = of_topic(envelopes, topic).select(
        "partition", "offset", F.col("timestamp").alias("record_time"), *carry, *key, utf8_text(F.col("value")).alias("payload")
    )
    return _typed_readings(rows, "payload", fields, rows.columns[:-1], keep_payload)


def raw_rows(envelopes: DataFrame, topic: str | None = MAIN_TOPIC) -> DataFrame:
    """The raw zone's rows: untouched payload text, log position and ingestion time."""
    return of_topic(envelopes, topic).select(
        utf8_text(F.col("value")).alias("raw_json"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("ingestion_ts"),
    )


def text_readings(raw: DataFrame, payload: str = "raw_json", fields: dict[str, str] | None = None) -> DataFrame:
    """Row-level parse of already-decoded payload text (the raw zone's rows)."""
    fields = fields or READING_FIELDS
    rows = raw.select(
        F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"),
        F.col("ingestion_ts").alias("record_time"),
        F.col(payload).alias("payload"),
    )
    return _typed_readings(rows, "payload", fields, ["partition", "offset", "record_time"], False)


def drop_copies(df: DataFrame, streaming_keys: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Remove archive copies of records.

    Copies of a record are equal rows and every column here is a function of
    the record, so a hash ``distinct`` over the projected columns removes
    exactly the copies; it needs no sort and pre-aggregates before the
    shuffle.  A stream keeps one state entry per record key instead.
    """
    if df.isStreaming:
        return df.dropDuplicates(list(streaming_keys))
    return df.distinct()


def parse_topic(envelopes: DataFrame, topic: str = MAIN_TOPIC) -> DataFrame:
    """Every distinct record of a topic parsed, tombstones and malformed ones included."""
    rows = log_readings(envelopes, topic).drop("record_time")
    return with_calendar(drop_copies(rows)).select(*PARSED_COLUMNS)


def curate_rows(readings: DataFrame, rules: DataFrame | None, gate: Gate = DEFAULT_GATE, flag: str = "band",
                dedupe: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Gate, remove copies, flag and add calendar parts to parsed readings.

    ``flag`` is ``band`` (rules table limits), ``upper`` (the upper-limit
    preset) or ``payload`` (the sender's own flag).
    """
    kept = apply_gate(readings, gate).select(*READING_COLUMNS, "event_time", "partition", "offset", *keep)
    if dedupe:
        kept = drop_copies(kept)
    if flag == "band":
        flagged = flag_band_limits(kept, rules)
    elif flag == "upper":
        flagged = flag_upper_limits(kept)
    elif flag == "payload":
        flagged = flag_from_payload(kept)
    else:
        raise ValueError(f"unknown flag rule {flag!r}")
    return with_calendar(flagged).select(*CURATED_COLUMNS, *keep)


def curate(envelopes: DataFrame, rules: DataFrame, topic: str = MAIN_TOPIC, gate: Gate = DEFAULT_GATE,
           flag: str = "band", with_record_time: bool = False, dedupe: bool = True) -> DataFrame:
    """The default curated zone rows from message-log records.

    Keeps readings with sensor, value and event time whose value lies in
    ``[-100, 2000]``, flags them against the rules' alert limits and adds UTC
    calendar parts.  One row per kept record.
    """
    keep = ("record_time",) if with_record_time else ()
    return curate_rows(log_readings(envelopes, topic), rules, gate=gate, flag=flag, dedupe=dedupe, keep=keep)


def quarantine(envelopes: DataFrame, topic: str = MAIN_TOPIC, gate: Gate = DEFAULT_GATE) -> DataFrame:
    """Every distinct record that curation rejects, with the first reason it fails."""
    rows = log_readings(envelopes, topic, keep_payload=True)
    reason = rejection_reason(F.col("payload"), F.col("is_object"), gate)
    rejected = rows.select(
        "partition", "offset", reason.alias("reason"), F.col("payload").alias("raw_json"), "record_time"
    ).filter(F.col("reason").isNotNull())
    return drop_copies(rejected)
