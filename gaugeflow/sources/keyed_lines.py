"""Console-captured keyed records: ``<key>:<json>`` text lines.

The line is split at its *first* colon, so colons inside the JSON (ISO
times) stay in the JSON part.  A line without a colon is all key and has
no JSON part; an empty key stays an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions import json as J

EVENT_FIELDS = {"event": "string", "ts": "string", "item": "string", "amount": "long"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file as ``line_id, line`` (line ids in file order)."""
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))


def parse_keyed_lines(lines: DataFrame, sep: str = ":") -> DataFrame:
    """Key and typed event fields per line; wrong JSON types and non-objects give nulls."""
    at = F.instr(F.col("line"), sep)
    split = lines.select(
        "line_id",
        F.when(at > 0, F.substring(F.col("line"), F.lit(1), at - 1)).otherwise(F.col("line")).alias("key"),
        F.when(at > 0, F.expr(f"substr(line, instr(line, '{sep}') + {len(sep)})")).alias("_json"),
    )
    parsed = J.explode_object(split, "_json", EVENT_FIELDS)
    return parsed.select(
        "line_id", "key",
        J.string_field(F.col("event")).alias("event"),
        J.string_field(F.col("ts")).try_cast("timestamp").alias("ts"),
        J.string_field(F.col("item")).alias("item"),
        J.long_field(F.col("amount")).alias("amount"),
    )
