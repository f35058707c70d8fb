"""Validation and normalization of bodies posted to the readings API.

Each submission gets a status and a reason; the first failure wins:

====== ================ ==================================================
status reason           when
====== ================ ==================================================
400    bad_json         null body, not JSON, or not a JSON object
400    missing_field    no ``sensor`` or no ``value`` key
422    unknown_sensor   ``sensor`` is not exactly a catalog name
422    bad_value        ``value`` is null, not numeric or not finite
201    (null)           accepted
====== ================ ==================================================

Numeric strings (trimmed; decimal or exponent form with an optional ``d``
or ``f`` suffix) and booleans (1.0 / 0.0) count as numbers.  Accepted bodies
become readings stamped with the receipt time.  Everything is a column
expression over the body, so validation runs in the scan's tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions import json as J
from gaugeflow.functions.time import timestamp_to_millis

BODY_FIELDS = ["sensor", "value", "unit"]
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?\s*$"
ROUTE_SOURCES = {"/api/v1/readings": "api-v1"}
DEFAULT_SOURCE = "api"


def submitted_value(field: Column) -> Column:
    """The posted ``value`` as a double: numbers, numeric strings and booleans."""
    t = J.json_type(field)
    text = J.string_field(field)
    number_text = F.when(text.rlike(NUMERIC_TEXT), F.regexp_replace(F.trim(text), "[dDfF]$", "").try_cast("double"))
    return (
        F.when(t == "BOOLEAN", J.boolean_field(field).cast("double"))
        .when(t == "STRING", number_text)
        .otherwise(J.double_field(field))
    )


def source_for_route(route: Column) -> Column:
    expr = None
    for path, src in ROUTE_SOURCES.items():
        expr = F.when(route == path, F.lit(src)) if expr is None else expr.when(route == path, F.lit(src))
    return expr.otherwise(F.lit(DEFAULT_SOURCE))


def validate_submissions(submissions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per submission: status, reason and, when accepted, the normalized reading."""
    parsed = J.explode_object(submissions, "body", BODY_FIELDS, flag="_is_object")
    names = catalog.select(F.col("sensor").alias("_cat_sensor"))
    sensor_text = J.string_field(F.col("sensor"))
    rows = parsed.select(
        "submission_id", "route", "received_at", "_is_object",
        F.col("sensor").isNotNull().alias("_has_sensor"),
        F.col("value").isNotNull().alias("_has_value"),
        sensor_text.alias("_sensor"),
        submitted_value(F.col("value")).alias("_value"),
        J.string_field(F.col("unit")).alias("_unit"),
    ).join(names, F.col("_sensor") == F.col("_cat_sensor"), "left")
    v = F.col("_value")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    status = (
        F.when(~F.coalesce(F.col("_is_object"), F.lit(False)), F.lit(400))
        .when(~(F.col("_has_sensor") & F.col("_has_value")), F.lit(400))
        .when(F.col("_cat_sensor").isNull(), F.lit(422))
        .when(~finite, F.lit(422))
        .otherwise(F.lit(201))
    )
    reason = (
        F.when(~F.coalesce(F.col("_is_object"), F.lit(False)), F.lit("bad_json"))
        .when(~(F.col("_has_sensor") & F.col("_has_value")), F.lit("missing_field"))
        .when(F.col("_cat_sensor").isNull(), F.lit("unknown_sensor"))
        .when(~finite, F.lit("bad_value"))
    )
    out = rows.withColumn("status", status).withColumn("reason", reason)
    ok = F.col("status") == 201
    return out.select(
        "submission_id", "status", "reason",
        F.when(ok, F.col("_sensor")).alias("sensor"),
        F.when(ok, v).alias("value"),
        F.when(ok, F.coalesce(F.col("_unit"), F.lit(""))).alias("unit"),
        F.when(ok, timestamp_to_millis(F.col("received_at"))).alias("timestamp"),
        F.when(ok, source_for_route(F.col("route"))).alias("source"),
        F.when(ok, F.lit(False)).alias("anomaly"),
        "route", "received_at",
    )


def rejections_daily(validated: DataFrame) -> DataFrame:
    """Submissions per UTC date, route, status and reason."""
    return validated.groupBy(F.to_date("received_at").alias("dt"), "route", "status", "reason").agg(
        F.count(F.lit(1)).alias("submissions")
    )
