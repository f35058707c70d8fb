"""Strict JSON fields: JSON types are respected and only one object per text is accepted."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gaugeflow.functions import json as J

SCHEMA = {"sensor": "string", "value": "double", "timestamp": "long", "anomaly": "boolean"}

# Made-up payloads, several of them deliberately malformed.
CASES = [
    ('{"sensor": "t", "value": 1.5, "timestamp": 7, "anomaly": true}', ("t", 1.5, 7, True)),
    ('{"sensor": "t", "value": "1.5"}', ("t", None, None, None)),
    ('{"sensor": 5, "value": 2}', (None, 2.0, None, None)),
    ('{"sensor": "t", "value": 1} trailing', (None, None, None, None)),
    ('[{"sensor": "t"}]', (None, None, None, None)),
    ('not json', (None, None, None, None)),
    ("", (None, None, None, None)),
    ('{"value": null, "timestamp": 1.5}', (None, None, None, None)),
    ('  {"timestamp": 12, "anomaly": "true"}  ', (None, None, 12, None)),
    ('{"sensor": "t"}{"sensor": "u"}', (None, None, None, None)),
]


def test_typed_fields_respect_json_types(spark):
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(CASES)], "id int, payload string")
    parsed = df.select("id", J.typed_fields(F.col("payload"), SCHEMA).alias("r")).select("id", "r.*")
    got = {r["id"]: tuple(r[n] for n in SCHEMA) for r in parsed.collect()}
    for i, (text, expected) in enumerate(CASES):
        assert got[i] == expected, text


# Made-up payloads that Spark's own reader takes for something else.
DOUBTFUL = [
    '{"sensor": true, "value": "NaN"}', '{"sensor": "true", "value": NaN}', '{"sensor": "5", "value": -0.0}',
    '{"sensor": {"a": 1}, "value": 0}', '{"sensor": "[x", "value": -Infinity}', '{"value": 5, "value": "x"}',
    '{"sensor": "t"}],"objects":[{"sensor": "u"}', '{"sensor": "t", "timestamp": 9223372036854775808}', None,
]


def test_exploded_fields_equal_those_typed_from_variants(spark):
    texts = [text for text, _ in CASES] + DOUBTFUL
    df = spark.createDataFrame(list(enumerate(texts)), "id int, payload string")
    parsed = J.typed_fields(F.col("payload"), SCHEMA)
    strict = df.select("id", J.parse_object(F.col("payload"), SCHEMA).isNotNull().alias("ok"), *(parsed[n].alias(n) for n in SCHEMA))
    fast = J.explode_typed(df, "payload", SCHEMA, flag="ok").drop("payload")
    assert sorted(map(repr, fast.collect())) == sorted(map(repr, strict.collect()))


def test_nan_is_a_number(spark):
    df = spark.createDataFrame([('{"value": NaN}',)], "payload string")
    (row,) = df.select(J.typed_fields(F.col("payload"), {"value": "double"}).alias("r")).collect()
    assert row.r.value != row.r.value


def test_explode_object_parses_once_and_flags_objects(spark):
    df = spark.createDataFrame([("{\"a\": 1}",), ("x",), (None,)], "t string")
    out = J.explode_object(df, "t", ["a"], flag="ok").select("t", "ok", J.long_field(F.col("a")).alias("a"))
    rows = {r.t: (r.ok, r.a) for r in out.collect()}
    assert rows['{"a": 1}'] == (True, 1)
    assert rows["x"] == (False, None)
    assert rows[None][1] is None


@pytest.mark.parametrize("text,absent,null", [('{"a": null}', False, True), ("{}", True, False)])
def test_absent_and_null_differ(spark, text, absent, null):
    df = spark.createDataFrame([(text,)], "t string")
    field = J.parse_object(F.col("t"), ["a"]).getField("a")
    (row,) = df.select(J.is_absent(field).alias("absent"), J.is_json_null(field).alias("null")).collect()
    assert row.absent == absent
    assert bool(row.null) == null
