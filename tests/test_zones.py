"""Sensor texts as zone directories, and agreement between the zones; readings are made up for the tests."""

from __future__ import annotations

import collections
import os
import tempfile

import pytest
from helpers import envelopes, reading, rules

from gaugeflow.functions.text import directory_name
from gaugeflow.operators import reports
from gaugeflow.plans import curate as C
from gaugeflow.plans import jobs
from gaugeflow.sinks.zones import write_curated
from gaugeflow.sources.zones import read_curated

SENSORS = ["temperature", "", "a", "a ", " a", "A", "ä", "x" * 300, "x" * 299 + "y", "a/b=c", "%61", "~", "123", "__HIVE_DEFAULT_PARTITION__", "🌡" * 40]


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="zones-")


@pytest.fixture(scope="module")
def log(spark):
    return envelopes(spark, [reading(sensor=s, value=float(i)) for i, s in enumerate(SENSORS)])


def test_directory_names_tell_texts_apart(spark):
    texts = spark.createDataFrame([(s,) for s in [*SENSORS, None]], "s string")
    names = [r[0] for r in texts.select(directory_name(texts["s"])).collect()]
    assert names[0] == "temperature" and names[-1] is None
    assert len(set(names)) == len(names) and max(map(len, names[:-1])) <= 100


def test_curated_zone_returns_every_sensor_as_written(spark, log, folder):
    write_curated(C.curate(log, rules(spark)), f"{folder}/zone")
    assert sorted(r["sensor"] for r in read_curated(spark, f"{folder}/zone").collect()) == sorted(SENSORS)
    for sensor in SENSORS:
        assert [r["sensor"] for r in read_curated(spark, f"{folder}/zone", sensor=sensor).collect()] == [sensor]
        assert reports.count_readings(read_curated(spark, f"{folder}/zone"), sensor).first()[1:] == (len(SENSORS), 1)


def test_equal_submissions_each_reach_the_lake(spark, folder):
    # Made-up bodies: one is posted twice in the same millisecond, one is out of range, one is refused.
    body = '{"sensor": "temperature", "value": 40}'
    bodies = [body, body, '{"sensor": "temperature", "value": 5000}', '{"sensor": "lux", "value": 1}']
    subs = spark.createDataFrame([(i, b, "/readings") for i, b in enumerate(bodies)], "submission_id long, body string, route string")
    subs.selectExpr("*", "timestamp'2025-03-01 10:00:00.123456' AS received_at").write.parquet(f"{folder}/submissions.parquet")
    rules(spark).write.parquet(f"{folder}/sensor_rules.parquet")
    got = jobs.api_submissions_to_lake(spark, folder).collect()
    assert [(r["key_text"], r["value"], r["source"], r["anomaly"], r["is_anomaly"], r["event_time"].microsecond) for r in got] == [
        ("temperature", 40.0, "api", False, True, 123_000)] * 2
