"""Curation on hand-built records, against a plain Python statement of the rules."""

from __future__ import annotations

import json
import math

from helpers import T0_MS, envelopes, reading, rules

from gaugeflow.operators.flags import flag_band_limits, flag_upper_limits
from gaugeflow.plans import curate as C

# Made-up records: good readings, archive copies and rows that must be rejected.
PAYLOADS = [
    reading(value=20.0),
    reading(value=40.0),                        # above the temperature high limit
    reading(value=-5.0, ts=T0_MS + 1),          # below the low limit
    reading(sensor="humidity", value=95.0),     # above 90, humidity has no low limit
    reading(sensor="Temperature", value=99.0),  # not in the rules: never flagged
    reading(value=2000.0),                      # upper edge of the plausible range is kept
    reading(value=2000.5),                      # out of range
    reading(value=float("nan")),                # NaN fails the range
    reading(sensor=None),                       # no sensor
    reading(ts=None),                           # no event time
    '{"sensor": "temperature", "value": "20"}',  # quoted number
    "garbage",
    None,                                       # tombstone
]


def expected_rows():
    rule = {"temperature": (0.0, 35.0), "humidity": (None, 90.0)}
    out = []
    for offset, text in enumerate(PAYLOADS):
        try:
            body = json.loads(text)
        except (TypeError, ValueError):
            continue
        sensor, value, ts = body.get("sensor"), body.get("value"), body.get("timestamp")
        if not isinstance(sensor, str) or not isinstance(value, float | int) or isinstance(value, bool):
            continue
        if not isinstance(ts, int) or math.isnan(value) or not -100 <= value <= 2000:
            continue
        low, high = rule.get(sensor, (None, None))
        flag = (low is not None and value < low) or (high is not None and value > high)
        out.append((offset, sensor, float(value), flag))
    return sorted(out)


def test_curate_matches_plain_rules(spark):
    env = envelopes(spark, PAYLOADS)
    copies = env.unionByName(env.filter("offset % 2 = 0"))
    got = C.curate(copies, rules(spark)).select("offset", "sensor", "value", "is_anomaly")
    assert sorted(tuple(r) for r in got.collect()) == expected_rows()


def test_calendar_parts_are_utc(spark):
    env = envelopes(spark, [reading(ts=T0_MS)])
    (row,) = C.curate(env, rules(spark)).collect()
    assert (row.year, row.month, row.day, row.hour) == (2025, 3, 10, 12)


def test_quarantine_is_the_complement_of_curation(spark):
    env = envelopes(spark, PAYLOADS)
    kept = {r.offset for r in C.curate(env, rules(spark)).collect()}
    rejected = {r.offset: r.reason for r in C.quarantine(env).collect()}
    assert kept.isdisjoint(rejected)
    assert kept | set(rejected) == set(range(len(PAYLOADS)))
    assert all(reason for reason in rejected.values())


def test_band_flag_null_sensor_stays_null(spark):
    df = spark.createDataFrame([(None, 50.0), ("unknown", 50.0), ("temperature", 36.0)], "sensor string, value double")
    got = {r.sensor: r.is_anomaly for r in flag_band_limits(df, rules(spark)).collect()}
    assert got == {None: None, "unknown": False, "temperature": True}


def test_upper_preset_ignores_other_kinds(spark):
    df = spark.createDataFrame(
        [("temperature", 35.0), ("temperature", 35.1), ("humidity", 90.5), ("pressure", 5000.0)],
        "sensor string, value double",
    )
    got = sorted((r.sensor, r.value, r.is_anomaly) for r in flag_upper_limits(df).collect())
    assert got == [("humidity", 90.5, True), ("pressure", 5000.0, False),
                   ("temperature", 35.0, False), ("temperature", 35.1, True)]


def test_legacy_topic_parses_without_source_and_flag(spark):
    # Made-up legacy record: the older payload shape has no source or anomaly field.
    legacy = '{"sensor": "pressure", "value": 1013.2, "unit": "hPa", "timestamp": %d}' % T0_MS
    env = envelopes(spark, [legacy], topic="telemetry.legacy")
    (row,) = C.parse_topic(env.unionByName(env), "telemetry.legacy").collect()
    assert (row.sensor, row.value, row.source, row.anomaly) == ("pressure", 1013.2, None, None)


def test_latest_version_wins_per_reading(spark):
    from gaugeflow.operators.corrections import latest_versions

    cols = ["sensor", "source", "timestamp", "value"]
    rows = spark.createDataFrame(
        [("t", "s", 1, 10.0, 1, 0, 5), ("t", "s", 1, 11.0, 2, 0, 6), ("t", "s", 1, 12.0, 2, 1, 2),
         ("t", "s", 2, 20.0, 1, 0, 7), ("t", None, 2, 30.0, 1, 0, 8)],
        "sensor string, source string, timestamp long, value double, record_time long, partition int, offset long",
    )
    got = sorted((r.source or "", r.timestamp, r.value, r.versions) for r in latest_versions(rows, cols).collect())
    assert got == [("", 2, 30.0, 1), ("s", 1, 12.0, 3), ("s", 2, 20.0, 1)]
