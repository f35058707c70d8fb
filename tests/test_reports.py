"""Reports over ten known readings, with the statistics that they must give."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import envelopes, reading, rules
from pyspark.sql import functions as F

from gaugeflow.operators import reports
from gaugeflow.plans.curate import curate

#: sensor, value, epoch milliseconds, the sender's own flag
READINGS = [
    ("humidity", 47.03, 1779151008257, False),
    ("temperature", 32.97, 1779151008464, False),
    ("temperature", 32.41, 1779151008679, False),
    ("humidity", 105.78, 1779151008879, True),
    ("temperature", 19.92, 1779151009095, False),
    ("humidity", 91.42, 1779151009305, False),
    ("pressure", 1025.45, 1779151009512, False),
    ("pressure", 1057.37, 1779151009718, True),
    ("pressure", 989.14, 1779151009929, False),
    ("temperature", 24.35, 1779151010143, False),
]
LIMITS = [
    ("temperature", "C", 15.0, 35.0, None, 35.0),
    ("humidity", "%", 30.0, 95.0, None, 90.0),
    ("pressure", "hPa", 980.0, 1050.0, 990.0, 1030.0),
]


@pytest.fixture
def curated(spark):
    payloads = [reading(sensor, value, ts, anomaly=flag) for sensor, value, ts, flag in READINGS]
    return curate(envelopes(spark, payloads), rules(spark, LIMITS))


def test_global_statistics(curated):
    got = {r["sensor"]: tuple(r)[1:] for r in reports.global_stats(curated).collect()}
    assert got["temperature"] == pytest.approx((27.4125, 19.92, 32.97, 6.3607461564, 0), abs=1e-9)
    assert got["pressure"] == pytest.approx((1023.9866666667, 989.14, 1057.37, 34.1385300406, 66.6666666667), abs=1e-9)
    assert got["humidity"] == pytest.approx((81.41, 47.03, 105.78, 30.6274501061, 66.6666666667), abs=1e-9)


def test_trend_hours_and_alerts(curated):
    assert [tuple(r) for r in reports.daily_trend(curated).collect()] == [(dt.date(2026, 5, 19), pytest.approx(27.4125), 0)]
    assert [tuple(r) for r in reports.top_anomaly_hours(curated).collect()] == [(0, 4)]
    day = dt.date(2026, 5, 19)
    assert [tuple(r) for r in reports.alerts_daily(curated).collect()] == [
        (day, "site-1", "humidity", 2), (day, "site-1", "pressure", 2),
    ]


def test_bias_against_the_other_devices_of_a_city(spark):
    rows = [
        ("a", "co2", 12.0, "2025-03-01 10:00:00", False), ("a", "co2", 14.0, "2025-03-01 11:00:00", False),
        ("b", "co2", 10.0, "2025-03-01 10:00:00", False), ("c", "co2", 4.0, "2025-03-01 12:00:00", False),
        ("c", "co2", 7.0, "2025-03-01 13:00:00", False), ("a", "co2", 20.0, "2025-03-02 10:00:00", False),
        ("b", "co2", 19.0, "2025-03-02 10:00:00", False), ("b", "co2", 900.0, "2025-03-02 10:00:00", True),
        ("a", "co2", 5.0, "2025-03-03 10:00:00", False), ("d", "co2", 1.0, "2025-03-01 10:00:00", False),
        ("x", "co2", 1.0, "2025-03-01 10:00:00", False), ("a", "co2", 5.0, None, False), ("b", "co2", 5.0, None, False),
    ]
    curated = spark.createDataFrame(rows, "source string, sensor string, value double, event_time string, is_anomaly boolean")
    curated = curated.withColumn("event_time", F.col("event_time").cast("timestamp"))
    sites = spark.createDataFrame([("a", "m"), ("b", "m"), ("c", "m"), ("d", "n")], "source string, city string")
    got = {r["source"]: (r["city"], r["days"], round(r["bias"], 9)) for r in reports.peer_bias(curated, sites).collect()}
    # a: 13 against the mean of 10, 4 and 7, then 20 against 19; c: 5.5 against the mean of 12, 14 and 10.
    assert got == {"a": ("m", 2, 3.5), "b": ("m", 2, -0.125), "c": ("m", 1, -6.5)}
