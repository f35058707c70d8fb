"""Watermark delays, corrected windows and forecasts against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import os
import statistics

import pytest
from gaugeflow.operators.forecast import daily_cycle
from gaugeflow.plans import jobs
from gaugeflow.sinks.zones import write_parquet

FIVE = dt.timedelta(minutes=5)


def window_of(time: dt.datetime) -> dt.datetime:
    return time - (time - dt.datetime(1970, 1, 1)) % FIVE


def test_corrected_windows_before_and_after(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    before, versions = collections.defaultdict(list), collections.defaultdict(list)
    for r in jobs.curated_rows(spark, root, with_record_time=True).collect():
        before[window_of(r["event_time"]), r["sensor"]].append(r)
        versions[r["sensor"], r["source"], r["timestamp"]].append(r)
    after, touched = collections.defaultdict(list), set()
    for rows in versions.values():
        last = max(rows, key=lambda r: (r["record_time"], r["partition"], r["offset"]))
        key = window_of(last["event_time"]), last["sensor"]
        after[key].append(last)
        if len(rows) > 1:
            touched.add(key)
    got = {(r["window_start"], r["sensor"]): r for r in jobs.correct_window_history(spark, root).collect()}
    assert set(got) == touched and touched
    for key, r in got.items():
        for name, rows in (("before", before[key]), ("after", after[key])):
            assert (r[f"obs_{name}"], r[f"anomalies_{name}"]) == (len(rows), sum(x["is_anomaly"] for x in rows))
            assert r[f"avg_{name}"] == pytest.approx(statistics.fmean(x["value"] for x in rows))


def test_forecasts_follow_a_daily_cycle_only_where_there_is_one(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    cutoff = dt.datetime(2025, 3, 24)
    names = {r["sensor"] for r in spark.read.parquet(f"{root}/sensor_rules.parquet").collect()}
    train = jobs.curated_rows(spark, root).filter(f"NOT is_anomaly AND event_time < '{cutoff}'").groupBy("sensor").avg("value").collect()
    level = {sensor: mean for sensor, mean in train if sensor in names}
    got = collections.defaultdict(list)
    for r in jobs.forecast_hourly_averages(spark, root).collect():
        got[r["sensor"]].append(r)
    assert set(got) == set(level)
    for sensor, rows in got.items():
        assert sorted(r["hour_start"] for r in rows) == [cutoff + dt.timedelta(hours=h) for h in range(168)]
        measured = [r for r in rows if r["readings"]]
        error = statistics.fmean(abs(r["forecast"] - r["actual_avg"]) for r in measured)
        plain = statistics.fmean(abs(level[sensor] - r["actual_avg"]) for r in measured)
        assert error <= plain * (0.8 if sensor == "temperature" else 1.1), sensor


def test_cycle_of_few_readings_is_finite(spark):
    rows = spark.createDataFrame([("a", dt.datetime(2025, 3, 1, 5), 3.0), ("b", dt.datetime(2025, 3, 1, 5), 1.0),
                                  ("b", dt.datetime(2025, 3, 1, 6), 2.0)], "sensor string, event_time timestamp, value double")
    got = daily_cycle(rows).collect()
    assert len(got) == 48 and {r["forecast"] for r in got if r["sensor"] == "a"} == {3.0}
    assert all(1.0 <= r["forecast"] <= 2.0 for r in got if r["sensor"] == "b")
