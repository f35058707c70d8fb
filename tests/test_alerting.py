"""The alerting consumer across crashes, on a log made up for the test."""

from __future__ import annotations

import os
import tempfile

import pytest
from helpers import envelopes, reading

from gaugeflow.plans import alerting, jobs


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="alerting-") + "/consumer"


def offsets(alerts) -> list[tuple[int, int]]:
    return sorted((r["partition"], r["offset"]) for r in alerts.collect())


def test_a_crash_before_the_commit_loses_and_repeats_nothing(spark, folder):
    hot = [reading(value=40.0 + i) for i in range(6)]
    first = envelopes(spark, hot[:3]).unionByName(envelopes(spark, hot[:2], partition=1))
    log = first.unionByName(envelopes(spark, [(i, hot[i]) for i in range(3, 6)])).unionByName(envelopes(spark, hot[:2]))
    assert offsets(alerting.consume(first, folder, "g")) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
    assert offsets(alerting.consume(log, folder, "g", commit=False)) == [(0, 3), (0, 4), (0, 5)]
    # Another record arrives before the consumer is back.
    log = log.unionByName(envelopes(spark, [(6, reading(value=float("nan"))), (7, reading(value=35.0))]))
    assert offsets(alerting.consume(log, folder, "g")) == [(0, 3), (0, 4), (0, 5), (0, 6)]
    expected = [(0, 0, 1), (0, 1, 1), (0, 2, 1), (0, 3, 2), (0, 4, 2), (0, 5, 2), (0, 6, 1), (1, 0, 1), (1, 1, 1)]
    for _ in range(2):  # a further run without new records changes nothing
        written = alerting.written_alerts(spark, folder).collect()
        assert sorted((r["partition"], r["offset"], r["deliveries"]) for r in written) == expected
        assert offsets(alerting.consume(log, folder, "g")) == []
    commits = spark.read.parquet(f"{folder}/commits").groupBy("partition").agg({"committed": "max"}).collect()
    assert sorted(map(tuple, commits)) == [(0, 8), (1, 2)]


def test_drill_alerts_every_hot_record_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    log = {}
    for r in jobs.parse_readings(spark, root).collect():
        log.setdefault(r["partition"], []).append(r)
    expected = []
    for partition, rows in log.items():
        seen = [r["offset"] for r in rows]
        half = (min(seen) + max(seen) + 1) // 2
        expected += [
            (partition, r["offset"], 1 if r["offset"] < half else 2) for r in rows
            if r["sensor"] == "temperature" and r["value"] is not None and not r["value"] <= 35
        ]
    got = alerting.alerting_crash_replay(spark, root).collect()
    assert sorted((r["partition"], r["offset"], r["deliveries"]) for r in got) == sorted(expected)
