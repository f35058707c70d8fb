"""Consumer-group audits on hand-built logs and commits, against plain Python."""

from __future__ import annotations

import datetime as dt

from helpers import envelopes, reading

from gaugeflow.operators import log_audit

T = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)


def commits(spark, rows):
    return spark.createDataFrame(
        [(g, "telemetry.readings", p, c, T + dt.timedelta(minutes=m)) for g, p, c, m in rows],
        "group string, topic string, partition int, committed long, commit_ts timestamp",
    )


def test_consumer_lag(spark):
    log = envelopes(spark, [reading()] * 5, partition=0).unionByName(
        envelopes(spark, [reading()] * 3, partition=1)
    )
    log = log.unionByName(log.filter("offset = 0"))  # an archive copy
    c = commits(spark, [("a", 0, 2, 1), ("a", 0, 4, 2), ("a", 0, 1, 0), ("b", 1, 3, 1)])
    got = {(r.group, r.partition): (r.committed, r.log_end, r.lag) for r in log_audit.consumer_lag(log, c).collect()}
    assert got == {
        ("a", 0): (4, 5, 1),
        ("a", 1): (None, 3, None),
        ("b", 0): (None, 5, None),
        ("b", 1): (3, 3, 0),
    }


def test_unconsumed_records_follow_the_reset_rule(spark):
    log = envelopes(spark, [reading()] * 4, partition=0).unionByName(
        envelopes(spark, [reading()] * 2, partition=1)
    )
    c = commits(spark, [("a", 0, 3, 1)])
    earliest = sorted((r.partition, r.offset) for r in log_audit.unconsumed(log, c, "a").collect())
    latest = sorted((r.partition, r.offset) for r in log_audit.unconsumed(log, c, "a", reset="latest").collect())
    assert earliest == [(0, 3), (1, 0), (1, 1)]
    assert latest == [(0, 3)]
