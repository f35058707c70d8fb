"""Log-order audits, key spread, submission checks and keyed lines on built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from helpers import envelopes, reading, rules

from gaugeflow.operators import log_audit
from gaugeflow.operators.submissions import validate_submissions
from gaugeflow.sources.keyed_lines import parse_keyed_lines


def keyed_log(spark, rows):
    """rows: (partition, offset, key, payload time or None); a made-up log."""
    parts = [envelopes(spark, [(o, None if t is None else reading(ts=t))], partition=p, key=k) for p, o, k, t in rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def brute_backward_steps(rows):
    steps = {}
    last = {}
    for p, o, k, t in sorted(set(rows), key=lambda r: (r[0], r[1])):
        if t is None:
            continue
        if (p, k) in last and t < last[(p, k)]:
            steps[p] = steps.get(p, 0) + 1
        last[(p, k)] = t
    return steps


@pytest.mark.parametrize("bucket", [2, 3, 1 << 20])
def test_order_audit_matches_a_plain_scan(spark, bucket):
    rng = random.Random(7)
    rows = []
    for p in (0, 1):
        for o in range(20):
            if rng.random() < 0.15:
                continue  # an offset gap
            rows.append((p, o, rng.choice(["a", "b"]), None if rng.random() < 0.1 else rng.randint(0, 50)))
    log = keyed_log(spark, rows + rows[:3])  # three archive copies
    got = {r.partition: r for r in log_audit.order_audit(log, bucket_offsets=bucket).collect()}
    expected_steps = brute_backward_steps(rows)
    for p in (0, 1):
        offsets = [o for q, o, _, _ in rows if q == p]
        assert got[p].records == len(offsets)
        assert got[p].offset_gaps == max(offsets) - min(offsets) + 1 - len(offsets)
        assert got[p].backward_steps == expected_steps.get(p, 0)
    assert sum(r.copy_rows for r in got.values()) == 3


def test_key_spread_shares(spark):
    log = keyed_log(spark, [(0, 0, "a", 1), (0, 1, "a", 2), (0, 2, "b", 3), (1, 0, "a", 4)])
    got = {(r.partition, r.key_text): r for r in log_audit.key_spread(log).collect()}
    assert got[(0, "a")].records == 2 and got[(0, "a")].share_of_partition == pytest.approx(2 / 3)
    assert got[(0, "a")].share_of_topic == pytest.approx(0.5)
    assert got[(0, "a")].partitions_for_key == 2 and got[(0, "b")].partitions_for_key == 1


def test_submission_status_and_reason(spark):
    # Made-up API bodies, several deliberately invalid.
    bodies = [
        ("ok", '{"sensor": "temperature", "value": 21.5, "unit": "C"}', 201, None),
        ("text-number", '{"sensor": "temperature", "value": " 2.5e1 "}', 201, None),
        ("bool", '{"sensor": "humidity", "value": true}', 201, None),
        ("not-json", "{sensor:", 400, "bad_json"),
        ("array", "[1]", 400, "bad_json"),
        ("null-body", None, 400, "bad_json"),
        ("no-value", '{"sensor": "temperature"}', 400, "missing_field"),
        ("unknown", '{"sensor": "Temperature", "value": 1}', 422, "unknown_sensor"),
        ("null-value", '{"sensor": "temperature", "value": null}', 422, "bad_value"),
        ("word", '{"sensor": "temperature", "value": "warm"}', 422, "bad_value"),
    ]
    t = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)
    subs = spark.createDataFrame([(i, "/api/v1/readings", t, b) for i, b, _, _ in bodies],
                                 "submission_id string, route string, received_at timestamp, body string")
    got = {r.submission_id: r for r in validate_submissions(subs, rules(spark)).collect()}
    for sid, _, status, reason in bodies:
        assert (got[sid].status, got[sid].reason) == (status, reason), sid
    assert got["text-number"].value == 25.0 and got["bool"].value == 1.0
    assert got["ok"].source == "api-v1" and got["ok"].timestamp == int(t.timestamp() * 1000)
    assert got["unknown"].sensor is None


def test_keyed_lines_split_at_the_first_colon(spark):
    # Made-up console lines.
    lines = spark.createDataFrame(
        [(1, 'k1:{"event": "buy", "ts": "2025-03-10T12:00:00", "amount": 3}'), (2, "nocolon"),
         (3, ':{"amount": "3"}'), (4, "k4:not json")],
        "line_id long, line string",
    )
    got = {r.line_id: r for r in parse_keyed_lines(lines).collect()}
    assert (got[1].key, got[1].event, got[1].amount) == ("k1", "buy", 3)
    assert got[1].ts == dt.datetime(2025, 3, 10, 12, 0)
    assert (got[2].key, got[2].event) == ("nocolon", None)
    assert (got[3].key, got[3].amount) == ("", None)
    assert (got[4].key, got[4].event) == ("k4", None)
