"""Jobs over the odd tables (nulls, repeated records and keys) against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import statistics
from decimal import ROUND_HALF_UP, Decimal

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from gaugeflow.plans import jobs

EPOCH = dt.datetime(1970, 1, 1)
FIVE = dt.timedelta(minutes=5)
PAYLOAD = ["sensor", "value", "unit", "timestamp", "source", "anomaly"]


@pytest.fixture(scope="module")
def root(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def parsed(spark, root) -> list:
    """Every distinct record of the main topic."""
    return jobs.parse_readings(spark, root).collect()


@pytest.fixture(scope="module")
def curated(spark, root) -> list:
    return jobs.curated_rows(spark, root, with_record_time=True).collect()


def groups(rows, key) -> dict:
    found = collections.defaultdict(list)
    for row in rows:
        found[key(row)].append(row)
    return found


def summary(rows) -> tuple:
    values = sorted((r["value"] for r in rows), key=lambda v: (v != v, v))  # NaN is the greatest
    return statistics.fmean(values), values[0], values[-1]


@pytest.mark.parametrize("n", [1, 4])
def test_newest_readings_of_the_log(spark, root, parsed, n):
    expected = []
    for sensor, rows in groups((r for r in parsed if r["sensor"] is not None), lambda r: r["sensor"]).items():
        rows.sort(key=lambda r: (r["timestamp"] or 0, r["partition"], r["offset"]), reverse=True)
        expected += [(sensor, i + 1, *(r[c] for c in ("partition", "offset", "value", "unit", "timestamp", "source"))) for i, r in enumerate(rows[:n])]
    assert_same_rows([tuple(r) for r in jobs.latest_n_readings(spark, root, n).collect()], expected)


@pytest.mark.parametrize("days", [1, 7, 90])
def test_daily_statistics_of_the_last_days(spark, root, curated, days):
    first = dt.date(2025, 3, 31) - dt.timedelta(days=days - 1)
    rows = [r for r in curated if r["sensor"] == "temperature" and r["event_time"]]
    by_day = groups(rows, lambda r: r["event_time"].date())
    expected = [(day, len(rows), *summary(rows), sum(r["is_anomaly"] for r in rows)) for day, rows in by_day.items() if first <= day <= dt.date(2025, 3, 31)]
    got = [tuple(r) for r in jobs.recent_daily_stats(spark, root, days=days).collect()]
    assert [r[0] for r in got] == sorted(r[0] for r in got)
    assert got or days == 1
    assert_same_rows(got, expected)


@pytest.mark.parametrize("days", [0, 91, 1.5, None, "7", True])
def test_other_numbers_of_days_are_refused(spark, root, days):
    with pytest.raises(ValueError):
        jobs.recent_daily_stats(spark, root, days=days)


def test_first_copy_of_a_retried_reading_stays(spark, root, curated):
    expected = []
    for rows in groups(curated, lambda r: tuple(r[c] for c in PAYLOAD)).values():
        first = min(rows, key=lambda r: (r["record_time"], r["partition"], r["offset"]))
        expected.append((*(first[c] for c in [*PAYLOAD, "event_time", "is_anomaly", "partition", "offset"]), len(rows)))
    got = [tuple(r) for r in jobs.dedupe_retried_readings(spark, root).collect()]
    assert max(r[-1] for r in got) > 1
    assert_same_rows(got, expected)


@pytest.mark.parametrize("keyed", [True, False])
def test_published_readings_parse_to_the_same_fields(spark, root, curated, tmp_path, keyed):
    records = jobs.encode_readings_as_records(spark, root, keyed=keyed)
    log = records.select(
        "key", "value", F.lit("telemetry.readings").alias("topic"), "partition", "offset",
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    log.write.parquet(str(tmp_path / "envelopes.parquet"))
    fields = ["partition", "offset", *PAYLOAD]
    back = jobs.parse_readings(spark, str(tmp_path)).select(*fields).collect()
    assert sorted(map(repr, back)) == sorted(repr(r) for r in jobs.curated_rows(spark, root).select(*fields).collect())
    keys = {(r["partition"], r["offset"]): r["key"] for r in records.collect()}
    assert keys == {(r["partition"], r["offset"]): bytearray(r["sensor"].encode()) if keyed else None for r in curated}


def test_sliding_windows_count_each_reading_twice(spark, root, curated):
    windows = collections.defaultdict(list)
    for r in curated:
        if r["event_time"]:
            start = r["event_time"] - (r["event_time"] - EPOCH) % FIVE
            windows[start, r["sensor"]].append(r)
            windows[start - FIVE, r["sensor"]].append(r)
    expected = [(start, start + 2 * FIVE, sensor, *summary(rows), len(rows), sum(r["is_anomaly"] for r in rows)) for (start, sensor), rows in windows.items()]
    assert_same_rows([tuple(r) for r in jobs.sliding_window_stats(spark, root).collect()], expected)


def test_latest_reading_of_each_site_beside_the_latest_weather(spark, root, curated):
    places = {r["source"]: r["city_key"] for r in jobs.resolve_site_cities(spark, root).collect() if r["status"] == "resolved"}
    seen = [r for r in jobs.weather_observations(spark, root).collect() if r["temperature_c"] is not None]
    weather = {city: max(rows, key=lambda r: (r["fetched_at"], r["response_id"])) for city, rows in groups(seen, lambda r: r["city"]).items()}
    expected = []
    for (source, sensor), rows in groups((r for r in curated if r["source"] in places), lambda r: (r["source"], r["sensor"])).items():
        last = max(rows, key=lambda r: (r["event_time"] or EPOCH, r["partition"], r["offset"]))
        found = weather.get(places[source])
        above = None
        if found and sensor == "temperature":
            above = float((Decimal(repr(last["value"])) - Decimal(repr(found["temperature_c"]))).quantize(Decimal("0.01"), ROUND_HALF_UP))
        expected.append((
            source, sensor, places[source], last["value"], last["event_time"], found and found["temperature_c"],
            found and found["fetched_at"], above, None if found else "Weather service unavailable.",
        ))
    got = jobs.enriched_latest_readings(spark, root).select(
        "source", "sensor", "city", "value", "event_time", "outdoor_temp_c", "weather_fetched_at", "outdoor_vs_sensor_temp", "warning"
    )
    assert expected
    assert_same_rows([tuple(r) for r in got.collect()], expected)


@pytest.fixture(scope="module")
def closed(spark, root, parsed) -> dict:
    """The platform's rows in each closed window of a sensor, with their flags.  Every value counts, however far out."""
    (mark,) = jobs.final_watermark(spark, root).collect()
    limits = {r["sensor"]: (r["low_limit"], r["high_limit"]) for r in spark.read.parquet(f"{root}/sensor_rules.parquet").collect()}

    def beyond(r) -> bool:
        low, high = limits.get(r["sensor"], (None, None))
        return low is not None and r["value"] < low or high is not None and not r["value"] <= high

    rows = [r.asDict() | {"flag": beyond(r)} for r in parsed if r["value"] is not None and r["event_time"]]
    windows = groups(rows, lambda r: (r["event_time"] - (r["event_time"] - EPOCH) % FIVE, r["sensor"]))
    return {key: rows for key, rows in windows.items() if key[0] + FIVE <= mark["watermark"]}


def test_every_record_is_decoded_once(spark, root):
    def text(data) -> str | None:
        return None if data is None else bytes(data).decode(errors="replace")

    records = spark.read.parquet(f"{root}/envelopes.parquet").collect()
    expected = {(r["topic"], r["partition"], r["offset"]): (text(r["key"]), text(r["value"]), r["timestamp"]) for r in records}
    got = jobs.decode_envelopes(spark, root).collect()
    assert len(got) == len(expected) < len(records)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected


def test_weather_fields_of_every_response(spark, root):
    names = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "weather_code", "time"]
    expected = []
    for r in spark.read.parquet(f"{root}/weather_responses.parquet").collect():
        try:
            current = json.loads(r["body"])["current"]
            fields = [current.get(name) for name in names]
        except (TypeError, KeyError, ValueError, AttributeError):
            fields = [None] * 5
        numbers = [None if v is None else float(v) for v in fields[:3]]
        expected.append((r["response_id"], r["city"].strip().lower(), *numbers, *fields[3:], r["fetched_at"]))
    assert_same_rows([tuple(r) for r in jobs.weather_observations(spark, root).collect()], expected)


def test_sensors_that_the_catalog_lacks(spark, root, parsed):
    known = {r["sensor"] for r in spark.read.parquet(f"{root}/sensor_rules.parquet").collect()}
    expected = []
    for sensor, rows in groups((r for r in parsed if r["sensor"] is not None and r["sensor"] not in known), lambda r: r["sensor"]).items():
        times = [r["event_time"] for r in rows if r["event_time"]]
        expected.append((sensor, len(rows), min(times, default=None), max(times, default=None)))
    assert expected
    assert_same_rows([tuple(r) for r in jobs.unknown_sensor_readings(spark, root).collect()], expected)


def test_first_rows_of_reports_and_zones(spark, root, curated):
    place = {(r["partition"], r["offset"]): r for r in sorted(curated, key=lambda r: (r["event_time"] or EPOCH, r["partition"], r["offset"]))}

    def first(n, wanted=lambda r: True) -> list:
        return [key for key, r in place.items() if wanted(r)][:n]

    def keys(df) -> list:
        return [(r["partition"], r["offset"]) for r in df.collect()]

    listed = jobs.list_anomalies(spark, root, limit=25)
    assert keys(listed) == first(25, lambda r: r["is_anomaly"])
    assert all(r["event_time_text"] == r["event_time"].isoformat(" ", "milliseconds") for r in listed.collect())
    assert keys(jobs.list_anomalies(spark, root, "humidity")) == first(10, lambda r: r["is_anomaly"] and r["sensor"] == "humidity")
    assert keys(jobs.first_n_readings(spark, root, "pressure", 90)) == first(90, lambda r: r["sensor"] == "pressure")
    preview = jobs.zone_preview(spark, root, 40).collect()
    assert [r.asDict() for r in preview] == [{c: place[key][c] for c in preview[0].__fields__} for key in first(40)]
