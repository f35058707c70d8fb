"""Weather at reading time and the as-of join behind it, against plain Python."""

from __future__ import annotations

import bisect
import datetime as dt
import os
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from gaugeflow.operators.asof import join_as_of
from gaugeflow.plans import jobs

T0 = dt.datetime(2025, 3, 1)


@pytest.mark.parametrize("bucket_seconds", [7, 3600])
def test_latest_earlier_observation_with_ties(spark, bucket_seconds):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", "c", None]), None if i % 17 == 0 else T0 + dt.timedelta(seconds=rng.randint(0, 90))) for i in range(300)]
    seen = [(rng.choice(["a", "b", None]), T0 + dt.timedelta(seconds=rng.randint(20, 60)), n, f"w{n}") for n in range(40)]
    left = spark.createDataFrame(rows, "id int, city string, at timestamp")
    right = spark.createDataFrame(seen, "city string, fetched timestamp, n int, found string")
    got = {r["id"]: (r["city"], r["at"], r["n"], r["found"]) for r in join_as_of(left, right, ["city"], "at", "fetched", ["n"], bucket_seconds).collect()}
    assert len(got) == len(rows)
    for i, city, at in rows:
        by_then = [(fetched, n) for c, fetched, n, _ in seen if city is not None and c == city and at is not None and fetched <= at]
        n = max(by_then)[1] if by_then else None
        assert got[i] == (city, at, n, None if n is None else f"w{n}")


def test_weather_of_every_site_reading(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    places = {r["source"]: r["city_key"] for r in jobs.resolve_site_cities(spark, root).collect() if r["status"] == "resolved"}
    weather: dict[str, list] = {}
    for r in jobs.weather_observations(spark, root).collect():
        if r["temperature_c"] is not None:
            weather.setdefault(r["city"], []).append((r["fetched_at"], r["response_id"], r["temperature_c"]))
    for seen in weather.values():
        seen.sort()
    got = {(r["partition"], r["offset"]): r for r in jobs.weather_at_reading_time(spark, root).collect()}
    readings = [r for r in jobs.curated_rows(spark, root).collect() if r["source"] in places]
    assert len(got) == len(readings) > 0
    for r in readings:
        row, seen = got[r["partition"], r["offset"]], weather.get(places[r["source"]], [])
        at = bisect.bisect_right(seen, (r["event_time"], float("inf")))
        fetched, _, outdoor = seen[at - 1] if at else (None,) * 3
        assert (row["city"], row["weather_fetched_at"], row["outdoor_temp_c"]) == (places[r["source"]], fetched, outdoor)
        above = None
        if r["sensor"] == "temperature" and outdoor is not None:
            above = float((Decimal(repr(r["value"])) - Decimal(repr(outdoor))).quantize(Decimal("0.01"), ROUND_HALF_UP))
        assert row["outdoor_vs_sensor_temp"] == above
