"""Physical plans: filters reach the scan, dimensions broadcast, no Python in the hot path."""

from __future__ import annotations

import os
import re

from gaugeflow.plans import jobs
from gaugeflow.sources.zones import read_curated


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_curated_plan_stays_in_the_jvm(spark, data_dir):
    text = plan(jobs.curated_rows(spark, os.path.join(data_dir, "sf0.001")))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_topic_filter_is_pushed_to_the_scan(spark, data_dir):
    text = plan(jobs.curated_rows(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,telemetry.readings)]" in text


def test_sensor_count_reads_only_that_sensor(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    zone = jobs._curated_zone(spark, root)
    one = read_curated(spark, zone, sensor="temperature")
    assert re.search(r"PartitionFilters: \[isnotnull\(sensor_dir#\d+\), \(sensor_dir#\d+ = temperature\)\]", plan(one))


def test_time_range_count_prunes_day_directories(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    zone = read_curated(spark, jobs._curated_zone(spark, root))
    text = plan(zone.filter("year = 2025 AND month = 3 AND day = 10"))
    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", text).group(1)
    assert all(re.search(rf"\({part}#\d+ = {n}\)", filters) for part, n in (("year", 2025), ("month", 3), ("day", 10)))


def test_counts_come_from_file_footers(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    zone = jobs._curated_zone(spark, root)
    counts = jobs.count_readings_for_sensor(spark, root, zone_path=zone)
    text = plan(counts)
    assert text.count("PushedAggregation: [COUNT(*)]") == 2 and "value#" not in text
    rows = read_curated(spark, zone)
    assert tuple(counts.first()) == ("temperature", rows.count(), rows.filter("sensor = 'temperature'").count())
    assert "FileScan parquet" in plan(rows)  # other reads keep their reader
