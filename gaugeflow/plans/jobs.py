"""The jobs: each takes ``(spark, root)`` and returns a lazy DataFrame.

``root`` is a folder holding the input tables as ``<root>/<table>.parquet``.
Jobs that build a zone write it to a fresh folder under the session's
shared checkpoint root (``spark.checkpoint.dir``) and return it read back;
the others return the plan over the input tables.  Parameters are keyword
arguments with the platform's defaults.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.config import fresh_dir, prepare
from gaugeflow.operators import corrections, forecast, latest, lookups, reports, runs, windows
from gaugeflow.operators import log_audit
from gaugeflow.operators.flags import flag_band_limits, flag_upper_limits
from gaugeflow.operators.parse import READING_FIELDS
from gaugeflow.operators.quality import SENSOR_AND_VALUE, VALUE_ONLY, apply_gate
from gaugeflow.operators.records import to_records
from gaugeflow.operators.submissions import rejections_daily, validate_submissions
from gaugeflow.plans import curate as C
from gaugeflow.plans.alerting import consume
from gaugeflow.sinks import zones as Z
from gaugeflow.sinks.records import publish
from gaugeflow.sources import keyed_lines as KL
from gaugeflow.sources.log import LEGACY_TOPIC, MAIN_TOPIC, decode, read_published
from gaugeflow.sources.zones import RAW_SCHEMA, read_curated, read_footers, read_zone
from gaugeflow.tables import load, table_path

CURATED = C.CURATED_COLUMNS
FLAG_COLUMNS = ["partition", "offset", "sensor", "value", "event_time", "is_anomaly"]
WINDOW_COLUMNS = ["window_start", "window_end", "sensor", "avg_value", "min_value", "max_value", "obs_count",
                  "anomaly_count"]


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [load(spark, root, n) for n in names]


def curated_rows(spark: SparkSession, root: str, with_record_time: bool = False) -> DataFrame:
    """The default curated readings of the main topic, as a plan (nothing written)."""
    env, rules = _tables(spark, root, "envelopes", "sensor_rules")
    return C.curate(env, rules, with_record_time=with_record_time)


def _curated_zone(spark: SparkSession, root: str, name: str = "curated") -> str:
    path = fresh_dir(spark, name)
    Z.write_curated(curated_rows(spark, root), path, mode="overwrite")
    return path


# ---------------------------------------------------------------- curation

def curate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Curate the main topic into the curated zone (sensor/year/month/day) and read it back."""
    return read_curated(spark, _curated_zone(spark, root)).select(*CURATED)


def decode_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct record of every topic with text key and payload; nothing parsed."""
    (env,) = _tables(spark, root, "envelopes")
    return decode(env).distinct()


def parse_readings(spark: SparkSession, root: str, topic: str = MAIN_TOPIC) -> DataFrame:
    """Every distinct record of ``topic`` parsed into typed fields, nothing removed."""
    (env,) = _tables(spark, root, "envelopes")
    return C.parse_topic(env, topic)


def parse_legacy_readings(spark: SparkSession, root: str) -> DataFrame:
    """:func:`parse_readings` of the legacy topic (no source or anomaly fields)."""
    return parse_readings(spark, root, LEGACY_TOPIC)


def quality_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Main-topic records the default curation rejects, with the first failing reason."""
    (env,) = _tables(spark, root, "envelopes")
    path = fresh_dir(spark, "quarantine")
    Z.write_parquet(C.quarantine(env), path, mode="overwrite")
    return spark.read.parquet(path).select("partition", "offset", "reason", "raw_json", "record_time")


def raw_zone_by_ingestion_hour(spark: SparkSession, root: str) -> DataFrame:
    """Stream the main topic into the raw JSON zone by ingestion hour; read it back."""
    from gaugeflow.plans.stream_jobs import replay_lake

    layout = replay_lake(spark, root)
    return read_zone(spark, layout.zone("raw"), RAW_SCHEMA, fmt="json").select(*RAW_SCHEMA.fieldNames())


def parsed_zone_by_event_hour(spark: SparkSession, root: str) -> DataFrame:
    """Write every parsed reading as JSON by event hour; read it back."""
    (env,) = _tables(spark, root, "envelopes")
    path = fresh_dir(spark, "parsed")
    Z.write_json(C.parse_topic(env), path, Z.HOURLY_PARTITIONS, mode="overwrite")
    schema = C.parsed_schema()
    return read_zone(spark, path, schema, fmt="json").select(*C.PARSED_COLUMNS)


def replay_raw_to_curated(spark: SparkSession, root: str) -> DataFrame:
    """Build the raw zone, then re-curate from it alone into a new curated zone."""
    env, rules = _tables(spark, root, "envelopes", "sensor_rules")
    raw_path = fresh_dir(spark, "raw")
    raw = C.drop_copies(reports_calendar(C.raw_rows(env)))
    Z.write_json(raw, raw_path, Z.HOURLY_PARTITIONS, mode="overwrite")
    raw_back = read_zone(spark, raw_path, RAW_SCHEMA, fmt="json")
    cur = C.curate_rows(C.text_readings(raw_back), rules, dedupe=True)
    out = fresh_dir(spark, "curated-replay")
    Z.write_curated(cur, out, mode="overwrite")
    return read_curated(spark, out).select(*CURATED)


def reports_calendar(raw: DataFrame) -> DataFrame:
    from gaugeflow.operators.parse import with_calendar

    return with_calendar(raw, "ingestion_ts")


def compact_curated_zone(spark: SparkSession, root: str) -> DataFrame:
    """Write the curated zone as many small files, compact it into a new zone, read that back."""
    small = fresh_dir(spark, "curated-small")
    rows = Z.with_directories(curated_rows(spark, root), Z.CURATED_PARTITIONS)
    rows.write.mode("overwrite").partitionBy(*Z.CURATED_PARTITIONS).parquet(small)
    out = fresh_dir(spark, "curated-compact")
    Z.write_curated(read_curated(spark, small), out, mode="overwrite")
    return read_curated(spark, out).select(*CURATED)


def parse_with_added_fields(spark: SparkSession, root: str) -> DataFrame:
    """Curated rows with the later ``fw`` and ``seq`` fields, read from old and new files together.

    Records without either field are written in the old layout (no ``fw`` /
    ``seq`` columns), the others in the new one; the zone is read with
    merged schemas.
    """
    env, rules = _tables(spark, root, "envelopes", "sensor_rules")
    fields = {**READING_FIELDS, "fw": "string", "seq": "long"}
    rows = C.curate_rows(C.log_readings(env, fields=fields), rules, keep=("fw", "seq"))
    path = fresh_dir(spark, "curated-evolving")
    old = rows.filter(F.col("fw").isNull() & F.col("seq").isNull()).drop("fw", "seq")
    new = rows.filter(F.col("fw").isNotNull() | F.col("seq").isNotNull())
    Z.write_parquet(old, path, Z.CURATED_PARTITIONS, mode="overwrite")
    Z.write_parquet(new, path, Z.CURATED_PARTITIONS, mode="append")
    both = spark.read.option("mergeSchema", "true").parquet(path)
    return both.select("partition", "offset", "sensor", "source", "fw", "seq")


# ---------------------------------------------------------------- flags and lookups

def _parsed_main(spark: SparkSession, root: str) -> DataFrame:
    (env,) = _tables(spark, root, "envelopes")
    return C.log_readings(env).drop("record_time")


def flag_upper_limits_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct parsed readings with sensor and value, flagged by the upper-limit preset."""
    rows = C.drop_copies(apply_gate(_parsed_main(spark, root), SENSOR_AND_VALUE).select(
        "partition", "offset", "sensor", "value", "event_time"))
    return flag_upper_limits(rows).select(*FLAG_COLUMNS)


def flag_band_limits_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct parsed readings with a value, flagged against the catalog limits."""
    (rules,) = _tables(spark, root, "sensor_rules")
    rows = C.drop_copies(apply_gate(_parsed_main(spark, root), VALUE_ONLY).select(
        "partition", "offset", "sensor", "value", "event_time"))
    return flag_band_limits(rows, rules).select(*FLAG_COLUMNS)


def flag_rule_vs_sender(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, agreement between the sender's flag and the rule flag."""
    return reports.flag_agreement(curated_rows(spark, root))


def select_readings(spark: SparkSession, root: str, sensor: str = "temperature", anomalous: bool = True) -> DataFrame:
    """Curated readings of one sensor with the given flag (a null flag matches neither)."""
    c = curated_rows(spark, root)
    return c.filter((F.col("sensor") == sensor) & (F.col("is_anomaly") == F.lit(anomalous))).select(
        "partition", "offset", "sensor", "value", "source", "event_time", "is_anomaly"
    )


def readings_with_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Curated readings with their catalog unit and nominal range."""
    (rules,) = _tables(spark, root, "sensor_rules")
    return lookups.with_catalog(curated_rows(spark, root), rules).select(
        "partition", "offset", "sensor", "value", "unit", "catalog_unit", "nominal_low", "nominal_high"
    )


def unknown_sensor_readings(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor text not in the catalog: rows and first / last event time."""
    (rules,) = _tables(spark, root, "sensor_rules")
    rows = lookups.unknown(_parsed_main(spark, root).select("partition", "offset", "sensor", "event_time"), rules)
    return lookups.unknown_sensor_summary(C.drop_copies(rows))


def sensor_unit_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Catalog-sensor readings whose unit is missing or differs, per sensor and unit."""
    (rules,) = _tables(spark, root, "sensor_rules")
    return lookups.unit_mismatches(curated_rows(spark, root), rules).select(
        "sensor", "unit", "catalog_unit", "readings")


def weather_observations(spark: SparkSession, root: str) -> DataFrame:
    """Flat current-weather observations from stored responses."""
    (wr,) = _tables(spark, root, "weather_responses")
    return lookups.parse_weather(wr)


def resolve_site_cities(spark: SparkSession, root: str) -> DataFrame:
    """Each site's city key and coordinates, or rejected."""
    sites, cities = _tables(spark, root, "sites", "cities")
    return lookups.resolve_cities(sites, cities)


def enriched_latest_readings(spark: SparkSession, root: str) -> DataFrame:
    """Latest reading per site and sensor beside its city's latest weather."""
    sites, cities, wr = _tables(spark, root, "sites", "cities", "weather_responses")
    c = curated_rows(spark, root)
    last = latest.latest_by(c, ["source", "sensor"], columns=["value", "event_time"])
    weather = lookups.latest_weather(lookups.parse_weather(wr))
    return lookups.enrich(last, lookups.resolve_cities(sites, cities), weather)


def weather_at_reading_time(spark: SparkSession, root: str) -> DataFrame:
    """Every reading of a registered site beside the weather its city had at that time."""
    sites, cities, wr = _tables(spark, root, "sites", "cities", "weather_responses")
    return lookups.weather_at_reading(curated_rows(spark, root), lookups.resolve_cities(sites, cities),
                                      lookups.parse_weather(wr))


def city_indoor_outdoor_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per city and day: indoor temperature of its sites against outdoor weather."""
    sites, cities, wr = _tables(spark, root, "sites", "cities", "weather_responses")
    return lookups.indoor_outdoor_daily(curated_rows(spark, root), lookups.resolve_cities(sites, cities),
                                        lookups.parse_weather(wr), cities)


def device_bias_against_peers(spark: SparkSession, root: str) -> DataFrame:
    """Devices that read too high or too low, against the other devices of their city."""
    sites, cities = _tables(spark, root, "sites", "cities")
    placed = lookups.resolve_cities(sites, cities).filter("status = 'resolved'").withColumnRenamed("city_key", "city")
    return reports.peer_bias(curated_rows(spark, root), placed)


def site_activity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Registry against observations: silent, unregistered and decommissioned-but-reporting sources."""
    (sites,) = _tables(spark, root, "sites")
    return lookups.site_activity(sites, curated_rows(spark, root))


# ---------------------------------------------------------------- reports

def distinct_sensors(spark: SparkSession, root: str) -> DataFrame:
    """The sensor texts present in the curated readings."""
    return reports.sensor_types(curated_rows(spark, root))


def _reported(report: DataFrame, name: str, report_dir: str | None) -> DataFrame:
    """A report computed once, written as CSV and returned."""
    path = fresh_dir(report.sparkSession, name)
    report.coalesce(1).write.parquet(f"{path}/rows")
    rows = report.sparkSession.read.parquet(f"{path}/rows")
    Z.write_report(rows, report_dir or f"{path}/csv")
    return rows


def sensor_global_stats(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Per-sensor summary, also written as a CSV report."""
    return _reported(reports.global_stats(curated_rows(spark, root)), "report-global-stats", report_dir)


def daily_trend(spark: SparkSession, root: str, sensor: str = "temperature", report_dir: str | None = None) -> DataFrame:
    """One sensor's daily mean and anomalies, also written as a CSV report."""
    return _reported(reports.daily_trend(curated_rows(spark, root), sensor), "report-daily-trend", report_dir)


def top_anomaly_hours(spark: SparkSession, root: str, k: int = 5, report_dir: str | None = None) -> DataFrame:
    """The k hours of day with the most anomalies, also written as a CSV report."""
    return _reported(reports.top_anomaly_hours(curated_rows(spark, root), k), "report-top-hours", report_dir)


def alerts_per_source_daily(spark: SparkSession, root: str) -> DataFrame:
    """Flagged readings per day, device and sensor; each day begins with the device that alerts most."""
    return reports.alerts_daily(curated_rows(spark, root))


def month_daily_stats(spark: SparkSession, root: str, sensor: str = "temperature", year: int = 2025,
                      month: int = 3) -> DataFrame:
    """Per-day rounded statistics of one sensor-month, read from its zone directories only."""
    zone = read_curated(spark, _curated_zone(spark, root))
    return reports.month_stats(zone, sensor, year, month)


def anomaly_share(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: totals, anomalies and their rounded percentage."""
    return reports.anomaly_share(curated_rows(spark, root))


def count_readings_for_sensor(spark: SparkSession, root: str, sensor: str = "temperature", zone_path: str | None = None) -> DataFrame:
    """All curated rows and one sensor's rows, both from file footers; ``zone_path`` names an existing zone."""
    return reports.count_readings(read_footers(spark, zone_path or _curated_zone(spark, root)), sensor)


def count_readings_in_time_range(spark: SparkSession, root: str, start: str = "2025-03-10T00:00:00Z",
                                 end: str | None = "2025-03-11T00:00:00Z", zone_path: str | None = None) -> DataFrame:
    """Curated rows in a time range, reading only the day directories it touches; ``zone_path`` names an existing zone."""
    zone = read_curated(spark, zone_path or _curated_zone(spark, root))
    return reports.count_in_range(zone, start, end)


def recent_daily_stats(spark: SparkSession, root: str, sensor: str = "temperature", days: int = 7,
                       as_of: str = "2025-03-31") -> DataFrame:
    """One sensor's daily statistics over the ``days`` dates ending at ``as_of``."""
    reports.check_days(days)
    return reports.recent_daily_stats(curated_rows(spark, root), sensor, days, as_of)


def hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rollup per sensor."""
    return reports.hourly_rollup(curated_rows(spark, root))


def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily rollup per sensor of the curated readings, rebuilt whole in batch."""
    return reports.daily_rollup(curated_rows(spark, root))


def source_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily statistics per device and sensor."""
    return reports.source_daily_stats(curated_rows(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per ingestion day and sensor: late and early arrivals and the worst delay."""
    return reports.late_arrivals(curated_rows(spark, root, with_record_time=True))


def ingestion_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: approximate delay quantiles and the exact greatest delay."""
    return reports.delay_quantiles(curated_rows(spark, root, with_record_time=True))


# ---------------------------------------------------------------- latest and top-k

def latest_n_readings(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """The n newest readings per sensor from the log by payload time, no gate."""
    (env,) = _tables(spark, root, "envelopes")
    return latest.latest_log_readings(C.log_readings(env, keep_payload=True), n)


def latest_reading(spark: SparkSession, root: str) -> DataFrame:
    """The latest curated row per sensor."""
    cols = ["sensor", "value", "unit", "timestamp", "source", "anomaly", "event_time", "is_anomaly",
            "partition", "offset"]
    return latest.latest_reading(curated_rows(spark, root), cols)


def list_anomalies(spark: SparkSession, root: str, sensor: str | None = None, limit: int = 10) -> DataFrame:
    """The first flagged readings by event time."""
    return latest.list_anomalies(curated_rows(spark, root), sensor, limit)


def first_n_readings(spark: SparkSession, root: str, sensor: str = "temperature", n: int = 7) -> DataFrame:
    """The first n readings of one sensor."""
    latest.check_days(n, "n")
    return latest.first_readings(curated_rows(spark, root), sensor, n)


def zone_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first rows of the curated zone read back from storage."""
    zone = read_curated(spark, _curated_zone(spark, root)).select(*CURATED)
    return latest.preview(zone, n)


# ---------------------------------------------------------------- windows

def sliding_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Ten-minute windows every five minutes per sensor over curated readings."""
    out = windows.window_stats(curated_rows(spark, root), "10 minutes", "5 minutes", null_when_unflagged=False)
    return out.select(*WINDOW_COLUMNS)


def converted_unit_averages(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute averages per sensor with temperature in Fahrenheit."""
    (rules,) = _tables(spark, root, "sensor_rules")
    return windows.converted_averages(curated_rows(spark, root), rules)


def watermark_delay_tradeoff(spark: SparkSession, root: str, delays: Sequence[int] = (2, 4, 10, 60, 360, 1440, 2880)) -> DataFrame:
    """How many readings the five-minute windows would lose at each watermark delay, in minutes."""
    return windows.watermark_delays(curated_rows(spark, root, with_record_time=True), delays)


def forecast_hourly_averages(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2025, 3, 24, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Hourly averages of the week after ``cutoff``, forecast from the readings before it."""
    (rules,) = _tables(spark, root, "sensor_rules")
    normal = lookups.known(curated_rows(spark, root).filter(~F.col("is_anomaly")), rules)
    return forecast.forecast_hours(normal, cutoff)


def _platform_input(spark: SparkSession, root: str) -> DataFrame:
    from gaugeflow.plans.pipelines import platform_rows

    env, rules = _tables(spark, root, "envelopes", "sensor_rules")
    return platform_rows(env, rules)


def window_stats_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Batch five-minute window statistics with no watermark, written to a new path."""
    out = windows.window_stats(_platform_input(spark, root)).select(*WINDOW_COLUMNS)
    path = fresh_dir(spark, "windows-backfill")
    Z.write_parquet(out, path, (Z.SENSOR_DIR,), mode="overwrite")
    return spark.read.parquet(path).select(*WINDOW_COLUMNS)


def final_watermark(spark: SparkSession, root: str) -> DataFrame:
    """The watermark the windowed stream reaches after the whole log."""
    rows = _platform_input(spark, root).filter(F.col("event_time").isNotNull())
    return windows.watermark_of(rows)


# ---------------------------------------------------------------- corrections and runs

def dedupe_retried_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per equal payload, the first delivered copy, with the group size."""
    cols = ["sensor", "value", "unit", "timestamp", "source", "anomaly", "event_time", "is_anomaly",
            "partition", "offset"]
    return corrections.drop_retries(curated_rows(spark, root, with_record_time=True), cols)


def apply_reading_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the latest version per (sensor, source, timestamp) into a day-partitioned table.

    The table first holds every curated row; the upsert then overwrites only
    the day directories that hold an identity with more than one version.
    """
    cols = ["sensor", "source", "timestamp", "value", "unit", "anomaly", "event_time", "is_anomaly",
            "partition", "offset"]
    days = ["year", "month", "day"]
    table = fresh_dir(spark, "corrected")
    readings = fresh_dir(spark, "readings")
    curated_rows(spark, root, with_record_time=True).select(*cols, "record_time", *days).write.parquet(readings)
    c = spark.read.parquet(readings)
    base = c.select(*cols, *days, F.lit(1).cast("bigint").alias("versions"))
    Z.write_parquet(base, table, days, mode="overwrite")
    fixed = corrections.latest_versions(c.select(*cols, "record_time", *days), cols + days)
    touched = fixed.filter(F.col("versions") > 1).select(*days).distinct()
    changed = fixed.join(touched, days, "left_semi")
    Z.write_parquet(changed.select(*cols, *days, "versions"), table, days, mode="overwrite", dynamic_overwrite=True)
    return spark.read.parquet(table).select(*cols, "versions")


def correct_window_history(spark: SparkSession, root: str) -> DataFrame:
    """Carry corrected readings into written window statistics; each touched window before and after.

    The table of five-minute windows is written for all readings first.  Only the days with a
    touched window are then rewritten, and windows without corrections keep their statistics.
    """
    cols = ["sensor", "source", "timestamp", "value", "event_time", "is_anomaly", "partition", "offset"]
    table, path = fresh_dir(spark, "windows-corrected"), fresh_dir(spark, "readings")
    curated_rows(spark, root, with_record_time=True).select(*cols, "record_time").write.parquet(path)
    readings = spark.read.parquet(path)
    history = windows.window_stats(readings, null_when_unflagged=False).withColumn("dt", F.to_date("window_start"))
    Z.write_parquet(history, table, ["dt"])
    return corrections.correct_windows(spark, table, corrections.latest_versions(readings, cols), fresh_dir(spark, "window-changes"))


def sustained_fault_runs(spark: SparkSession, root: str) -> DataFrame:
    """Flagged stretches of at least 30 minutes per device and sensor."""
    return runs.sustained_faults(curated_rows(spark, root))


def stuck_value_runs(spark: SparkSession, root: str) -> DataFrame:
    """Ten or more equal consecutive values per device and sensor."""
    return runs.stuck_values(curated_rows(spark, root))


def reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Silences longer than six hours per device."""
    return runs.reporting_gaps(curated_rows(spark, root))


# ---------------------------------------------------------------- log audits and consumers

def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Lag per group and partition from the commits in force."""
    env, commits = _tables(spark, root, "envelopes", "offset_commits")
    return log_audit.consumer_lag(env, commits)


def consumer_lag_history(spark: SparkSession, root: str) -> DataFrame:
    """Lag of every commit at the moment it was written."""
    env, commits = _tables(spark, root, "envelopes", "offset_commits")
    return log_audit.lag_history(env, commits)


def unconsumed_records(spark: SparkSession, root: str, group: str = "lake-writer", topic: str = MAIN_TOPIC,
                       reset: str = "earliest") -> DataFrame:
    """Records a group has not read yet, one per record."""
    env, commits = _tables(spark, root, "envelopes", "offset_commits")
    rows = log_audit.unconsumed(env, commits, group, topic, reset)
    return decode(rows).drop("topic").distinct()


def alerting_consumer(spark: SparkSession, root: str, group: str = "alerting-svc", topic: str = MAIN_TOPIC,
                      threshold: float = 35.0, state_dir: str | None = None) -> DataFrame:
    """Alerts for unconsumed temperature readings above the threshold, then the group's new commits.

    A run with the ``state_dir`` of an earlier one goes on from the commits that it left there;
    after a crash before the commit it replaces the alerts of the run that crashed.
    """
    env, commits = _tables(spark, root, "envelopes", "offset_commits")
    alerts = consume(env, state_dir or fresh_dir(spark, "alerts"), group, topic, threshold, commits)
    return alerts.select("partition", "offset", "source", "value", "event_time", "message")


def partition_key_spread(spark: SparkSession, root: str) -> DataFrame:
    """How keys spread over the log partitions of both topics."""
    (env,) = _tables(spark, root, "envelopes")
    return log_audit.key_spread(env)


def order_audit(spark: SparkSession, root: str) -> DataFrame:
    """Copies, offset gaps and backward payload-time steps per log partition."""
    (env,) = _tables(spark, root, "envelopes")
    return log_audit.order_audit(env)


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per log partition: records, archive copy rows and repeated payloads."""
    (env,) = _tables(spark, root, "envelopes")
    return log_audit.copies_and_repeats(env)


# ---------------------------------------------------------------- API and records

def _published_submissions(spark: SparkSession, root: str, target: str | None) -> tuple[DataFrame, str]:
    """The checked submissions, and where the accepted ones were published."""
    subs, rules = _tables(spark, root, "submissions", "sensor_rules")
    path = fresh_dir(spark, "submissions")
    Z.write_parquet(validate_submissions(subs, rules), f"{path}/validated", mode="overwrite")
    done = spark.read.parquet(f"{path}/validated")
    publish(to_records(done.filter(F.col("status") == 201), carry=()), target or f"{path}/log", MAIN_TOPIC)
    return done, target or f"{path}/log"


def submit_readings_api(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validate posted bodies, publish the accepted readings, report each status.

    ``target`` names the brokers or folder to publish to; by default a new folder.
    """
    done, _ = _published_submissions(spark, root, target)
    return done.select("submission_id", "status", "reason", "sensor", "value", "unit", "timestamp", "source",
                       "anomaly")


def api_submissions_to_lake(spark: SparkSession, root: str) -> DataFrame:
    """Publish accepted submissions, read them back from the log and curate them into a zone.

    The API sends no anomaly flag of its own; the alert limits flag the readings here.
    """
    (rules,) = _tables(spark, root, "sensor_rules")
    _, log = _published_submissions(spark, root, None)
    readings = C.log_readings(read_published(spark, log, MAIN_TOPIC), with_key=True, carry=("file",))
    # Each published record is one row of one file, so there are no copies to remove.
    rows = C.curate_rows(readings, rules, dedupe=False, keep=("key", "file"))
    zone = fresh_dir(spark, "curated-api")
    Z.write_curated(rows, zone)
    return read_curated(spark, zone, extra="key string, file string").select(
        F.col("key").alias("key_text"), "sensor", "value", "unit", "timestamp", "source", "anomaly", "event_time", "is_anomaly"
    )


def submission_rejections_daily(spark: SparkSession, root: str) -> DataFrame:
    """Submissions per day, route, status and reason."""
    subs, rules = _tables(spark, root, "submissions", "sensor_rules")
    return rejections_daily(validate_submissions(subs, rules))


def encode_readings_as_records(spark: SparkSession, root: str, keyed: bool = True, target: str | None = None) -> DataFrame:
    """Publish curated readings as log records: sensor key and JSON value bytes.

    The records are encoded once and published from there, to the brokers or folder
    ``target`` or else to a new folder.
    """
    path = fresh_dir(spark, "records")
    to_records(curated_rows(spark, root), key="sensor" if keyed else None).write.parquet(f"{path}/encoded")
    records = spark.read.parquet(f"{path}/encoded")
    publish(records, target or f"{path}/log", MAIN_TOPIC)
    return records


def parse_keyed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Key and event fields of console-captured ``<key>:<json>`` lines."""
    (lines,) = _tables(spark, root, "keyed_lines")
    return KL.parse_keyed_lines(lines)

