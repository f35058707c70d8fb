"""Plain SQL statements of what several jobs compute, for cross-checking.

Each constant is a complete query over the input tables registered as views
under their table names (``envelopes``, ``sensor_rules``, ...).  They are
written for DuckDB and follow the jobs' definitions row for row; the test
suite runs both and compares.  The curated readings are spelled out once as
a common table expression and reused.
"""

# The default curated readings: distinct main-topic records whose payload is
# a JSON object with a string sensor, a numeric value in [-100, 2000] and an
# integer epoch-millisecond timestamp in the timestamp range, flagged against
# the rules' limits.
CURATED_CTE = """
WITH rec AS (
  SELECT DISTINCT "partition", "offset", "value" AS payload, "timestamp" AS record_time
  FROM envelopes WHERE topic = 'telemetry.readings'
), txt AS (
  SELECT "partition", "offset", record_time, try(decode(payload)) AS t FROM rec
), obj AS (
  SELECT *, CASE WHEN try(json_type(t)) = 'OBJECT' THEN t END AS o FROM txt
), typed AS (
  SELECT "partition", "offset", record_time,
    CASE WHEN json_type(o, '$.sensor') = 'VARCHAR' THEN json_extract_string(o, '$.sensor') END AS sensor,
    CASE WHEN json_type(o, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN try_cast(json_extract(o, '$.value') AS DOUBLE) END AS value,
    CASE WHEN json_type(o, '$.unit') = 'VARCHAR' THEN json_extract_string(o, '$.unit') END AS unit,
    CASE WHEN json_type(o, '$.timestamp') IN ('UBIGINT', 'BIGINT')
         THEN try_cast(json_extract_string(o, '$.timestamp') AS BIGINT) END AS ts,
    CASE WHEN json_type(o, '$.source') = 'VARCHAR' THEN json_extract_string(o, '$.source') END AS source,
    CASE WHEN json_type(o, '$.anomaly') = 'BOOLEAN' THEN try_cast(json_extract(o, '$.anomaly') AS BOOLEAN) END
      AS anomaly
  FROM obj
), timed AS (
  SELECT *, make_timestamp(CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999 THEN ts * 1000 END)
    AS event_time
  FROM typed
), curated AS (
  SELECT t.sensor, t.value, t.unit, t.ts AS "timestamp", t.source, t.anomaly, t.event_time,
    CAST(year(t.event_time) AS INTEGER) AS year, CAST(month(t.event_time) AS INTEGER) AS month,
    CAST(day(t.event_time) AS INTEGER) AS day, CAST(hour(t.event_time) AS INTEGER) AS hour,
    (r.sensor IS NOT NULL AND (coalesce(t.value < r.low_limit, false) OR coalesce(t.value > r.high_limit, false)))
      AS is_anomaly,
    t."partition", t."offset", t.record_time
  FROM timed t LEFT JOIN sensor_rules r ON t.sensor = r.sensor
  WHERE t.sensor IS NOT NULL AND t.value IS NOT NULL AND t.event_time IS NOT NULL
    AND t.value >= -100 AND t.value <= 2000 AND NOT isnan(t.value)
)
"""

CURATE_READINGS = CURATED_CTE + """
SELECT sensor, value, unit, "timestamp", source, anomaly, event_time, year, month, day, hour, is_anomaly,
  "partition", "offset"
FROM curated
"""

SENSOR_GLOBAL_STATS = CURATED_CTE + """
SELECT sensor, avg(value) AS mean_val, min(value) AS min_val, max(value) AS max_val,
  stddev_samp(value) AS std_val, 100.0 * count_if(is_anomaly) / count(*) AS anomaly_rate
FROM curated GROUP BY sensor
"""

DAILY_TREND = CURATED_CTE + """
SELECT CAST(event_time AS DATE) AS dt, avg(value) AS daily_mean, CAST(count_if(is_anomaly) AS BIGINT) AS anomalies
FROM curated WHERE sensor = 'temperature' GROUP BY 1 ORDER BY 1
"""

DISTINCT_SENSORS = CURATED_CTE + """
SELECT DISTINCT sensor FROM curated ORDER BY sensor
"""

ANOMALY_SHARE = CURATED_CTE + """
SELECT sensor, count(*) AS total, CAST(count_if(is_anomaly) AS BIGINT) AS anomalies,
  CAST(round(100.0 * count_if(is_anomaly) / count(*), 2) AS DOUBLE) AS anomaly_pct
FROM curated GROUP BY sensor ORDER BY anomaly_pct DESC, sensor
"""

FLAG_RULE_VS_SENDER = CURATED_CTE + """
SELECT sensor, count(*) AS readings,
  CAST(count_if(anomaly AND is_anomaly) AS BIGINT) AS both,
  CAST(count_if(anomaly AND NOT is_anomaly) AS BIGINT) AS sender_only,
  CAST(count_if(NOT coalesce(anomaly, false) AND is_anomaly) AS BIGINT) AS rule_only,
  CAST(count_if(anomaly IS NULL) AS BIGINT) AS sender_missing
FROM curated GROUP BY sensor ORDER BY sensor
"""

HOURLY_ROLLUP = CURATED_CTE + """
SELECT sensor, year, month, day, hour, count(*) AS record_count, avg(value) AS avg_value,
  min(value) AS min_value, max(value) AS max_value, CAST(count_if(is_anomaly) AS BIGINT) AS anomaly_count
FROM curated GROUP BY ALL ORDER BY sensor, year, month, day, hour
"""

DAILY_ROLLUP = CURATED_CTE + """
SELECT sensor, year, month, day, count(*) AS record_count, avg(value) AS avg_value,
  min(value) AS min_value, max(value) AS max_value, CAST(count_if(is_anomaly) AS BIGINT) AS anomaly_count
FROM curated GROUP BY ALL ORDER BY sensor, year, month, day
"""

SOURCE_DAILY_STATS = CURATED_CTE + """
SELECT source, sensor, CAST(event_time AS DATE) AS dt, count(*) AS readings, avg(value) AS avg_value,
  min(value) AS min_value, max(value) AS max_value, CAST(count_if(is_anomaly) AS BIGINT) AS anomalies
FROM curated GROUP BY ALL
"""

TOP_ANOMALY_HOURS = CURATED_CTE + """
SELECT hour AS h, count(*) AS anomalies FROM curated WHERE is_anomaly
GROUP BY 1 ORDER BY anomalies DESC, h LIMIT 5
"""

COUNT_READINGS_FOR_SENSOR = CURATED_CTE + """
SELECT 'temperature' AS sensor, count(*) AS total_count, count(*) FILTER (WHERE sensor = 'temperature')
  AS sensor_count
FROM curated
"""

COUNT_READINGS_IN_TIME_RANGE = CURATED_CTE + """
SELECT count(*) AS readings FROM curated
WHERE event_time >= TIMESTAMP '2025-03-10 00:00:00' AND event_time < TIMESTAMP '2025-03-11 00:00:00'
"""

MONTH_DAILY_STATS = CURATED_CTE + """
SELECT 'temperature' AS sensor, day,
  sign(sum(micros)) * ((abs(sum(micros)) + 5000 * count(*)) // (10000 * count(*))) / 100.0 AS avg_value, round(min(value), 2) AS min_value,
  round(max(value), 2) AS max_value, count(*) AS total_records
FROM (SELECT *, round(value * 1000000)::HUGEINT AS micros FROM curated)
WHERE sensor = 'temperature' AND year = 2025 AND month = 3 GROUP BY day ORDER BY day
"""

READINGS_WITH_CATALOG = CURATED_CTE + """
SELECT c."partition", c."offset", c.sensor, c.value, c.unit, r.unit AS catalog_unit, r.nominal_low,
  r.nominal_high
FROM curated c LEFT JOIN sensor_rules r ON c.sensor = r.sensor
"""

SELECT_READINGS = CURATED_CTE + """
SELECT "partition", "offset", sensor, value, source, event_time, is_anomaly FROM curated
WHERE sensor = 'temperature' AND is_anomaly = true
"""

LATE_ARRIVAL_REPORT = CURATED_CTE + """
SELECT CAST(record_time AS DATE) AS ingest_date, sensor, count(*) AS readings,
  CAST(count_if(epoch_us(record_time) - epoch_us(event_time) > 120000000) AS BIGINT) AS late,
  CAST(count_if(epoch_us(record_time) - epoch_us(event_time) < 0) AS BIGINT) AS early,
  max((epoch_us(record_time) - epoch_us(event_time)) / 1000000.0) AS max_delay_s
FROM curated GROUP BY ALL
"""

SENSOR_UNIT_MISMATCH = CURATED_CTE + """
SELECT c.sensor, c.unit, r.unit AS catalog_unit, count(*) AS readings
FROM curated c JOIN sensor_rules r ON c.sensor = r.sensor
WHERE c.unit IS NULL OR c.unit <> r.unit GROUP BY ALL
"""

LATEST_READING = CURATED_CTE + """
SELECT sensor, value, unit, "timestamp", source, anomaly, event_time, is_anomaly, "partition", "offset"
FROM curated
QUALIFY row_number() OVER (PARTITION BY sensor ORDER BY event_time DESC, "partition" DESC, "offset" DESC) = 1
"""

SITE_ACTIVITY_AUDIT = CURATED_CTE + """
, seen AS (
  SELECT c.source, count(*) AS readings, min(c.event_time) AS first_seen, max(c.event_time) AS last_seen,
    count_if(c.event_time >= s.decommissioned_at) AS after_decommission
  FROM curated c LEFT JOIN sites s ON c.source = s.source WHERE c.source IS NOT NULL GROUP BY c.source
)
SELECT coalesce(s.source, seen.source) AS source, s.source IS NOT NULL AS registered,
  CAST(coalesce(seen.readings, 0) AS BIGINT) AS readings, seen.first_seen, seen.last_seen,
  CAST(coalesce(seen.after_decommission, 0) AS BIGINT) AS after_decommission
FROM sites s FULL OUTER JOIN seen ON s.source = seen.source
"""

# Runs of equal consecutive values per device series, by row-number difference.
STUCK_VALUE_RUNS = CURATED_CTE + """
, ordered AS (
  SELECT source, sensor, value, event_time,
    row_number() OVER (PARTITION BY source, sensor ORDER BY event_time, "partition", "offset")
    - row_number() OVER (PARTITION BY source, sensor, value ORDER BY event_time, "partition", "offset") AS grp
  FROM curated
)
SELECT source, sensor, value, min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS readings
FROM ordered GROUP BY source, sensor, value, grp HAVING count(*) >= 10
"""

SUSTAINED_FAULT_RUNS = CURATED_CTE + """
, ordered AS (
  SELECT source, sensor, value, event_time, is_anomaly,
    row_number() OVER (PARTITION BY source, sensor ORDER BY event_time, "partition", "offset")
    - row_number() OVER (PARTITION BY source, sensor, is_anomaly ORDER BY event_time, "partition", "offset") AS grp
  FROM curated
)
SELECT source, sensor, min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS readings,
  min(value) AS min_value, max(value) AS max_value
FROM ordered WHERE is_anomaly GROUP BY source, sensor, grp
HAVING epoch_us(max(event_time)) - epoch_us(min(event_time)) >= 1800000000
"""

REPORTING_GAPS = CURATED_CTE + """
, times AS (SELECT DISTINCT source, event_time FROM curated WHERE source IS NOT NULL),
steps AS (
  SELECT source, event_time AS gap_start, lead(event_time) OVER (PARTITION BY source ORDER BY event_time) AS gap_end
  FROM times
)
SELECT source, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS gap_s
FROM steps WHERE epoch_us(gap_end) - epoch_us(gap_start) > 21600000000
"""

CONSUMER_LAG = """
WITH cur AS (
  SELECT "group", topic, "partition", arg_max(committed, (commit_ts, committed)) AS committed
  FROM offset_commits GROUP BY ALL
), ends AS (
  SELECT topic, "partition", max("offset") + 1 AS log_end FROM envelopes GROUP BY ALL
), parts AS (
  SELECT g."group", e.topic, e."partition" FROM (SELECT DISTINCT "group", topic FROM cur) g
  JOIN ends e ON g.topic = e.topic
  UNION
  SELECT "group", topic, "partition" FROM cur
)
SELECT p."group", p.topic, p."partition", c.committed, coalesce(e.log_end, 0) AS log_end,
  coalesce(e.log_end, 0) - c.committed AS lag
FROM parts p LEFT JOIN cur c USING ("group", topic, "partition") LEFT JOIN ends e USING (topic, "partition")
"""

DUPLICATE_DELIVERY_REPORT = """
WITH rec AS (SELECT topic, "partition", "offset", "value", count(*) AS n FROM envelopes GROUP BY ALL)
SELECT topic, "partition", count(*) AS records, CAST(sum(n) - count(*) AS BIGINT) AS copy_rows,
  count(*) FILTER (WHERE "value" IS NOT NULL) - count(DISTINCT "value") AS repeated_payloads
FROM rec GROUP BY ALL
"""

RESOLVE_SITE_CITIES = """
SELECT s.source, coalesce(lower(trim(s.city)), 'port_elnar') AS city_key,
  CASE WHEN c.city IS NOT NULL THEN 'resolved' ELSE 'rejected' END AS status, c.latitude, c.longitude
FROM sites s LEFT JOIN cities c ON coalesce(lower(trim(s.city)), 'port_elnar') = c.city
"""

CONSUMER_LAG_HISTORY = """
WITH c AS (SELECT DISTINCT * FROM offset_commits)
SELECT c."group", c.topic, c."partition", c.commit_ts, c.committed,
  coalesce((SELECT max(e."offset") + 1 FROM envelopes e
            WHERE e.topic = c.topic AND e."partition" = c."partition" AND e."timestamp" <= c.commit_ts), 0)
    AS log_end_at,
  coalesce((SELECT max(e."offset") + 1 FROM envelopes e
            WHERE e.topic = c.topic AND e."partition" = c."partition" AND e."timestamp" <= c.commit_ts), 0)
    - c.committed AS lag
FROM c
"""

BY_QUERY = {
    "curate_readings": CURATE_READINGS,
    "sensor_global_stats": SENSOR_GLOBAL_STATS,
    "daily_trend": DAILY_TREND,
    "distinct_sensors": DISTINCT_SENSORS,
    "anomaly_share": ANOMALY_SHARE,
    "flag_rule_vs_sender": FLAG_RULE_VS_SENDER,
    "hourly_rollup": HOURLY_ROLLUP,
    "source_daily_stats": SOURCE_DAILY_STATS,
    "daily_rollup": DAILY_ROLLUP,
    "top_anomaly_hours": TOP_ANOMALY_HOURS,
    "count_readings_for_sensor": COUNT_READINGS_FOR_SENSOR,
    "count_readings_in_time_range": COUNT_READINGS_IN_TIME_RANGE,
    "month_daily_stats": MONTH_DAILY_STATS,
    "readings_with_catalog": READINGS_WITH_CATALOG,
    "select_readings": SELECT_READINGS,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "sensor_unit_mismatch": SENSOR_UNIT_MISMATCH,
    "latest_reading": LATEST_READING,
    "site_activity_audit": SITE_ACTIVITY_AUDIT,
    "stuck_value_runs": STUCK_VALUE_RUNS,
    "sustained_fault_runs": SUSTAINED_FAULT_RUNS,
    "reporting_gaps": REPORTING_GAPS,
    "consumer_lag": CONSUMER_LAG,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT,
    "resolve_site_cities": RESOLVE_SITE_CITIES,
    "consumer_lag_history": CONSUMER_LAG_HISTORY,
}
