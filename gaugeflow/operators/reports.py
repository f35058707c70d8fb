"""Aggregate reports over curated readings.

Every report is one ``groupBy`` with partial (map-side) aggregation, so a
hot sensor or gateway is summed locally before the shuffle and no group is
ever gathered into one task.  Sorted and limited reports end in a top-k
(``TakeOrderedAndProject``) or a sort of the small aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.time import day_predicate, seconds_between
from gaugeflow.sources.zones import in_directory, of_sensor

FLAG = "is_anomaly"


def anomalies(flag: str | Column = FLAG) -> Column:
    """Rows whose flag is true; 0 (not null) when there are none."""
    return F.count_if(F.col(flag) if isinstance(flag, str) else flag)


def value_summary(prefix: str = "") -> list[Column]:
    """Mean, min and max of ``value`` named ``<prefix>avg/min/max_value``."""
    v = F.col("value")
    return [F.avg(v).alias(f"{prefix}avg_value"), F.min(v).alias(f"{prefix}min_value"),
            F.max(v).alias(f"{prefix}max_value")]


def event_date() -> Column:
    return F.to_date(F.col("event_time"))


def sensor_types(curated: DataFrame) -> DataFrame:
    """The distinct sensor texts present, ascending."""
    return curated.select("sensor").distinct().orderBy("sensor")


def global_stats(curated: DataFrame) -> DataFrame:
    """Per sensor: mean, min, max, sample deviation and unrounded anomaly percentage."""
    v = F.col("value")
    return curated.groupBy("sensor").agg(
        F.avg(v).alias("mean_val"),
        F.min(v).alias("min_val"),
        F.max(v).alias("max_val"),
        F.stddev_samp(v).alias("std_val"),
        (F.lit(100.0) * anomalies() / F.count(F.lit(1))).alias("anomaly_rate"),
    )


def daily_trend(curated: DataFrame, sensor: str = "temperature") -> DataFrame:
    """One sensor's daily mean and anomaly count by ascending UTC date."""
    return (
        curated.filter(F.col("sensor") == sensor)
        .groupBy(event_date().alias("dt"))
        .agg(F.avg("value").alias("daily_mean"), anomalies().alias("anomalies"))
        .orderBy("dt")
    )


def daily_rollup(curated: DataFrame) -> DataFrame:
    """Per sensor and UTC day: value count, mean, extremes and anomaly count."""
    return (
        curated.groupBy("sensor", "year", "month", "day")
        .agg(F.count("value").alias("record_count"), *value_summary(), anomalies().alias("anomaly_count"))
        .orderBy("sensor", "year", "month", "day")
    )


def hourly_rollup(curated: DataFrame) -> DataFrame:
    """Per sensor and UTC hour: count, mean, extremes and anomaly count."""
    keys = ["sensor", "year", "month", "day", "hour"]
    return (
        curated.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("record_count"), *value_summary(), anomalies().alias("anomaly_count"))
        .orderBy(*keys)
    )


def source_daily_stats(curated: DataFrame) -> DataFrame:
    """Per device (a null source is its own group), sensor and UTC date."""
    return curated.groupBy("source", "sensor", event_date().alias("dt")).agg(
        F.count(F.lit(1)).alias("readings"), *value_summary(), anomalies().alias("anomalies")
    )


def rounded(col: Column, digits: int | None) -> Column:
    """``col`` rounded half away from zero, or unchanged when ``digits`` is None."""
    return col if digits is None else F.round(col, digits)


# Scale of the exact sums behind rounded means: values keep 18 decimals and
# sums up to 10^20, far beyond any reading total.
EXACT_SUM_TYPE = "decimal(38,18)"


def rounded_mean(col: Column, digits: int | None) -> Column:
    """The mean of ``col`` rounded half away from zero, or the plain mean when ``digits`` is None.

    A double sum depends on the order rows are added in, so a mean that is
    exactly halfway (25.355) may come out as 25.35499... and round down.  The
    rounded mean is therefore taken over an exact decimal sum of the values
    as written, which gives the same digits whatever the partitioning.
    """
    if digits is None:
        return F.avg(col)
    return F.round(F.avg(col.cast(EXACT_SUM_TYPE)), digits).cast("double")


def month_stats(zone: DataFrame, sensor: str = "temperature", year: int = 2025, month: int = 3,
                digits: int | None = 2) -> DataFrame:
    """Per day of one sensor-month: rounded mean and extremes, and the row count.

    The sensor, year and month predicates are on directory columns, so only
    that sensor-month's directories are read.
    """
    v = F.col("value")
    sel = of_sensor(zone, sensor).filter((F.col("year") == year) & (F.col("month") == month))
    return (
        sel.groupBy("day")
        .agg(
            rounded_mean(v, digits).alias("avg_value"),
            rounded(F.min(v), digits).alias("min_value"),
            rounded(F.max(v), digits).alias("max_value"),
            F.count(F.lit(1)).alias("total_records"),
        )
        .select(F.lit(sensor).alias("sensor"), "day", "avg_value", "min_value", "max_value", "total_records")
        .orderBy("day")
    )


def anomaly_share(curated: DataFrame, digits: int | None = 2) -> DataFrame:
    """Per sensor: total rows, anomalies and their percentage, highest share first."""
    agg = curated.groupBy("sensor").agg(F.count(F.lit(1)).alias("total"), anomalies().alias("anomalies"))
    if digits is None:
        pct = F.lit(100.0) * F.col("anomalies") / F.col("total")
    else:
        # Decimal division keeps an exact halfway share (12.345) from rounding down.
        hundredfold = (F.col("anomalies") * 100).cast("decimal(22,0)")
        pct = F.round(hundredfold / F.col("total").cast("decimal(20,0)"), digits)
    return agg.withColumn("anomaly_pct", pct.cast("double")).orderBy(F.desc("anomaly_pct"), F.asc("sensor"))


def count_readings(zone: DataFrame, sensor: str = "temperature") -> DataFrame:
    """One row: all rows, and the rows of one sensor.

    The second count is of that sensor's directories.  On a zone from
    :func:`gaugeflow.sources.zones.read_footers` neither reads any data.  The two single-row aggregates are
    combined by a union and a sum (no join).
    """
    total = zone.agg(F.count(F.lit(1)).alias("total_count")).withColumn("sensor_count", F.lit(0).cast("bigint"))
    one = in_directory(zone, sensor).agg(F.count(F.lit(1)).alias("sensor_count"))
    one = one.select(F.lit(0).cast("bigint").alias("total_count"), "sensor_count")
    both = total.unionByName(one).agg(F.sum("total_count").alias("total_count"),
                                      F.sum("sensor_count").alias("sensor_count"))
    return both.select(F.lit(sensor).alias("sensor"), "total_count", "sensor_count")


def _instant(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value).cast("timestamp")


def time_range(start, end=None, col: str = "event_time") -> Column:
    """``start <= col < end``; no upper bound when ``end`` is None."""
    c = F.col(col) >= _instant(start)
    if end is not None:
        c = c & (F.col(col) < _instant(end))
    return c


def count_in_range(zone: DataFrame, start="2025-03-10T00:00:00Z", end="2025-03-11T00:00:00Z",
                   prune: bool = True) -> DataFrame:
    """One row: readings with ``start <= event_time < end``.

    With ``prune`` a ``make_date(year, month, day)`` predicate derived from the
    range is added; it keeps every row the time filter keeps, so the count
    is the same, but the scan only lists the day directories the range
    touches.
    """
    cond = time_range(start, end)
    if prune:
        cond = cond & day_predicate(_instant(start), None if end is None else _instant(end))
    return zone.filter(cond).agg(F.count(F.lit(1)).alias("readings"))


def check_days(days, name: str = "days", low: int = 1, high: int = 90) -> int:
    """Validate an integer request argument in ``[low, high]``."""
    if isinstance(days, bool) or not isinstance(days, int) or not low <= days <= high:
        raise ValueError(f"{name} must be an integer from {low} to {high}, got {days!r}")
    return days


def recent_daily_stats(curated: DataFrame, sensor: str = "temperature", days: int = 7,
                       as_of: str | dt.date = "2025-03-31", prune: bool = False) -> DataFrame:
    """Daily statistics of one sensor over the ``days`` UTC dates ending at ``as_of``.

    With ``prune`` the input is a zone and the date range is also applied to
    its directory columns.
    """
    check_days(days)
    end = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    first = end - dt.timedelta(days=days - 1)
    d = event_date()
    cond = d.between(F.lit(first), F.lit(end))
    if prune:
        cond = cond & F.make_date("year", "month", "day").between(F.lit(first), F.lit(end))
    return (
        of_sensor(curated, sensor).filter(cond)
        .groupBy(d.alias("dt"))
        .agg(F.count(F.lit(1)).alias("record_count"), *value_summary(), anomalies().alias("anomaly_count"))
        .orderBy("dt")
    )


def top_anomaly_hours(curated: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` UTC hours of day with the most anomalies, ties by ascending hour."""
    return (
        curated.filter(F.col(FLAG))
        .groupBy(F.hour("event_time").alias("h"))
        .agg(F.count(F.lit(1)).alias("anomalies"))
        .orderBy(F.desc("anomalies"), F.asc("h"))
        .limit(k)
    )


def late_arrivals(curated: DataFrame, late_after_s: float = 120.0) -> DataFrame:
    """Per UTC ingestion date and sensor: rows, late rows, early rows and worst delay.

    Needs ``record_time`` next to ``event_time``.
    """
    delay = seconds_between(F.col("record_time"), F.col("event_time"))
    return curated.groupBy(F.to_date("record_time").alias("ingest_date"), "sensor").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(delay > late_after_s).alias("late"),
        F.count_if(delay < 0).alias("early"),
        F.max(delay).alias("max_delay_s"),
    )


def delay_quantiles(curated: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Per sensor: exact count and greatest delay, approximate delay quantiles.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at
    most ``1 / accuracy`` of the count), merged across tasks, so a hot
    sensor never has to be sorted in one place.
    """
    delay = seconds_between(F.col("record_time"), F.col("event_time"))
    q = F.percentile_approx(delay, list(quantiles), accuracy)
    agg = curated.groupBy("sensor").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"),
                                        F.max(delay).alias("max_s"))
    names = [f"p{round(x * 100)}_s" for x in quantiles]
    return agg.select("sensor", "readings", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "max_s")


def flag_agreement(curated: DataFrame) -> DataFrame:
    """Per sensor: agreement between the sender's flag and the rule flag."""
    a = F.col("anomaly")
    r = F.col("is_anomaly")
    return (
        curated.groupBy("sensor")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(a & r).alias("both"),
            F.count_if(a & ~r).alias("sender_only"),
            F.count_if(~F.coalesce(a, F.lit(False)) & r).alias("rule_only"),
            F.count_if(a.isNull()).alias("sender_missing"),
        )
        .orderBy("sensor")
    )


def alerts_daily(curated: DataFrame) -> DataFrame:
    """Flagged rows per UTC day, source and sensor, most alerts first within a day."""
    counts = curated.filter("is_anomaly").groupBy(F.to_date("event_time").alias("dt"), "source", "sensor")
    return counts.agg(F.count("*").alias("alerts")).orderBy("dt", F.desc("alerts"), F.asc_nulls_last("source"), "sensor")


def peer_bias(curated: DataFrame, sites: DataFrame) -> DataFrame:
    """Per device and sensor: how far it reads from the other devices of its city, within the alert limits.

    ``sites`` gives each ``source`` its ``city``.  Each day compares the device's mean with
    the mean of all its peers' readings; ``bias`` is the mean over the ``days`` on which
    both have readings, positive where the device reads higher.
    """
    own = (
        curated.filter(~F.col("is_anomaly") & F.col("event_time").isNotNull())
        .groupBy("source", "sensor", F.to_date("event_time").alias("dt"))
        .agg(F.sum("value").alias("total"), F.count("value").alias("n"))
        .join(sites.select("source", "city"), "source")
    )
    city = Window.partitionBy("city", "sensor", "dt")
    peers = own.withColumns({"peer_total": F.sum("total").over(city) - F.col("total"), "peer_n": F.sum("n").over(city) - F.col("n")})
    difference = F.col("total") / F.col("n") - F.col("peer_total") / F.col("peer_n")
    return (
        peers.filter("peer_n > 0")
        .groupBy("source", "sensor", "city")
        .agg(F.count("*").alias("days"), F.avg(difference).alias("bias"))
        .select("source", "sensor", "city", "days", "bias")
    )


def reconcile_zones(parsed: DataFrame, curated: DataFrame, windows: DataFrame) -> DataFrame:
    """Per sensor text and UTC date: rows of two zones and the readings that ``windows`` count.

    The counts of each zone are laid over each other and summed, so null sensors and dates
    are groups like any other.
    """
    names = ["parsed_rows", "curated_rows", "windowed_rows"]
    parts = [
        rows.groupBy("sensor", F.to_date(time).alias("dt")).agg(count.alias(name))
        for name, rows, time, count in zip(
            names, (parsed, curated, windows), ("event_time", "event_time", "window_start"),
            (F.count(F.lit(1)), F.count(F.lit(1)), F.sum("obs_count")),
        )
    ]
    both = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]
    return both.groupBy("sensor", "dt").agg(*sums).withColumn("not_windowed", F.col("curated_rows") - F.col("windowed_rows"))
