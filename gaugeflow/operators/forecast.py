"""Forecasts of hourly averages from the daily cycle of each sensor."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_cycle(readings: DataFrame) -> DataFrame:
    """``sensor, hour, forecast``: the expected value of each sensor at each UTC hour of the day.

    It lies between the mean of that hour and the mean of all readings, the nearer to the
    latter the less the hours of the sensor differ beyond what chance explains.
    """
    hours = readings.groupBy("sensor", F.hour("event_time").alias("hour")).agg(
        F.count("*").alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("spread")
    )
    per_hour = F.struct("hour", "n", "mean")
    whole = hours.groupBy("sensor").agg(
        F.collect_list(per_hour).alias("hours"),  # at most 24
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("level"),
        (F.sum(F.col("n") * F.col("spread")) / F.sum("n")).alias("noise"),
        F.coalesce(F.var_samp("mean"), F.lit(0.0)).alias("apart"), F.avg(1 / F.col("n")).alias("share"),
    )
    cycle = F.greatest(F.col("apart") - F.col("noise") * F.col("share"), F.lit(0.0))
    known = whole.select(
        "sensor", "level", "noise", cycle.alias("cycle"),
        F.map_from_entries(F.transform("hours", lambda h: F.struct(h["hour"], h))).alias("hours"),
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"),
    )
    here = F.col("hours")[F.col("hour")]
    weight = F.when(F.col("cycle") > 0, F.col("cycle") / (F.col("cycle") + F.col("noise") / here["n"])).otherwise(0.0)
    forecast = F.col("level") + F.coalesce(weight * (here["mean"] - F.col("level")), F.lit(0.0))
    return known.select("sensor", "hour", forecast.alias("forecast"))


def forecast_hours(readings: DataFrame, cutoff: dt.datetime, days: int = 7) -> DataFrame:
    """Per sensor and hour of the ``days`` from ``cutoff``: the forecast beside what was measured.

    Only readings before ``cutoff`` are learned from; sensors without any have no forecast.
    """
    start = F.lit(cutoff)
    end = F.lit(cutoff + dt.timedelta(days=days))
    hours = F.sequence(start, end - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    cycle = daily_cycle(readings.filter(F.col("event_time") < start))
    ahead = cycle.withColumn("hour_start", F.explode(F.filter(hours, lambda h: F.hour(h) == F.col("hour"))))
    measured = readings.filter((F.col("event_time") >= start) & (F.col("event_time") < end)).groupBy(
        "sensor", F.date_trunc("hour", "event_time").alias("hour_start")
    ).agg(F.count("*").alias("readings"), F.avg("value").alias("actual_avg"))
    return ahead.join(measured, ["sensor", "hour_start"], "left").select(
        "sensor", "hour_start", "forecast", F.coalesce("readings", F.lit(0)).alias("readings"), "actual_avg"
    )
