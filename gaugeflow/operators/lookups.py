"""Lookups against the small dimensions: sensor catalog, cities, sites, weather.

Dimensions join without hints: Spark broadcasts what is below its size threshold and
joins a device registry that has outgrown it with a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions import json as J
from gaugeflow.functions.text import lookup_key
from gaugeflow.operators.asof import join_as_of
from gaugeflow.operators.reports import EXACT_SUM_TYPE

DEFAULT_CITY = "port_elnar"
WEATHER_UNAVAILABLE = "Weather service unavailable."


def with_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``catalog_unit, nominal_low, nominal_high`` by exact sensor name (nulls when unknown)."""
    cat = catalog.select(
        F.col("sensor").alias("_cat_sensor"), F.col("unit").alias("catalog_unit"), "nominal_low", "nominal_high"
    )
    return df.join(cat, F.col("sensor") == F.col("_cat_sensor"), "left").drop("_cat_sensor")


def known(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows whose sensor is exactly a catalog sensor."""
    names = catalog.select(F.col("sensor").alias("_cat_sensor"))
    return df.join(names, F.col("sensor") == F.col("_cat_sensor"), "left_semi")


def unknown(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows whose non-null sensor is not exactly a catalog sensor."""
    names = catalog.select(F.col("sensor").alias("_cat_sensor"))
    return df.filter(F.col("sensor").isNotNull()).join(names, F.col("sensor") == F.col("_cat_sensor"), "left_anti")


def unknown_sensor_summary(unknown_rows: DataFrame) -> DataFrame:
    """Per unknown sensor text: rows and first / last event time."""
    return unknown_rows.groupBy("sensor").agg(
        F.count(F.lit(1)).alias("readings"), F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def unit_mismatches(curated: DataFrame, catalog: DataFrame) -> DataFrame:
    """Readings of catalog sensors whose unit is missing or differs, per sensor and unit."""
    cat = catalog.select(F.col("sensor").alias("_cat_sensor"), F.col("unit").alias("catalog_unit"))
    joined = curated.join(cat, F.col("sensor") == F.col("_cat_sensor"), "inner")
    bad = joined.filter(F.col("unit").isNull() | (F.col("unit") != F.col("catalog_unit")))
    return bad.groupBy("sensor", "unit", "catalog_unit").agg(F.count(F.lit(1)).alias("readings"))


def resolve_cities(sites: DataFrame, cities: DataFrame, default: str = DEFAULT_CITY) -> DataFrame:
    """Per site: the lower-cased, trimmed city key and its coordinates, or ``rejected``."""
    key = F.coalesce(lookup_key(F.col("city")), F.lit(default))
    cs = cities.select(F.col("city").alias("_city"), "latitude", "longitude")
    joined = sites.select("source", key.alias("city_key")).join(cs, F.col("city_key") == F.col("_city"), "left")
    status = F.when(F.col("_city").isNotNull(), "resolved").otherwise("rejected")
    return joined.select("source", "city_key", status.alias("status"), "latitude", "longitude")


def parse_weather(responses: DataFrame) -> DataFrame:
    """Flat current-weather observations from stored response bodies.

    The body is parsed once as a strict JSON object; the fields of its
    ``current`` object are typed by their JSON type, so an absent field, a
    wrong type, a non-JSON body or a body without ``current`` give nulls.
    """
    parsed = J.explode_object(responses.withColumn("_body", F.col("body")), "_body", ["current"])
    cur = F.col("current")
    return parsed.select(
        "response_id",
        lookup_key(F.col("city")).alias("city"),
        J.typed_at(cur, "$.temperature_2m", "double").alias("temperature_c"),
        J.typed_at(cur, "$.relative_humidity_2m", "double").alias("humidity_pct"),
        J.typed_at(cur, "$.wind_speed_10m", "double").alias("wind_speed_kmh"),
        J.typed_at(cur, "$.weather_code", "int").alias("weather_code"),
        J.typed_at(cur, "$.time", "string").alias("observed_time"),
        "fetched_at",
    )


def latest_weather(observations: DataFrame) -> DataFrame:
    """Per city: the latest observation with a temperature, by fetch time then response id."""
    usable = observations.filter(F.col("temperature_c").isNotNull())
    best = F.max_by(F.struct("temperature_c", "fetched_at"), F.struct("fetched_at", "response_id"))
    agg = usable.groupBy("city").agg(best.alias("_w"))
    return agg.select("city", F.col("_w.temperature_c").alias("outdoor_temp_c"),
                      F.col("_w.fetched_at").alias("weather_fetched_at"))


def above_outdoor(digits: int | None) -> Column:
    """Reading minus outdoor temperature, of the temperature sensor only."""
    diff = F.col("value") - F.col("outdoor_temp_c")
    if digits is not None:
        # The difference of the values as written, so that 3.055 rounds up.
        exact = F.col("value").cast(EXACT_SUM_TYPE) - F.col("outdoor_temp_c").cast(EXACT_SUM_TYPE)
        diff = F.round(exact, digits).cast("double")
    return F.when(F.col("sensor") == "temperature", diff)


def weather_at_reading(curated: DataFrame, resolved_sites: DataFrame, observations: DataFrame,
                       digits: int | None = 2) -> DataFrame:
    """Every reading of a resolved site beside the weather that its city had when it was taken.

    That is the last observation with a temperature fetched by then, however old; ties go to
    the greater ``response_id``.  Readings without one keep nulls.
    """
    sites = resolved_sites.filter(F.col("status") == "resolved").select("source", F.col("city_key").alias("city"))
    readings = curated.select("partition", "offset", "source", "sensor", "value", "event_time").join(sites, "source")
    weather = observations.filter(F.col("temperature_c").isNotNull()).select(
        "city", F.col("temperature_c").alias("outdoor_temp_c"), F.col("fetched_at").alias("weather_fetched_at"), "response_id"
    )
    rows = join_as_of(readings, weather, ["city"], "event_time", "weather_fetched_at", order=["response_id"])
    return rows.select("partition", "offset", "source", "sensor", "city", "value", "event_time", "outdoor_temp_c",
                       "weather_fetched_at", above_outdoor(digits).alias("outdoor_vs_sensor_temp"))


def enrich(latest: DataFrame, resolved_sites: DataFrame, weather: DataFrame, digits: int | None = 2) -> DataFrame:
    """Latest readings of resolved sites beside their city's latest weather.

    ``outdoor_vs_sensor_temp`` is reading minus outdoor temperature for the
    temperature sensor only (null when either is null); a city without
    weather keeps its rows with a warning.
    """
    sites = resolved_sites.filter(F.col("status") == "resolved").select("source", F.col("city_key").alias("city"))
    rows = latest.join(sites, "source", "inner").join(weather, "city", "left")
    return rows.select(
        "source", "sensor", "city", "value", "event_time", "outdoor_temp_c", "weather_fetched_at",
        above_outdoor(digits).alias("outdoor_vs_sensor_temp"),
        F.when(F.col("weather_fetched_at").isNull(), F.lit(WEATHER_UNAVAILABLE)).alias("warning"),
    )


def indoor_outdoor_daily(curated: DataFrame, resolved_sites: DataFrame, observations: DataFrame,
                         cities: DataFrame) -> DataFrame:
    """Per city and UTC day: indoor temperature from its sites against outdoor weather."""
    sites = resolved_sites.filter(F.col("status") == "resolved").select("source", F.col("city_key").alias("city"))
    indoor = (
        curated.filter(F.col("sensor") == "temperature").select("source", "value", "event_time")
        .join(sites, "source", "inner")
        .groupBy("city", F.to_date("event_time").alias("dt"))
        .agg(F.count(F.lit(1)).alias("indoor_readings"), F.avg("value").alias("indoor_mean"))
    )
    names = cities.select("city")
    outdoor = (
        observations.filter(F.col("temperature_c").isNotNull()).join(names, "city", "left_semi")
        .groupBy("city", F.to_date("fetched_at").alias("dt"))
        .agg(F.avg("temperature_c").alias("outdoor_mean"))
    )
    out = indoor.join(outdoor, ["city", "dt"], "left")
    return out.select("city", "dt", "indoor_readings", "indoor_mean", "outdoor_mean",
                      (F.col("indoor_mean") - F.col("outdoor_mean")).alias("delta"))


def site_activity(sites: DataFrame, curated: DataFrame) -> DataFrame:
    """Registered and observed sources: silent sites, unregistered sources, readings after decommission."""
    reg = sites.select("source", "decommissioned_at")
    seen = (
        curated.filter(F.col("source").isNotNull()).select("source", "event_time")
        .join(reg, "source", "left")
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("readings"), F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count_if(F.col("event_time") >= F.col("decommissioned_at")).alias("after_decommission"),
        )
    )
    registered = sites.select("source", F.lit(True).alias("registered"))
    out = registered.join(seen, "source", "full")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "source", F.coalesce("registered", F.lit(False)).alias("registered"),
        F.coalesce("readings", zero).alias("readings"), "first_seen", "last_seen",
        F.coalesce("after_decommission", zero).alias("after_decommission"),
    )
