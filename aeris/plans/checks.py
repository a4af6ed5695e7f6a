"""Data-quality check jobs over the base tables and the current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeris.operators import quality
from aeris.plans import current
from aeris.plans.refresh import check_suite
from aeris.session import ensure_session_settings
from aeris.sources.tables import Tables

# Columns the base tables declare required.
REQUIRED_COLUMNS = (
    ("cities", ("city_id", "city_name", "country", "latitude", "longitude", "timezone")),
    ("weather_hourly", ("city_id", "observation_time", "source")),
    ("air_quality_hourly", ("city_id", "observation_time", "source")),
    ("weather_alerts", ("alert_id",)),
    ("api_requests", ("request_id", "source", "endpoint")),
)
REFERENCING_TABLES = ("weather_hourly", "air_quality_hourly", "weather_alerts", "api_requests")

__all__ = ["check_not_null", "check_unique", "check_references", "check_suite"]


def _union(parts):
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every required column of the base tables, zero counts included."""
    ensure_session_settings(spark)
    t = Tables(spark, tables_dir)
    return _union([quality.null_counts(getattr(t, name), name, cols) for name, cols in REQUIRED_COLUMNS])


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated location ids, location natural keys and location-hours of the current hourly tables."""
    ensure_session_settings(spark)
    cities = Tables(spark, tables_dir).cities
    return _union([
        quality.repeated_keys(cities, "cities_city_id", ["city_id"]),
        quality.repeated_keys(cities, "cities_natural_key", ["city_name", "state_region", "country"]),
        quality.repeated_keys(current.weather_upsert(spark, tables_dir), "weather_location_hour",
                              ["city_id", "observation_time"]),
        quality.repeated_keys(current.air_quality_upsert(spark, tables_dir), "air_quality_location_hour",
                              ["city_id", "observation_time"]),
    ])


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per table whose location id matches no location."""
    ensure_session_settings(spark)
    t = Tables(spark, tables_dir)
    return _union([quality.orphan_references(getattr(t, name), name, t.cities) for name in REFERENCING_TABLES])
