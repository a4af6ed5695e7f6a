"""Current tables (last write wins) and the staging views over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeris.operators import marts, upsert
from aeris.session import ensure_session_settings
from aeris.sources.tables import Tables


def weather_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse the weather write log into the current weather table."""
    ensure_session_settings(spark)
    return upsert.hourly_upsert(Tables(spark, tables_dir).weather_hourly)


def air_quality_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse the air-quality write log into the current air-quality table."""
    ensure_session_settings(spark)
    return upsert.hourly_upsert(Tables(spark, tables_dir).air_quality_hourly)


def alerts_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse the alert write log into the current alert table, one row per alert id."""
    ensure_session_settings(spark)
    t = Tables(spark, tables_dir)
    return upsert.alerts_upsert(t.weather_alerts, t.cities)


def stage_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view of the location table: every row, nine columns."""
    ensure_session_settings(spark)
    return marts.stage_cities(Tables(spark, tables_dir).cities)


def stage_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view of the current weather table."""
    return marts.stage_weather(weather_upsert(spark, tables_dir))


def stage_air_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view of the current air-quality table."""
    return marts.stage_air_quality(air_quality_upsert(spark, tables_dir))
