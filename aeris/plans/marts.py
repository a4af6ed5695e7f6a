"""Mart jobs, each computed from the base tables of one folder.

Each job here builds its inputs from scratch, so it can run alone. The
``refresh`` jobs build all marts in one run and write the hourly-risk hub
once for its readers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeris.functions.scoring import latest_ingest
from aeris.operators import marts, upsert
from aeris.operators.joins import attach_location, attach_weather
from aeris.plans import current
from aeris.session import ensure_session_settings, materialize
from aeris.sources.sinks import DATE, Warehouse
from aeris.sources.tables import Tables

# Default reporting clocks of the alert and freshness jobs; callers pass the
# run's clock.
ALERTS_AS_OF = "2026-06-20 00:00:00"


def mart(job: Callable[..., DataFrame], spark: SparkSession, tables_dir: str, marts_dir: str | None, *args) -> DataFrame:
    """The mart that ``job`` computes: as a refresh wrote it to ``marts_dir``, or computed now if that is None."""
    if marts_dir is None:
        return job(spark, tables_dir, *args)
    ensure_session_settings(spark)
    stored = Warehouse(spark, marts_dir)
    rows = spark.read.parquet(stored.path(STORED_AS[job]))
    return stored.read_dates(STORED_AS[job]) if DATE in rows.columns else rows


def hourly_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per air-quality location-hour with weather, category, score and label."""
    return marts.hourly_risk(
        current.stage_air_quality(spark, tables_dir),
        current.stage_weather(spark, tables_dir),
        current.stage_cities(spark, tables_dir),
    )


def latest_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest hour with an AQI per location.

    These hours are found first, a few rows per location; of the weather log,
    only their writes are shuffled.
    """
    cities = current.stage_cities(spark, tables_dir)
    readings = current.stage_air_quality(spark, tables_dir).where("us_aqi IS NOT NULL").join(cities.select("city_id"), "city_id", "left_semi")
    newest = F.rank().over(Window.partitionBy("city_id").orderBy(F.desc("observation_time")))
    readings = materialize(readings.withColumn("_rank", newest).where("_rank = 1").drop("_rank"))
    hours = readings.select("city_id", "observation_time").distinct()
    weather = upsert.hourly_upsert(Tables(spark, tables_dir).weather_hourly.join(hours, ["city_id", "observation_time"], "left_semi"))
    return marts.latest_risk(marts.hourly_risk(readings, marts.stage_weather(weather), cities))


def aqi_series_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing AQI statistics; the filtered series is checkpointed once and read by both passes."""
    return marts.aqi_series_stats(hourly_risk(spark, tables_dir), materialize=True)


def aqi_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hour with an AQI scored against its previous 24 readings."""
    return marts.aqi_anomalies(aqi_series_stats(spark, tables_dir))


def aqi_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-step-ahead baseline AQI forecast for every hour with an AQI."""
    return marts.aqi_forecast(aqi_series_stats(spark, tables_dir))


def active_alerts(spark: SparkSession, tables_dir: str, as_of=ALERTS_AS_OF) -> DataFrame:
    """Alerts of the current alert table in force at ``as_of``."""
    return marts.active_alerts(current.alerts_upsert(spark, tables_dir), as_of)


def alert_summary(spark: SparkSession, tables_dir: str, as_of=ALERTS_AS_OF) -> DataFrame:
    """One row per location with its active alerts at ``as_of``."""
    return marts.alert_summary(
        current.stage_cities(spark, tables_dir), active_alerts(spark, tables_dir, as_of), as_of)


def bi_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BI table: each location's latest reading."""
    return marts.bi_risk_summary(latest_risk(spark, tables_dir))


def bi_hourly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BI table: hourly-risk rows with date and hour split out."""
    return marts.bi_hourly_trends(hourly_risk(spark, tables_dir))


def data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three monitoring rows: current weather, current air quality, hourly risk.

    The keys and ingest times of the current tables feed both their own
    profile and the hub's, so they are stored once instead of being rebuilt
    from the logs twice. No measure is read.
    """
    needed = ("city_id", "observation_time", "ingested_at")
    weather = materialize(current.weather_upsert(spark, tables_dir).select(*needed))
    air_quality = materialize(current.air_quality_upsert(spark, tables_dir).select(*needed))
    hours = air_quality.where("observation_time IS NOT NULL").select("city_id", "observation_time", F.col("ingested_at").alias("_a"))
    met = attach_location(attach_weather(hours, weather), current.stage_cities(spark, tables_dir).select("city_id"))
    risk = met.select("observation_time", latest_ingest(F.col("_a"), F.col("ingested_at")).alias("latest_ingested_at"))
    return marts.data_quality_summary(weather, air_quality, risk)


def written(job: Callable[..., DataFrame], spark: SparkSession, tables_dir: str, out_dir: str | None, *args) -> DataFrame:
    """Compute the mart of ``job``, replace its stored table whole, and return that table."""
    name = STORED_AS[job]
    return Warehouse.for_job(spark, name, out_dir).replace(job(spark, tables_dir, *args), name)


def write_hourly_risk(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the hourly-risk mart, once for all its readers."""
    return written(hourly_risk, spark, tables_dir, out_dir)


def write_alert_summary(spark: SparkSession, tables_dir: str, as_of=ALERTS_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Write the mart of active alerts per location at ``as_of``."""
    return written(alert_summary, spark, tables_dir, out_dir, as_of)


def write_bi_risk_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the BI table of each location's latest reading."""
    return written(bi_risk_summary, spark, tables_dir, out_dir)


def write_bi_hourly_trends(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the BI table of hourly trends."""
    return written(bi_hourly_trends, spark, tables_dir, out_dir)


def write_data_quality_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the monitoring profile of the hourly tables."""
    return written(data_quality_summary, spark, tables_dir, out_dir)


STORED_AS = {
    hourly_risk: "mart_city_hourly_risk",
    latest_risk: "mart_latest_city_risk",
    aqi_anomalies: "mart_aqi_anomalies",
    aqi_forecast: "mart_aqi_forecast_baseline",
    alert_summary: "mart_city_weather_alerts",
    bi_risk_summary: "mart_bi_city_risk_summary",
    bi_hourly_trends: "mart_bi_hourly_city_trends",
    data_quality_summary: "mart_data_quality_summary",
}
"""The table that a refresh writes for each mart."""
