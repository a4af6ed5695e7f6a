"""Analysis jobs: per-location rollups, freshness and write-log diagnostics.

Rollups of marts take ``marts_dir``, the folder where a refresh wrote them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeris.operators import analysis, forecasting
from aeris.plans import current, marts
from aeris.session import ensure_session_settings, materialize
from aeris.sources.sinks import Warehouse
from aeris.sources.schemas import INTEGER_MEASURES, WEATHER_MEASURES
from aeris.sources.tables import Tables

# Default reporting clock of the freshness job; callers pass the run's clock.
FRESHNESS_AS_OF = "2026-06-30 12:00:00"

# Default reporting clock of the exposure job: the end of the last whole month.
EXPOSURE_AS_OF = "2026-07-01 00:00:00"

# Default end of the readings that the trained forecast learns from.
TRAINED_UPTO = "2026-06-01 00:00:00"


def daily_city_risk(spark: SparkSession, tables_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Daily rollup of hourly risk per location."""
    return analysis.daily_city_risk(marts.mart(marts.bi_hourly_trends, spark, tables_dir, marts_dir))


def bi_region_risk(spark: SparkSession, tables_dir: str, out_dir: str | None = None, marts_dir: str | None = None) -> DataFrame:
    """Write the BI table of monthly risk per region, country and over all."""
    found = analysis.bi_region_risk(marts.mart(marts.bi_hourly_trends, spark, tables_dir, marts_dir))
    return Warehouse.for_job(spark, "bi_region_risk", out_dir).replace(found, "mart_bi_region_risk")


def forecast_error_by_city(spark: SparkSession, tables_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Baseline-forecast accuracy per location."""
    return analysis.forecast_error_by_city(marts.mart(marts.aqi_forecast, spark, tables_dir, marts_dir))


def anomaly_counts_by_city(spark: SparkSession, tables_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Scored and flagged hours, largest z-score and last spike per location."""
    return analysis.anomaly_counts_by_city(marts.mart(marts.aqi_anomalies, spark, tables_dir, marts_dir))


def city_freshness(spark: SparkSession, tables_dir: str, as_of=FRESHNESS_AS_OF, max_age_hours: float = 6.0) -> DataFrame:
    """Per-location age of the last ingest of both hourly feeds at ``as_of``."""
    return analysis.city_freshness(
        current.stage_cities(spark, tables_dir), current.weather_upsert(spark, tables_dir),
        current.air_quality_upsert(spark, tables_dir), as_of, max_age_hours)


def revision_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each location-hour was rewritten in each hourly log."""
    ensure_session_settings(spark)
    t = Tables(spark, tables_dir)
    return analysis.revision_counts(t.air_quality_hourly, "air_quality_hourly", "us_aqi").unionByName(
        analysis.revision_counts(t.weather_hourly, "weather_hourly", "temperature_2m"))


def late_rows(spark: SparkSession, tables_dir: str, max_delay_hours: int = 48) -> DataFrame:
    """Writes that arrived long after their hour, and whether they are current."""
    ensure_session_settings(spark)
    t = Tables(spark, tables_dir)
    return analysis.late_rows(t.air_quality_hourly, "air_quality_hourly", max_delay_hours).unionByName(
        analysis.late_rows(t.weather_hourly, "weather_hourly", max_delay_hours))


def namesake_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location names shared by several ids."""
    ensure_session_settings(spark)
    return analysis.namesake_locations(Tables(spark, tables_dir).cities)


def alert_city_reassignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts written for several locations and where each ends up."""
    ensure_session_settings(spark)
    t = Tables(spark, tables_dir)
    return analysis.alert_city_reassignments(t.weather_alerts, t.cities)


def source_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location-hours where a second source multiplies hourly-risk rows."""
    return analysis.source_conflicts(
        current.stage_air_quality(spark, tables_dir), current.stage_weather(spark, tables_dir),
        current.stage_cities(spark, tables_dir))


def aqi_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate AQI median, p90 and p99 per location over the current table."""
    return analysis.aqi_quantiles_approx(current.air_quality_upsert(spark, tables_dir))


def distinct_hours_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct hours per location in each hourly log."""
    ensure_session_settings(spark)
    t = Tables(spark, tables_dir)
    return analysis.distinct_hours_approx(t.air_quality_hourly, "air_quality_hourly").unionByName(
        analysis.distinct_hours_approx(t.weather_hourly, "weather_hourly"))


def aqi_forecast_horizon(spark: SparkSession, tables_dir: str, horizon: int = 24) -> DataFrame:
    """Each location's AQI series extended ``horizon`` hours by the recursive 6-reading mean."""
    return analysis.aqi_forecast_horizon(marts.hourly_risk(spark, tables_dir), horizon)


def risk_by_hour_of_day(spark: SparkSession, tables_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Mean and peak risk per location and wall-clock hour of the day."""
    return analysis.risk_by_hour_of_day(marts.mart(marts.bi_hourly_trends, spark, tables_dir, marts_dir))


def alert_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alert's first write and every write that changed its severity or expiry."""
    ensure_session_settings(spark)
    return analysis.alert_revisions(Tables(spark, tables_dir).weather_alerts)


def stale_forecast_hours(spark: SparkSession, tables_dir: str, as_of=FRESHNESS_AS_OF) -> DataFrame:
    """Past hours per location whose current air-quality value is still a pre-hour forecast."""
    return analysis.stale_forecast_hours(current.air_quality_upsert(spark, tables_dir), as_of)


def daily_alert_exposure(spark: SparkSession, tables_dir: str, as_of=EXPOSURE_AS_OF) -> DataFrame:
    """Hours under an active alert and the highest severity, per location and day up to ``as_of``."""
    ensure_session_settings(spark)
    t = Tables(spark, tables_dir)
    return analysis.daily_alert_exposure(current.alerts_upsert(spark, tables_dir), t.weather_alerts, t.cities, as_of)


def alert_conditions(spark: SparkSession, tables_dir: str, as_of=EXPOSURE_AS_OF, marts_dir: str | None = None) -> DataFrame:
    """Air quality and risk at each alert's location while it was in force."""
    ensure_session_settings(spark)
    t = Tables(spark, tables_dir)
    held = analysis.alerts_in_force(current.alerts_upsert(spark, tables_dir), t.weather_alerts, t.cities, as_of)
    return analysis.alert_conditions(materialize(held), marts.mart(marts.hourly_risk, spark, tables_dir, marts_dir))


def unhealthy_episodes(spark: SparkSession, tables_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Spells of unhealthy air per location."""
    return analysis.unhealthy_episodes(marts.mart(marts.hourly_risk, spark, tables_dir, marts_dir))


def aqi_weather_correlation(spark: SparkSession, tables_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Correlation of AQI with every weather quantity, per location."""
    measures = [m for m in WEATHER_MEASURES if m not in INTEGER_MEASURES]
    return analysis.aqi_weather_correlation(marts.mart(marts.hourly_risk, spark, tables_dir, marts_dir), measures)


def feed_forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the feed's own AQI forecasts by hours ahead."""
    ensure_session_settings(spark)
    return analysis.feed_forecast_accuracy(Tables(spark, tables_dir).air_quality_hourly)


def trained_aqi_forecast(spark: SparkSession, tables_dir: str, split=TRAINED_UPTO, marts_dir: str | None = None) -> DataFrame:
    """A forecast learned from readings before ``split``, next to the baseline forecast, for those after it."""
    series = marts.mart(marts.aqi_forecast, spark, tables_dir, marts_dir)
    return forecasting.trained_aqi_forecast(series if marts_dir else materialize(series), split)
