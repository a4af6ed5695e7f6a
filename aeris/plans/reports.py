"""Dashboard report jobs over the marts.

Each job takes ``marts_dir``, the folder where a refresh wrote its marts, and
then reads nothing but the marts it needs; the alert marts there have the
clock of that refresh. Without it the marts are computed from the base tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeris.operators import marts as mart_ops
from aeris.operators import reports
from aeris.plans import marts
from aeris.plans.marts import ALERTS_AS_OF, mart
from aeris.session import materialize

# Location shown by default in the explorer, forecast and alert views.
DEFAULT_LOCATION = "Harrowmere"


def risk_ranking(spark: SparkSession, tables_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Latest readings ranked by environmental risk score, highest first."""
    return reports.risk_ranking(mart(marts.latest_risk, spark, tables_dir, marts_dir))


def risk_order(spark: SparkSession, tables_dir: str, ascending: bool = False, marts_dir: str | None = None) -> DataFrame:
    """Locations ordered by latest score, with the label as an ordinal."""
    return reports.risk_order(mart(marts.latest_risk, spark, tables_dir, marts_dir), ascending)


def hourly_history(spark: SparkSession, tables_dir: str, marts_dir: str | None = None) -> DataFrame:
    """All hourly-risk rows with a time, oldest first."""
    return reports.hourly_history(mart(marts.hourly_risk, spark, tables_dir, marts_dir))


def location_history(spark: SparkSession, tables_dir: str, city_name: str = DEFAULT_LOCATION, marts_dir: str | None = None) -> DataFrame:
    """One location name's hourly history, oldest first."""
    return reports.location_history(mart(marts.hourly_risk, spark, tables_dir, marts_dir), city_name)


def forecast_history(spark: SparkSession, tables_dir: str, city_name: str | None = None, marts_dir: str | None = None) -> DataFrame:
    """Rows with a baseline forecast; oldest first, or newest first for one name."""
    return reports.forecast_history(mart(marts.aqi_forecast, spark, tables_dir, marts_dir), city_name)


def scored_history(spark: SparkSession, tables_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Hours with a z-score, newest first."""
    return reports.scored_history(mart(marts.aqi_anomalies, spark, tables_dir, marts_dir))


def flagged_anomalies(spark: SparkSession, tables_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Hours flagged as AQI spikes, newest first."""
    return reports.flagged_anomalies(mart(marts.aqi_anomalies, spark, tables_dir, marts_dir))


def metric_series(spark: SparkSession, tables_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Hourly and forecast rows as long (chart, metric, value) series."""
    risk = mart(marts.hourly_risk, spark, tables_dir, marts_dir)
    if marts_dir:
        forecast = mart(marts.aqi_forecast, spark, tables_dir, marts_dir)
    else:  # both series come from the hub, which is computed once
        risk = materialize(risk.select(*dict.fromkeys([*mart_ops.SERIES_BASE, *reports.HISTORY_COLUMNS])))
        forecast = mart_ops.aqi_forecast(mart_ops.aqi_series_stats(risk))
    return reports.metric_series(reports.hourly_history(risk, ordered=False),
                                 reports.forecast_history(forecast, ordered=False))


def location_options(spark: SparkSession, tables_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Sorted distinct location names for the explorer and forecast views.

    A location has a forecast from its second reading on, so counting is
    enough: no forecast is computed.
    """
    risk = mart(marts.hourly_risk, spark, tables_dir, marts_dir).where("observation_time IS NOT NULL")
    locations = materialize(risk.groupBy("city_id", "city_name").agg(F.count("us_aqi").alias("readings")))
    return reports.location_options(locations, locations.where("readings > 1"))


def quality_report(spark: SparkSession, tables_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Data-quality rows with readable names and Mountain Time."""
    return reports.quality_report(mart(marts.data_quality_summary, spark, tables_dir, marts_dir))


def alert_ranking(spark: SparkSession, tables_dir: str, as_of=ALERTS_AS_OF, marts_dir: str | None = None) -> DataFrame:
    """Locations ranked by active alerts and severity."""
    return reports.alert_ranking(mart(marts.alert_summary, spark, tables_dir, marts_dir, as_of))


def alerted_locations(spark: SparkSession, tables_dir: str, as_of=ALERTS_AS_OF, marts_dir: str | None = None) -> DataFrame:
    """Locations with an active alert, in ranking order."""
    return reports.alerted_locations(mart(marts.alert_summary, spark, tables_dir, marts_dir, as_of))


def location_alert_context(spark: SparkSession, tables_dir: str, city_name: str = DEFAULT_LOCATION,
                           as_of=ALERTS_AS_OF, marts_dir: str | None = None) -> DataFrame:
    """Alert count, highest severity and banner for one location name."""
    return reports.location_alert_context(mart(marts.alert_summary, spark, tables_dir, marts_dir, as_of), city_name)


def overview_kpis(spark: SparkSession, tables_dir: str, marts_dir: str | None = None) -> DataFrame:
    return reports.overview_kpis(mart(marts.latest_risk, spark, tables_dir, marts_dir))


def alert_kpis(spark: SparkSession, tables_dir: str, as_of=ALERTS_AS_OF, marts_dir: str | None = None) -> DataFrame:
    return reports.alert_kpis(mart(marts.alert_summary, spark, tables_dir, marts_dir, as_of))


def anomaly_kpis(spark: SparkSession, tables_dir: str, marts_dir: str | None = None) -> DataFrame:
    return reports.anomaly_kpis(mart(marts.aqi_anomalies, spark, tables_dir, marts_dir))


def forecast_kpis(spark: SparkSession, tables_dir: str, marts_dir: str | None = None) -> DataFrame:
    return reports.forecast_kpis(mart(marts.aqi_forecast, spark, tables_dir, marts_dir))
