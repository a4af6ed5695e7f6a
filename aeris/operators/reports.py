"""Dashboard queries over the marts: rankings, histories, KPIs and slices.

These read the stored marts; none collects rows to the driver. Rankings get
positions from ``with_position`` (range-partitioned, no single-task window);
plain histories use a distributed ``orderBy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeris.config import ALERTS, RISK
from aeris.functions import bands
from aeris.functions.text import alert_banner, display_table_name
from aeris.functions.timefmt import display_time
from aeris.operators.analysis import ERROR_SCALE, exact_mean
from aeris.operators.ordering import with_position

HISTORY_COLUMNS = [
    "city_name", "state_region", "country", "observation_time", "us_aqi", "pm2_5", "pm10", "ozone",
    "apparent_temperature_c", "apparent_temperature_f", "wind_speed_10m", "uv_index",
    "environmental_risk_score", "risk_label", "aqi_category",
]
FORECAST_COLUMNS = [
    "city_name", "state_region", "country", "observation_time", "us_aqi", "forecast_aqi_baseline",
    "forecast_absolute_error", "forecast_aqi_category", "pm2_5", "pm10", "ozone",
    "environmental_risk_score", "risk_label",
]
SCORED_COLUMNS = [
    "city_name", "state_region", "country", "observation_time", "us_aqi", "pm2_5", "pm10", "ozone",
    "environmental_risk_score", "risk_label", "rolling_avg_aqi_24h", "rolling_std_aqi_24h", "aqi_z_score",
    "is_aqi_anomaly",
]
FLAGGED_COLUMNS = [
    "city_name", "state_region", "country", "observation_time", "us_aqi", "rolling_avg_aqi_24h", "aqi_z_score",
    "environmental_risk_score", "risk_label", "pm2_5", "pm10", "ozone",
]
RANKING_COLUMNS = [
    "city_id", "city_name", "state_region", "country", "observation_time", "us_aqi", "pm2_5", "pm10", "ozone",
    "apparent_temperature_c", "apparent_temperature_f", "wind_speed_10m", "uv_index",
    "environmental_risk_score", "risk_label", "aqi_category", "latest_ingested_at",
]
ALERT_RANKING_COLUMNS = [
    "city_id", "city_name", "state_region", "country", "active_alert_count", "highest_alert_severity",
    "latest_alert_event", "latest_alert_headline", "latest_alert_urgency", "latest_alert_certainty",
    "latest_alert_expires_at", "has_active_alert",
]
ALERTED_COLUMNS = [
    "city_id", "city_name", "state_region", "active_alert_count", "highest_alert_severity",
    "latest_alert_event", "latest_alert_headline", "latest_alert_expires_at",
]


def _ordered(df: DataFrame, ordered: bool, *keys: Column) -> DataFrame:
    return df.orderBy(*keys) if ordered else df


# --------------------------------------------------------------------------- rankings

def risk_ranking(latest: DataFrame) -> DataFrame:
    """Latest readings ranked by score, highest first (NULLs last), ties by id."""
    order = [F.col("environmental_risk_score").desc_nulls_last(), F.col("city_id").asc()]
    return with_position(latest.select(*RANKING_COLUMNS), order)


def risk_order(latest: DataFrame, ascending: bool = False) -> DataFrame:
    """Locations by latest score in either direction, with the label as an ordinal."""
    score = F.col("environmental_risk_score")
    key = score.asc_nulls_first() if ascending else score.desc_nulls_last()
    df = latest.select("city_id", "city_name", "environmental_risk_score", "risk_label",
                       bands.label_rank(F.col("risk_label"), RISK).alias("label_rank"))
    return with_position(df, [key, F.col("city_id").asc()])


def _alert_order() -> list[Column]:
    return [
        F.col("active_alert_count").desc(),
        bands.severity_rank(F.col("highest_alert_severity"), ALERTS).desc(),
        F.col("city_name").asc_nulls_first(),
        F.col("city_id").asc(),
    ]


def alert_ranking(summary: DataFrame) -> DataFrame:
    """Locations by active alert count, then highest severity, then name and id."""
    return with_position(summary.select(*ALERT_RANKING_COLUMNS), _alert_order())


def alerted_locations(summary: DataFrame) -> DataFrame:
    """Only locations with an active alert, in alert-ranking order, renumbered."""
    kept = summary.filter(F.col("has_active_alert")).select(*ALERTED_COLUMNS, "active_alert_count")
    return with_position(kept.select(*ALERTED_COLUMNS), _alert_order()).select(*ALERTED_COLUMNS, "position")


def location_alert_context(summary: DataFrame, city_name: str) -> DataFrame:
    """First alert-ranking row for a name: count, severity and a banner about its newest alert.

    The first row in ranking order among the namesakes is the least of the
    ranking keys, found with one aggregate instead of ranking every location.
    """
    rows = summary.filter(F.col("city_name") == F.lit(city_name))
    first = F.min(F.struct(
        (-F.col("active_alert_count")).alias("k1"),
        (-bands.severity_rank(F.col("highest_alert_severity"), ALERTS)).alias("k2"),
        F.col("city_name").alias("k3"),
        F.col("city_id").alias("k4"),
        "city_id", "city_name", "active_alert_count", "highest_alert_severity", "has_active_alert",
        "latest_alert_event", "latest_alert_headline", "latest_alert_expires_at",
    ))
    picked = rows.agg(F.count(F.lit(1)).alias("_n"), first.alias("r")).filter(F.col("_n") > 0)
    banner = F.when(F.col("r.has_active_alert"), alert_banner(
        F.col("r.latest_alert_event"), F.col("r.latest_alert_headline"), F.col("r.latest_alert_expires_at")))
    return picked.select(
        F.col("r.city_id").alias("city_id"),
        F.col("r.city_name").alias("city_name"),
        F.col("r.active_alert_count").alias("active_alert_count"),
        F.col("r.highest_alert_severity").alias("highest_alert_severity"),
        F.col("r.has_active_alert").alias("has_active_alert"),
        banner.alias("banner"),
    )


def quality_report(quality: DataFrame) -> DataFrame:
    """Data-quality rows made readable, in raw table-name order."""
    df = quality.select(
        F.col("table_name").alias("_raw"),
        display_table_name(F.col("table_name")).alias("table_name"),
        "row_count",
        display_time(F.col("earliest_observation_time")).alias("earliest_observation_time"),
        display_time(F.col("latest_observation_time")).alias("latest_observation_time"),
        display_time(F.col("latest_ingested_at")).alias("latest_ingested_at"),
        "missing_observation_time_count",
    )
    ranked = with_position(df, [F.col("_raw").asc_nulls_first(), F.col("row_count").asc()])
    return ranked.select("position", "table_name", "row_count", "earliest_observation_time",
                         "latest_observation_time", "latest_ingested_at", "missing_observation_time_count")


# --------------------------------------------------------------------------- histories

def hourly_history(risk: DataFrame, ordered: bool = True) -> DataFrame:
    """Hourly-risk rows with a time, 15 columns, oldest first."""
    df = risk.filter(F.col("observation_time").isNotNull()).select(*HISTORY_COLUMNS)
    return _ordered(df, ordered, F.col("observation_time").asc())


def location_history(risk: DataFrame, city_name: str) -> DataFrame:
    """One location name's hourly history (namesakes merge), oldest first."""
    df = risk.filter((F.col("city_name") == F.lit(city_name)) & F.col("observation_time").isNotNull())
    return df.select(*HISTORY_COLUMNS).orderBy(F.col("observation_time").asc())


def forecast_history(forecast: DataFrame, city_name: str | None = None, ordered: bool = True) -> DataFrame:
    """Rows with a baseline forecast, oldest first; for one name, newest first."""
    df = forecast.filter(F.col("forecast_aqi_baseline").isNotNull())
    if city_name is None:
        return _ordered(df.select(*FORECAST_COLUMNS), ordered, F.col("observation_time").asc())
    df = df.filter(F.col("city_name") == F.lit(city_name)).select(*FORECAST_COLUMNS)
    return _ordered(df, ordered, F.col("observation_time").desc())


def scored_history(anomalies: DataFrame) -> DataFrame:
    """Hours with a z-score, newest first."""
    df = anomalies.filter(F.col("aqi_z_score").isNotNull()).select(*SCORED_COLUMNS)
    return df.orderBy(F.col("observation_time").desc())


def flagged_anomalies(anomalies: DataFrame) -> DataFrame:
    """Only hours flagged as AQI spikes, newest first."""
    df = anomalies.filter(F.col("is_aqi_anomaly")).select(*FLAGGED_COLUMNS)
    return df.orderBy(F.col("observation_time").desc())


def metric_series(history: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Wide hourly and forecast rows to long (chart, metric, value) series."""
    def long(df, pairs):
        items = F.array(*[F.struct(F.lit(chart).alias("chart"), F.lit(m).alias("metric"),
                                   F.col(m).cast("double").alias("value")) for chart, m in pairs])
        return df.select("city_name", "observation_time", F.explode(items).alias("_s")).select(
            F.col("_s.chart").alias("chart"), "city_name", "observation_time",
            F.col("_s.metric").alias("metric"), F.col("_s.value").alias("value"))

    hourly_pairs = [("aqi", "us_aqi"), ("pollutants", "pm2_5"), ("pollutants", "pm10"), ("pollutants", "ozone"),
                    ("weather", "apparent_temperature_f"), ("weather", "wind_speed_10m"), ("weather", "uv_index")]
    forecast_pairs = [("forecast", "us_aqi"), ("forecast", "forecast_aqi_baseline")]
    return long(history, hourly_pairs).unionByName(long(forecasts, forecast_pairs))


def location_options(history: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Sorted distinct location names per view (explorer, forecast)."""
    names = (
        history.select(F.lit("explorer").alias("view"), "city_name")
        .unionByName(forecasts.select(F.lit("forecast").alias("view"), "city_name"))
        .filter(F.col("city_name").isNotNull())
        .distinct()
    )
    return with_position(names, [F.col("view").asc(), F.col("city_name").asc()], group="view")


# --------------------------------------------------------------------------- KPIs

def overview_kpis(latest: DataFrame) -> DataFrame:
    """Locations tracked, highest AQI, highest score and latest refresh; no row on empty input."""
    return latest.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("city_name").alias("cities_tracked"),
        F.max("us_aqi").alias("_aqi"),
        F.max("environmental_risk_score").alias("_score"),
        F.max("latest_ingested_at").alias("_ing"),
    ).filter(F.col("_n") > 0).select(
        F.col("cities_tracked").cast("bigint"),
        F.col("_aqi").cast("int").alias("highest_aqi"),
        F.bround(F.col("_score"), 1).alias("highest_risk_score"),
        display_time(F.col("_ing")).alias("latest_refresh"),
    )


def alert_kpis(summary: DataFrame) -> DataFrame:
    """Total active alerts and locations with one; no row on empty input."""
    return summary.agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("active_alert_count").cast("bigint").alias("active_alerts"),
        F.count_if(F.col("has_active_alert")).cast("bigint").alias("cities_with_alerts"),
    ).filter(F.col("_n") > 0).drop("_n")


def anomaly_kpis(anomalies: DataFrame) -> DataFrame:
    """Scored and flagged hours; always one row."""
    scored = F.col("aqi_z_score").isNotNull()
    return anomalies.agg(
        F.count_if(scored).cast("bigint").alias("scored_rows"),
        F.count_if(scored & F.col("is_aqi_anomaly")).cast("bigint").alias("anomaly_rows"),
    ).select(F.coalesce("scored_rows", F.lit(0)).cast("bigint").alias("scored_rows"),
             F.coalesce("anomaly_rows", F.lit(0)).cast("bigint").alias("anomaly_rows"))


def forecast_kpis(forecast: DataFrame) -> DataFrame:
    """Forecast rows and their mean absolute error over all locations; no row when none."""
    rows = forecast.filter(F.col("forecast_aqi_baseline").isNotNull())
    return rows.agg(
        F.count(F.lit(1)).alias("forecasted_rows"),
        exact_mean(F.col("forecast_absolute_error"), ERROR_SCALE).alias("_mae"),
    ).filter(F.col("forecasted_rows") > 0).select(
        F.col("forecasted_rows").cast("bigint"), F.bround(F.col("_mae"), 2).alias("avg_absolute_error"))
