"""Thresholds, weights and names that define the risk model.

All values are parameters with defaults; operators take a ``RiskModel`` so a
caller can change a threshold without touching the code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class RiskModel:
    # Upper inclusive edges of the US AQI bands and their names, lowest first;
    # values above the last edge are the final category.
    aqi_band_edges: tuple[int, ...] = (50, 100, 150, 200, 300)
    aqi_band_names: tuple[str, ...] = (
        "Good",
        "Moderate",
        "Unhealthy for Sensitive Groups",
        "Unhealthy",
        "Very Unhealthy",
        "Hazardous",
    )
    # Score weights (exact decimals) and bonuses.
    aqi_weight: str = "0.70"
    pm2_5_weight: str = "0.20"
    heat_threshold: int = 95  # compared with apparent temperature as stored
    heat_bonus: int = 10
    calm_wind_max: int = 3
    calm_aqi_min: int = 100
    calm_bonus: int = 5
    uv_threshold: int = 8
    uv_bonus: int = 5
    score_min: int = 0
    score_max: int = 100
    # Upper inclusive edges of the risk labels and their names.
    risk_label_edges: tuple[int, ...] = (25, 50, 75)
    risk_label_names: tuple[str, ...] = ("Low", "Moderate", "High", "Severe")
    # Trailing statistics.
    anomaly_window: int = 24
    anomaly_threshold: str = "2.5"
    forecast_windows: tuple[int, int] = (6, 12)


@dataclass(frozen=True)
class AlertModel:
    # Alert severities and their ranks, highest first; anything else ranks 0.
    severity_ranks: tuple[tuple[str, int], ...] = (
        ("Extreme", 5),
        ("Severe", 4),
        ("Moderate", 3),
        ("Minor", 2),
        ("Unknown", 1),
    )
    no_severity_label: str = "None"
    active_status: str = "Actual"


@dataclass(frozen=True)
class Display:
    zone: str = "America/Denver"
    suffix: str = "MT"


@dataclass(frozen=True)
class Feeds:
    weather_source: str = "open_meteo_weather"
    weather_endpoint: str = "forecast"
    air_quality_source: str = "open_meteo_air_quality"
    air_quality_endpoint: str = "air-quality"
    alerts_source: str = "noaa_nws_alerts"
    alerts_endpoint: str = "alerts/active"
    forecast_days: int = 2
    alerts_accept: str = "application/geo+json"
    # Table names as published to BI tools and monitoring rows.
    weather_table: str = "raw.open_meteo_weather_hourly"
    air_quality_table: str = "raw.open_meteo_air_quality_hourly"
    alerts_table: str = "raw.noaa_weather_alerts"
    request_log_table: str = "raw.api_requests"
    hourly_risk_table: str = "analytics.mart_city_hourly_risk"
    extra: dict = field(default_factory=dict)


RISK = RiskModel()
ALERTS = AlertModel()
DISPLAY = Display()
FEEDS = Feeds()
