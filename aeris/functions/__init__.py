"""Scalar ``Column`` expressions: all run inside Spark's generated code."""

from aeris.functions.alerts import alert_presence, array_value, audit_columns, wall_clock
from aeris.functions.bands import (
    aqi_category,
    label_rank,
    risk_label,
    severity_label,
    severity_rank,
)
from aeris.functions.scoring import (
    absolute_error,
    forecast_baseline,
    is_anomaly,
    latest_ingest,
    risk_score,
    to_fahrenheit,
    z_score,
)
from aeris.functions.timefmt import display_time, parse_wall_clock, wall_clock_shape
from aeris.functions.text import alert_banner, display_table_name, shortest_double_text

__all__ = [
    "absolute_error",
    "alert_presence",
    "array_value",
    "audit_columns",
    "wall_clock",
    "alert_banner",
    "aqi_category",
    "display_table_name",
    "display_time",
    "forecast_baseline",
    "is_anomaly",
    "label_rank",
    "latest_ingest",
    "parse_wall_clock",
    "risk_label",
    "risk_score",
    "severity_label",
    "severity_rank",
    "shortest_double_text",
    "to_fahrenheit",
    "wall_clock_shape",
    "z_score",
]
