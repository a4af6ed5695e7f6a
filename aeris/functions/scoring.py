"""Risk score and the trailing-statistics expressions.

The score is computed on exact decimals (the measures are decimal(18,6) and
the weights are decimal literals) so band edges such as 25 or 50 are hit
exactly; it is cast to double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeris.config import RISK, RiskModel


def _dec(text: str) -> Column:
    return F.expr(f"CAST({text} AS DECIMAL(10, 4))")


def risk_score(aqi: Column, pm2_5: Column, apparent_temp: Column, wind: Column, uv: Column,
               model: RiskModel = RISK) -> Column:
    """0.70*AQI + 0.20*PM2.5 (NULL as 0) plus heat, calm-air and UV bonuses, clamped; never NULL."""
    zero = F.lit(0)
    base = F.coalesce(aqi, zero) * _dec(model.aqi_weight) + F.coalesce(pm2_5, zero) * _dec(model.pm2_5_weight)
    heat = F.when(apparent_temp >= F.lit(model.heat_threshold), F.lit(model.heat_bonus)).otherwise(zero)
    calm = F.when((wind <= F.lit(model.calm_wind_max)) & (aqi >= F.lit(model.calm_aqi_min)),
                  F.lit(model.calm_bonus)).otherwise(zero)
    sun = F.when(uv >= F.lit(model.uv_threshold), F.lit(model.uv_bonus)).otherwise(zero)
    raw = base + heat + calm + sun
    clamped = F.least(F.lit(model.score_max), F.greatest(F.lit(model.score_min), raw))
    return clamped.cast("double")


def to_fahrenheit(celsius: Column) -> Column:
    """c*9/5+32 on exact decimals, to one decimal, halves away from zero."""
    return F.round(celsius * F.lit(9) / F.lit(5) + F.lit(32), 1).cast("double")


def latest_ingest(a: Column, b: Column) -> Column:
    """The later of two ingest times, skipping NULL."""
    return F.greatest(a, b)


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """(value - mean) / stddev; NULL when stddev is NULL or 0."""
    return F.when(stddev.isNull() | (stddev == F.lit(0.0)), F.lit(None).cast("double")).otherwise(
        (value.cast("double") - mean) / stddev
    )


def is_anomaly(z: Column, threshold: str = RISK.anomaly_threshold) -> Column:
    """One-sided spike flag: z >= threshold; NULL z gives false."""
    return F.coalesce(z >= F.lit(float(threshold)), F.lit(False))


def forecast_baseline(*candidates: Column) -> Column:
    """First non-NULL of the candidate forecasts."""
    return F.coalesce(*candidates)


def absolute_error(actual: Column, forecast: Column) -> Column:
    """|actual - forecast|; NULL without a forecast."""
    return F.abs(actual.cast("double") - forecast)
