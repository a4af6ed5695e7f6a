"""A one-step AQI forecast learned from past readings by least squares.

Each hour of the day has its own line over the last reading and the means of
the last 6 and 12. The sums that a fit needs are added up on the executors;
the caller solves 24 small systems.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeris.functions.alerts import wall_clock

INPUTS = ("previous_aqi", "rolling_avg_aqi_6h", "rolling_avg_aqi_12h")


def fit_hours(past: DataFrame) -> dict[int, list[float]]:
    """For each hour of the day the constant and the weights of ``INPUTS`` that fit ``us_aqi`` best in ``past``."""
    terms = [F.lit(1.0), *(F.col(c).cast("double") for c in INPUTS)]
    products = [F.sum(a * b) for i, a in enumerate(terms) for b in terms[i:]] + [F.sum(a * F.col("us_aqi").cast("double")) for a in terms]
    known = past.dropna(subset=["us_aqi", *INPUTS])
    fitted, size = {}, len(terms)
    for hour, *sums in known.groupBy(F.hour("observation_time")).agg(*products).collect():  # 24 rows
        system = np.zeros((size, size))
        system[np.triu_indices(size)] = sums[:-size]
        system += np.triu(system, 1).T
        fitted[hour] = np.linalg.lstsq(system, np.array(sums[-size:]), rcond=1e-10)[0].tolist()
    return fitted


def forecast(fitted: dict[int, list[float]], otherwise: Column) -> Column:
    """The forecast for a row with ``INPUTS``, or ``otherwise`` at an hour of the day without past readings."""
    found = otherwise
    for hour, (constant, *weights) in fitted.items():
        line = F.lit(constant)
        for name, weight in zip(INPUTS, weights, strict=True):
            line = line + F.lit(weight) * F.col(name).cast("double")
        found = F.when(F.hour("observation_time") == hour, line).otherwise(found)
    return F.greatest(found, F.lit(0.0))


def trained_aqi_forecast(series: DataFrame, split) -> DataFrame:
    """Forecasts for the rows of an AQI forecast series at or after ``split``, learned from those before it.

    A forecast uses only the hour of the day and earlier readings of its location.
    """
    fitted = fit_hours(series.where(F.col("observation_time") < wall_clock(split)))
    later = series.where((F.col("observation_time") >= wall_clock(split)) & F.col("forecast_aqi_baseline").isNotNull())
    trained = forecast(fitted, F.col("forecast_aqi_baseline")).alias("forecast_aqi_trained")
    return later.select("city_id", "observation_time", "us_aqi", "forecast_aqi_baseline", trained)
