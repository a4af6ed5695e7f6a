"""Joins of the hourly tables with the location dimension.

The location table grows with the data, so no join forces a broadcast: Spark
broadcasts it while its measured size is small, and shuffles it beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def attach_location(hourly: DataFrame, cities: DataFrame) -> DataFrame:
    """Inner join on ``city_id``; hourly rows without a location are dropped."""
    return hourly.join(cities, "city_id", "inner")


def attach_weather(air_quality: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join on location and exact hour; ``source`` is not part of the key."""
    return air_quality.join(weather, ["city_id", "observation_time"], "left")
