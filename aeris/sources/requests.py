"""Planning of feed requests from the location table.

Each poll calls one weather and one air-quality address per active location
and one alert address per active US location. The plans are DataFrames, so
the fetch step can be spread over executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeris.config import FEEDS
from aeris.functions.text import shortest_double_text
from aeris.sources.schemas import AIR_QUALITY_MEASURES, WEATHER_MEASURES

# Public base addresses of the three feeds.
WEATHER_URL = "https://api.open-meteo.com/v1/forecast"
AIR_QUALITY_URL = "https://air-quality-api.open-meteo.com/v1/air-quality"
ALERTS_URL = "https://api.weather.gov/alerts/active"
USER_AGENT = "aeris/0.1 (ops@example.com)"
UNITED_STATES = "United States"

LOCATION_COLUMNS = ["city_id", "city_name", "state_region", "country", "latitude", "longitude", "timezone"]


def active_locations(cities: DataFrame, ordered: bool = True) -> DataFrame:
    """Locations the poller visits: ``is_active`` true only, coordinates as doubles, by name then id."""
    df = cities.filter(F.col("is_active") == F.lit(True)).select(
        "city_id", "city_name", "state_region", "country",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        "timezone",
        F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
    )
    if ordered:
        df = df.orderBy(F.col("city_name").asc_nulls_first(), F.col("city_id").asc())
    return df


def us_locations(locations: DataFrame) -> DataFrame:
    """Active locations whose country is exactly ``United States``."""
    return locations.filter(F.col("country") == F.lit(UNITED_STATES))


def _hourly(locations: DataFrame, base_url: str, source: str, endpoint: str, measures) -> DataFrame:
    listing = "%2C".join(measures)
    url = F.concat(
        F.lit(base_url), F.lit("?latitude="), shortest_double_text(F.col("_lat")),
        F.lit("&longitude="), shortest_double_text(F.col("_lon")),
        F.lit(f"&hourly={listing}&forecast_days={FEEDS.forecast_days}&timezone=auto"),
    )
    return locations.select("city_id", F.lit(source).alias("source"), F.lit(endpoint).alias("endpoint"),
                            url.alias("request_url"))


def hourly_requests(locations: DataFrame, weather_url: str = WEATHER_URL,
                    air_quality_url: str = AIR_QUALITY_URL) -> DataFrame:
    """One weather and one air-quality request per active location."""
    return _hourly(locations, weather_url, FEEDS.weather_source, FEEDS.weather_endpoint, WEATHER_MEASURES).unionByName(
        _hourly(locations, air_quality_url, FEEDS.air_quality_source, FEEDS.air_quality_endpoint,
                AIR_QUALITY_MEASURES))


def alert_requests(us: DataFrame, alerts_url: str = ALERTS_URL, user_agent: str = USER_AGENT) -> DataFrame:
    """One alert request per active US location, with the headers the alert service requires."""
    url = F.concat(F.lit(alerts_url), F.lit("?point="), shortest_double_text(F.col("_lat")), F.lit("%2C"),
                   shortest_double_text(F.col("_lon")))
    return us.select(
        "city_id", F.lit(FEEDS.alerts_source).alias("source"), F.lit(FEEDS.alerts_endpoint).alias("endpoint"),
        url.alias("request_url"), F.lit(user_agent).alias("user_agent"),
        F.lit(FEEDS.alerts_accept).alias("accept"),
    )
