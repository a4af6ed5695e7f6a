"""Location listing, request planning and fetching jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeris.session import ensure_session_settings
from aeris.sources import fetch, requests
from aeris.sources.sinks import Warehouse
from aeris.sources.tables import Tables

_OUT = ["city_id", "city_name", "state_region", "country", "latitude", "longitude", "timezone"]


def active_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active locations with float coordinates, ordered by name then id."""
    ensure_session_settings(spark)
    return requests.active_locations(Tables(spark, tables_dir).cities).select(*_OUT)


def us_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active locations in the United States, ordered by name then id."""
    ensure_session_settings(spark)
    return requests.us_locations(requests.active_locations(Tables(spark, tables_dir).cities)).select(*_OUT)


def hourly_requests(spark: SparkSession, tables_dir: str, weather_url: str = requests.WEATHER_URL,
                    air_quality_url: str = requests.AIR_QUALITY_URL) -> DataFrame:
    """One weather and one air-quality request address per active location."""
    ensure_session_settings(spark)
    locations = requests.active_locations(Tables(spark, tables_dir).cities, ordered=False)
    return requests.hourly_requests(locations, weather_url, air_quality_url)


def alert_requests(spark: SparkSession, tables_dir: str, alerts_url: str = requests.ALERTS_URL,
                   user_agent: str = requests.USER_AGENT) -> DataFrame:
    """One alert request per active US location, with its headers."""
    ensure_session_settings(spark)
    locations = requests.active_locations(Tables(spark, tables_dir).cities, ordered=False)
    return requests.alert_requests(requests.us_locations(locations), alerts_url, user_agent)


def planned_requests(spark: SparkSession, tables_dir: str, **urls) -> DataFrame:
    """Every request of one poll: both hourly feeds and the alert feed."""
    hourly = hourly_requests(spark, tables_dir, **{k: v for k, v in urls.items() if k.endswith("_url") and
                                                     k != "alerts_url"})
    alerts = alert_requests(spark, tables_dir, **{k: v for k, v in urls.items() if k in ("alerts_url", "user_agent")})
    return hourly.unionByName(alerts, allowMissingColumns=True)


def fetch_payloads(spark: SparkSession, tables_dir: str, transport=fetch.http_transport, out_dir: str | None = None,
                   **options) -> DataFrame:
    """Call every planned request against the feeds with retries, and land the responses.

    The fetched rows are written once (appended to the run's ``landed``
    folder) and read back, so a task that Spark re-runs cannot make later
    steps see a second, different response. The landed rows carry the fetch
    attempts and last error next to status and body.
    """
    wh = Warehouse.for_job(spark, "fetch_payloads", out_dir)
    fetched = fetch.fetch_payloads(planned_requests(spark, tables_dir), transport=transport, **options)
    return wh.append(fetched, "landed")
