"""Refresh cycles: rebuild every mart from the current tables, then check them.

The hourly-risk hub is written once and read back by its five readers; the
trailing series statistics are written once and shared by the anomaly and
forecast marts. Each mart is replaced whole.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aeris.config import FEEDS
from aeris.operators import marts, quality, upsert
from aeris.plans.ingest import ingest_all_feeds_into, table_counts, written_counts
from aeris.plans.marts import ALERTS_AS_OF, STORED_AS
from aeris.session import ensure_session_settings
from aeris.sources.sinks import Warehouse
from aeris.sources.tables import Tables

MART_TABLES = tuple(STORED_AS.values())

# Declared checks: not-null columns per model, and models whose city_id is unique.
NOT_NULL_CHECKS = (
    ("stg_cities", ("city_id", "city_name", "country")),
    ("stg_weather_hourly", ("city_id", "observation_time")),
    ("stg_air_quality_hourly", ("city_id", "observation_time")),
    ("mart_city_hourly_risk", ("city_id", "observation_time")),
    ("mart_latest_city_risk", ("city_id", "observation_time")),
    ("mart_bi_city_risk_summary", ("city_id", "city_name", "latest_observation_time")),
    ("mart_bi_hourly_city_trends", ("city_id", "observation_time", "city_name")),
    ("mart_aqi_anomalies", ("city_id", "observation_time", "us_aqi", "is_aqi_anomaly")),
    ("mart_aqi_forecast_baseline", ("city_id", "observation_time", "us_aqi")),
    ("mart_city_weather_alerts", ("city_id", "city_name", "active_alert_count", "highest_alert_severity",
                                  "has_active_alert")),
)
UNIQUE_CHECKS = ("stg_cities", "mart_latest_city_risk", "mart_bi_city_risk_summary", "mart_city_weather_alerts")


def by_location(df: DataFrame) -> DataFrame:
    """Sort each output file by location and hour, so readers filtering one
    location skip most row groups by their min/max statistics."""
    return df.sortWithinPartitions("city_id", "observation_time")


@dataclass
class Models:
    staging: dict[str, DataFrame]
    marts: dict[str, DataFrame]

    def all(self) -> dict[str, DataFrame]:
        return {**self.staging, **self.marts}


def build_models(cities: DataFrame, weather: DataFrame, air_quality: DataFrame, alerts: DataFrame, as_of,
                 wh: Warehouse, parallelism: int = 4) -> Models:
    """Stage the current tables and write the eight marts into ``wh``.

    The hub is written first; marts that depend only on it (and on each
    other's written output) are then submitted as concurrent Spark jobs, so
    small marts do not wait for large ones.
    """
    staging = {
        "stg_cities": marts.stage_cities(cities),
        "stg_weather_hourly": marts.stage_weather(weather),
        "stg_air_quality_hourly": marts.stage_air_quality(air_quality),
    }
    for name, df in staging.items():
        df.createOrReplaceTempView(name)
    risk = wh.replace(by_location(marts.hourly_risk(staging["stg_air_quality_hourly"], staging["stg_weather_hourly"],
                                                    staging["stg_cities"])), "mart_city_hourly_risk")
    built = {"mart_city_hourly_risk": risk}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        second = {
            "mart_latest_city_risk": pool.submit(wh.replace, marts.latest_risk(risk), "mart_latest_city_risk"),
            "series_stats": pool.submit(wh.replace, marts.aqi_series_stats(risk), "series_stats"),
            "mart_city_weather_alerts": pool.submit(
                wh.replace, marts.alert_summary(staging["stg_cities"], marts.active_alerts(alerts, as_of), as_of),
                "mart_city_weather_alerts"),
            "mart_bi_hourly_city_trends": pool.submit(wh.replace, by_location(marts.bi_hourly_trends(risk)),
                                                      "mart_bi_hourly_city_trends"),
            "mart_data_quality_summary": pool.submit(
                wh.replace, marts.data_quality_summary(weather, air_quality, risk), "mart_data_quality_summary"),
        }
        done = {name: future.result() for name, future in second.items()}
        stats, latest = done.pop("series_stats"), done["mart_latest_city_risk"]
        third = {
            "mart_aqi_anomalies": pool.submit(wh.replace, by_location(marts.aqi_anomalies(stats)),
                                              "mart_aqi_anomalies"),
            "mart_aqi_forecast_baseline": pool.submit(wh.replace, by_location(marts.aqi_forecast(stats)),
                                                      "mart_aqi_forecast_baseline"),
            "mart_bi_city_risk_summary": pool.submit(wh.replace, marts.bi_risk_summary(latest),
                                                     "mart_bi_city_risk_summary"),
        }
        done.update({name: future.result() for name, future in third.items()})
    built.update(done)
    return Models(staging, {name: built[name] for name in MART_TABLES})


def run_checks(models: Models) -> DataFrame:
    """The 33 declared checks; one row per check with failures and a pass flag."""
    tables = models.all()
    parts = [quality.failing_not_null(tables[m], m, cols) for m, cols in NOT_NULL_CHECKS]
    parts += [quality.failing_unique(tables[m], m, "city_id") for m in UNIQUE_CHECKS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.selectExpr("check_name", "failures", "failures = 0 AS passed")


def current_tables(spark: SparkSession, tables_dir: str, wh: Warehouse) -> dict[str, DataFrame]:
    """Write the current tables from the write logs; return them read back."""
    t = Tables(spark, tables_dir)
    return {
        FEEDS.weather_table: wh.replace(upsert.hourly_upsert(t.weather_hourly), "weather_hourly"),
        FEEDS.air_quality_table: wh.replace(upsert.hourly_upsert(t.air_quality_hourly), "air_quality_hourly"),
        FEEDS.alerts_table: wh.replace(upsert.alerts_upsert(t.weather_alerts, t.cities), "weather_alerts"),
    }


def refresh_marts(spark: SparkSession, tables_dir: str, as_of=ALERTS_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Rebuild staging and the eight marts from the current tables; one row per mart with its row count."""
    ensure_session_settings(spark)
    wh = Warehouse.for_job(spark, "refresh_marts", out_dir)
    cur = current_tables(spark, tables_dir, wh)
    build_models(Tables(spark, tables_dir).cities, cur[FEEDS.weather_table], cur[FEEDS.air_quality_table],
                 cur[FEEDS.alerts_table], as_of, wh)
    return written_counts(spark, wh, {m: m for m in MART_TABLES}, "model_name")


def check_suite(spark: SparkSession, tables_dir: str, as_of=ALERTS_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Refresh the marts and run the 33 declared checks over staging and marts."""
    ensure_session_settings(spark)
    wh = Warehouse.for_job(spark, "check_suite", out_dir)
    cur = current_tables(spark, tables_dir, wh)
    models = build_models(Tables(spark, tables_dir).cities, cur[FEEDS.weather_table], cur[FEEDS.air_quality_table],
                          cur[FEEDS.alerts_table], as_of, wh)
    return wh.replace(run_checks(models), "check_results")


def scheduled_refresh(spark: SparkSession, tables_dir: str, as_of=ALERTS_AS_OF, out_dir: str | None = None,
                      previous_dir: str | None = None) -> DataFrame:
    """One cycle: ingest all feeds, rebuild the marts from the merged tables, run the checks.

    Returns one row per table written: the four ingestion tables and the
    eight marts. Check results are kept in the run's ``check_results`` table.
    With ``previous_dir`` (the previous cycle's folder) new responses are
    merged into that cycle's current tables rather than the full write logs.
    """
    ensure_session_settings(spark)
    if previous_dir is not None and out_dir is not None and previous_dir.rstrip("/") == out_dir.rstrip("/"):
        raise ValueError("previous_dir must differ from out_dir: a cycle never overwrites what it reads")
    wh = Warehouse.for_job(spark, "scheduled_refresh", out_dir)
    previous = Warehouse(spark, previous_dir) if previous_dir else None
    ingested = ingest_all_feeds_into(spark, tables_dir, wh, previous)
    models = build_models(Tables(spark, tables_dir).cities, ingested[FEEDS.weather_table],
                          ingested[FEEDS.air_quality_table], ingested[FEEDS.alerts_table], as_of, wh)
    wh.replace(run_checks(models), "check_results")
    return table_counts(spark, {**ingested, **{m: models.marts[m] for m in MART_TABLES}}, wh=wh)
