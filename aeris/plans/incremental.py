"""Marts kept up to date from what changed, instead of rebuilt.

The large tables are stored by date. A run merges new responses into the
current tables, compares each touched key with what it held before, and
rewrites only the dates that changed. Rolling figures reach further: a changed
reading shifts those of the readings after it. A small table with the number
of readings per location and day tells which later dates that concerns, and
which earlier ones are needed to compute them again.

Every step computes whole dates from the current tables, never from a mart's
old rows, so a run that stopped halfway can be repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeris.config import FEEDS, RISK
from aeris.operators import marts, upsert
from aeris.plans.ingest import (FEED_TABLES, QUARANTINE, append_request_log, checked_requests, merge_alerts,
                                request_log_rows, with_landed)
from aeris.plans.marts import ALERTS_AS_OF
from aeris.session import ensure_session_settings, materialize
from aeris.sources import payloads, schemas
from aeris.sources.sinks import DATE, Warehouse, path_exists
from aeris.sources.tables import Tables

LOOKBACK = max(RISK.anomaly_window, *RISK.forecast_windows)
PUBLISHED = {FEEDS.weather_source: FEEDS.weather_table, FEEDS.air_quality_source: FEEDS.air_quality_table}
PROFILED = {FEEDS.weather_table: ("weather_hourly", "ingested_at"), FEEDS.air_quality_table: ("air_quality_hourly", "ingested_at"),
            FEEDS.hourly_risk_table: ("mart_city_hourly_risk", "latest_ingested_at")}
CHANGES = "changed_hours"


def together(*steps: Callable) -> list:
    """Results of steps that don't need each other, run at once: one's last tasks don't keep the next waiting."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [step.result() for step in [pool.submit(step) for step in steps]]


def merged_hours(current: DataFrame, flat: DataFrame, schema) -> DataFrame:
    """The current table after new rows, with what each key held ``_before`` and whether that ``_changed``."""
    names = schema.fieldNames()
    rows = with_landed(current, flat, schema)
    held = F.max(F.when(F.col("_rank.request_id") == 2**63 - 1, F.struct(*names))).alias("_before")
    when = F.coalesce("ingested_at", F.lit("0001-01-01 00:00:00").cast("timestamp_ntz"))
    newest = F.max_by(F.struct(*names), F.struct(when, "_rank")).alias("_now")
    found = rows.groupBy(*upsert.HOURLY_KEY).agg(held, newest)
    return found.select("_now.*", F.col("_before").isNull().alias("_added"), (~F.col("_before").eqNullSafe(F.col("_now"))).alias("_changed"))


def ingest_changes(spark: SparkSession, tables_dir: str, wh: Warehouse) -> DataFrame:
    """Merge the landed responses of ``tables_dir`` into the stored current tables; the hours that changed.

    The changed hours are stored before the tables they concern are replaced.
    """
    checked = materialize(checked_requests(spark, tables_dir))
    good = payloads.accepted(checked)

    def merge(source: str) -> DataFrame:
        name, schema, flatten = FEED_TABLES[source]
        flat = flatten(good)
        dates = dates_of(flat.select(F.to_date("observation_time").alias(DATE)))
        return materialize(merged_hours(wh.read_dates(name, dates), flat, schema))

    def store(source: str, rows: DataFrame) -> None:
        name = FEED_TABLES[source][0]
        dates = dates_of(rows.where("_changed").select(F.to_date("observation_time").alias(DATE)))
        wh.replace_dates(rows.where(F.to_date("observation_time").isin(dates)).drop("_added", "_changed"), name, dates)

    def store_alerts() -> None:
        alerts = wh.read("weather_alerts", schemas.WEATHER_ALERTS)
        wh.replace(materialize(merge_alerts(alerts, payloads.alerts_flatten(good), Tables(spark, tables_dir).cities)), "weather_alerts")

    *merged, _, _ = together(*[partial(merge, source) for source in FEED_TABLES],
                             lambda: wh.append(payloads.quarantine(checked), QUARANTINE),
                             lambda: append_request_log(wh, request_log_rows(good)))
    merged = dict(zip(FEED_TABLES, merged, strict=True))
    changed = [rows.where("_changed").select(
        F.lit(PUBLISHED[source]).alias("table_name"), "city_id", "observation_time", F.col("_added").alias("added"))
        for source, rows in merged.items()]
    changes = wh.replace(changed[0].unionByName(changed[1]), CHANGES)
    together(*[partial(store, source, rows) for source, rows in merged.items()], store_alerts)
    return changes


def dates_of(rows: DataFrame) -> list:
    """The distinct dates of ``rows``: as many as the calendar has, whatever the number of rows."""
    return [r[0] for r in rows.select(DATE).where(F.col(DATE).isNotNull()).distinct().collect()]


def near_dates(days: DataFrame, marked: Column, ahead: bool) -> Column:
    """Whether fewer than ``LOOKBACK`` readings of a location lie between a day and the nearest marked one before it.

    With ``ahead``, the nearest marked one after it. ``days`` has ``before``, a location's readings up to each day.
    """
    order = Window.partitionBy("city_id").orderBy(DATE)
    if ahead:
        following = F.min(F.when(marked, F.col("before"))).over(order.rowsBetween(1, Window.unboundedFollowing))
        return marked | F.coalesce(following - F.col("before") - F.col("readings") < LOOKBACK, F.lit(False))
    preceding = F.max(F.when(marked, F.col("before") + F.col("readings"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return marked | F.coalesce(F.col("before") - preceding < LOOKBACK, F.lit(False))


def refresh_series(wh: Warehouse, changed: DataFrame | None) -> None:
    """Bring the anomaly and forecast marts up to date after the readings of the ``changed`` days (all if None).

    ``changed`` has one row per location and day.
    """
    order = Window.partitionBy("city_id").orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)
    days = wh.read_dates("series_days").withColumn("before", F.coalesce(F.sum("readings").over(order), F.lit(0)))
    dates = None
    risk = wh.read_dates("mart_city_hourly_risk")
    if changed is not None:
        days = materialize(days.join(changed.withColumn("changed", F.lit(True)), ["city_id", DATE], "left"))
        touched = near_dates(days, F.coalesce("changed", F.lit(False)), ahead=False)
        dates = dates_of(days.select(DATE, touched.alias("touched")).where("touched"))
        needed = days.select("city_id", DATE, near_dates(days, F.col(DATE).isin(dates), ahead=True).alias("needed")).where("needed")
        risk = wh.read_dates("mart_city_hourly_risk", dates_of(needed), keep_date=True)
        risk = risk.join(needed.select("city_id", DATE), ["city_id", DATE], "left_semi").drop(DATE)
    stats = marts.aqi_series_stats(risk, materialize=changed is not None)
    if dates is not None:
        stats = stats.where(F.to_date("observation_time").isin(dates))
    wh.replace_dates(stats, "series_stats", dates)
    stats = wh.read_dates("series_stats", dates)
    together(lambda: wh.replace_dates(marts.aqi_anomalies(stats), "mart_aqi_anomalies", dates, laid_out=True),
             lambda: wh.replace_dates(marts.aqi_forecast(stats), "mart_aqi_forecast_baseline", dates, laid_out=True))


def refresh_latest(wh: Warehouse) -> None:
    """Bring the marts with the newest reading of each location up to date; it lies on its last day with one."""
    last = wh.read_dates("series_days").where("readings > 0").groupBy("city_id").agg(F.max(DATE).alias(DATE))
    newest = wh.read_dates("mart_city_hourly_risk", keep_date=True).join(last, ["city_id", DATE], "left_semi").drop(DATE)
    latest = wh.replace(marts.latest_risk(newest), "mart_latest_city_risk")
    wh.replace(marts.bi_risk_summary(latest), "mart_bi_city_risk_summary")


def day_profiles(wh: Warehouse, dates: list | None) -> DataFrame:
    """For each stored hourly table and date what ``table_profile`` reports on it."""
    parts = []
    for published, (name, ingested) in PROFILED.items():
        rows = wh.read_dates(name, dates, keep_date=True)
        parts.append(rows.groupBy(DATE).agg(
            F.count(F.lit(1)).alias("row_count"), F.min("observation_time").alias("earliest"), F.max("observation_time").alias("latest"),
            F.max(ingested).alias("ingested"), F.count_if(F.col("observation_time").isNull()).alias("missing"),
        ).withColumn("table_name", F.lit(published)))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def refresh_profiles(wh: Warehouse, dates: list | None) -> None:
    """Bring the data-quality mart up to date after the stored hours of ``dates`` changed."""
    wh.replace_dates(day_profiles(wh, dates), "day_profiles", dates, by=F.col(DATE))
    names = wh.spark.createDataFrame([(n,) for n in PROFILED], "table_name string")
    wh.replace(names.join(wh.read_dates("day_profiles"), "table_name", "left").groupBy("table_name").agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"), F.min("earliest").alias("earliest_observation_time"),
        F.max("latest").alias("latest_observation_time"), F.max("ingested").alias("latest_ingested_at"),
        F.coalesce(F.sum("missing"), F.lit(0)).alias("missing_observation_time_count"),
    ), "mart_data_quality_summary")


def refresh_dates(wh: Warehouse, cities: DataFrame, as_of, changes: DataFrame | None = None) -> None:
    """Bring all eight marts up to date from the stored current tables, after ``changes`` (None: build them whole)."""
    changed = None if changes is None else changes.select("city_id", F.to_date("observation_time").alias(DATE)).distinct()
    dates = None if changed is None else dates_of(changed)
    if dates is None or dates:
        staged = marts.stage_air_quality(wh.read_dates("air_quality_hourly", dates)), marts.stage_weather(wh.read_dates("weather_hourly", dates))
        wh.replace_dates(marts.hourly_risk(*staged, marts.stage_cities(cities)), "mart_city_hourly_risk", dates)
        risk = wh.read_dates("mart_city_hourly_risk", dates, keep_date=True)
        wh.replace_dates(risk.groupBy("city_id", DATE).agg(F.count("us_aqi").alias("readings")), "series_days", dates, by=F.col(DATE))
        together(lambda: refresh_series(wh, changed),
                 lambda: wh.replace_dates(marts.bi_hourly_trends(risk), "mart_bi_hourly_city_trends", dates, laid_out=True),
                 lambda: refresh_profiles(wh, dates),
                 lambda: refresh_latest(wh))
    alerts = marts.active_alerts(wh.read("weather_alerts", schemas.WEATHER_ALERTS), as_of)
    wh.replace(marts.alert_summary(marts.stage_cities(cities), alerts, as_of), "mart_city_weather_alerts")


def build_dated(spark: SparkSession, tables_dir: str, wh: Warehouse, as_of) -> None:
    """Store the current tables of the write logs by date, and all marts built from them."""
    tables = Tables(spark, tables_dir)
    together(lambda: wh.replace_dates(upsert.hourly_upsert(tables.air_quality_hourly), "air_quality_hourly"),
             lambda: wh.replace_dates(upsert.hourly_upsert(tables.weather_hourly), "weather_hourly"),
             lambda: wh.replace(upsert.alerts_upsert(tables.weather_alerts, tables.cities), "weather_alerts"))
    refresh_dates(wh, tables.cities, as_of)


def incremental_mart_refresh(spark: SparkSession, tables_dir: str, as_of=ALERTS_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Ingest landed responses and bring the eight marts up to date; what changed per table and location.

    The first run in ``out_dir`` builds the marts from the write logs before
    it ingests; later ones go on from what is stored there. A run without new
    responses changes nothing and returns no rows.
    """
    ensure_session_settings(spark)
    wh = Warehouse.for_job(spark, "incremental_mart_refresh", out_dir)
    if not path_exists(spark, wh.path("mart_city_weather_alerts")):
        build_dated(spark, tables_dir, wh, as_of)
    changes = ingest_changes(spark, tables_dir, wh)
    refresh_dates(wh, Tables(spark, tables_dir).cities, as_of, changes)
    return changes.groupBy("table_name", "city_id").agg(
        F.count_if("added").alias("keys_added"), F.count_if(~F.col("added")).alias("keys_replaced"),
        F.min("observation_time").alias("first_changed_time"))
