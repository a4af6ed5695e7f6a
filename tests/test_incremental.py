"""Marts brought up to date equal marts rebuilt from the merged tables."""

import pytest
from pyspark.sql import functions as F

from aeris.operators import marts
from aeris.plans import incremental, ingest, refresh
from aeris.plans.marts import ALERTS_AS_OF
from aeris.sources.sinks import DATE, Warehouse
from aeris.sources.tables import Tables

DATED = ("mart_city_hourly_risk", "mart_aqi_anomalies", "mart_aqi_forecast_baseline", "mart_bi_hourly_city_trends")


def rows(df):
    return sorted(map(repr, df.select(sorted(df.columns)).collect()))


def stored(wh, name):
    return wh.read_dates(name) if name in DATED else wh.spark.read.parquet(wh.path(name))


@pytest.mark.parametrize("folder", ["odd_dir", "tiny_dir"])
def test_marts_equal_a_full_rebuild(spark, request, tmp_path, folder):
    tables_dir = request.getfixturevalue(folder)
    changed = incremental.incremental_mart_refresh(spark, tables_dir, out_dir=f"{tmp_path}/kept").collect()
    kept, full = Warehouse(spark, f"{tmp_path}/kept"), Warehouse(spark, f"{tmp_path}/full")
    current = ingest.ingest_all_feeds_into(spark, tables_dir, full)
    tables = Tables(spark, tables_dir)
    names = ("raw.open_meteo_weather_hourly", "raw.open_meteo_air_quality_hourly", "raw.noaa_weather_alerts")
    refresh.build_models(tables.cities, *(current[n] for n in names), ALERTS_AS_OF, full)
    expected = {name: rows(spark.read.parquet(full.path(name))) for name in refresh.MART_TABLES}
    for name in refresh.MART_TABLES:
        assert rows(stored(kept, name)) == expected[name], name

    before = {n: getattr(tables, t) for n, t in zip(names, ("weather_hourly", "air_quality_hourly"), strict=False)}
    for table, log in before.items():
        old = {(r.city_id, r.observation_time, r.source): r for r in incremental.upsert.hourly_upsert(log).collect()}
        new = {(r.city_id, r.observation_time, r.source): r for r in current[table].collect()}
        want = {}
        for key in sorted(k for k in new if new[k] != old.get(k)):
            added, replaced, first = want.get(key[0], (0, 0, key[1]))
            want[key[0]] = (added + (key not in old), replaced + (key in old), min(first, key[1]))
        assert {r.city_id: tuple(r)[2:] for r in changed if r.table_name == table} == want

    assert incremental.incremental_mart_refresh(spark, tables_dir, out_dir=f"{tmp_path}/kept").count() == 0
    for name in refresh.MART_TABLES:
        assert rows(stored(kept, name)) == expected[name], name


def test_a_changed_reading_shifts_later_days_and_can_empty_its_own(spark, tiny_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    incremental.build_dated(spark, tiny_dir, wh, ALERTS_AS_OF)
    day = F.lit("2026-04-10").cast("date")
    hours = wh.read_dates("air_quality_hourly").where(F.to_date("observation_time") == day)
    changed = hours.withColumn("us_aqi", F.lit(None).cast("decimal(18,6)")).checkpoint()  # made up: no reading is left on this day
    wh.replace_dates(changed, "air_quality_hourly", incremental.dates_of(changed.select(day.alias(DATE))))
    incremental.refresh_dates(wh, Tables(spark, tiny_dir).cities, ALERTS_AS_OF, changed.select("city_id", "observation_time"))
    risk = marts.hourly_risk(wh.read_dates("air_quality_hourly"), wh.read_dates("weather_hourly"), Tables(spark, tiny_dir).cities)
    stats = marts.aqi_series_stats(risk, materialize=True)
    assert changed.count() and rows(wh.read_dates("mart_aqi_anomalies")) == rows(marts.aqi_anomalies(stats))
    assert rows(wh.read_dates("mart_aqi_forecast_baseline")) == rows(marts.aqi_forecast(stats))
