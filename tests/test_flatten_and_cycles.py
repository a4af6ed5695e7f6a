"""Flattening against Python's JSON parser, the declared checks on planted rows, refresh counts."""

import datetime as dt
import json
import re
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from aeris.plans import ingest, marts, refresh
from aeris.plans.refresh import Models, run_checks
from aeris.sources import schemas
from aeris.sources.tables import Tables


def _wall_clock(text):
    if text in (None, ""):
        return None
    return dt.datetime.fromisoformat(re.sub(r"(Z|[+-]\d{2}(:?\d{2})?)$", "", text))


def _landed(tables_dir, source):
    return duckdb.sql(f"SELECT DISTINCT request_id, city_id, status_code, response_json, requested_at "
                      f"FROM '{tables_dir}/api_requests.parquet' WHERE source = '{source}'").fetchall()


@pytest.mark.parametrize("source,job,measures", [
    ("open_meteo_weather", ingest.weather_flatten, schemas.WEATHER_MEASURES),
    ("open_meteo_air_quality", ingest.air_quality_flatten, schemas.AIR_QUALITY_MEASURES),
])
def test_hourly_flatten_matches_python(spark, small_dir, source, job, measures):
    rejected = {r.request_id for r in ingest.quarantine_payloads(spark, small_dir).collect()}
    rows = _landed(small_dir, source)
    want = set()
    for request_id, city_id, _, body, requested_at in rows:
        if request_id in rejected:
            continue
        hourly = json.loads(body).get("hourly") or {}
        for pos, text in enumerate(hourly.get("time") or []):
            values = []
            for m in measures:
                arr = hourly.get(m) or []
                v = arr[pos] if pos < len(arr) else None
                if v is None:
                    values.append(None)
                elif m in schemas.INTEGER_MEASURES:
                    values.append(int(v))
                else:
                    values.append(Decimal(repr(v)).quantize(Decimal("0.000001")))
            want.add((request_id, pos, city_id, _wall_clock(text), *values, source, requested_at))
    got = {tuple(r) for r in job(spark, small_dir).collect()}
    assert got == want


def test_alert_flatten_matches_python(spark, small_dir):
    rejected = {r.request_id for r in ingest.quarantine_payloads(spark, small_dir).collect()}
    rows = _landed(small_dir, "noaa_nws_alerts")
    want = set()
    for request_id, city_id, _, body, requested_at in rows:
        if request_id in rejected:
            continue
        for pos, feature in enumerate(json.loads(body).get("features") or []):
            p = (feature or {}).get("properties") or {}
            if p.get("id") in (None, ""):
                continue
            want.add((request_id, pos, p["id"], city_id, p.get("event"), p.get("headline"), p.get("severity"),
                      p.get("urgency"), p.get("certainty"), p.get("status"), _wall_clock(p.get("effective")),
                      _wall_clock(p.get("expires")), p.get("areaDesc"), p.get("instruction"), "noaa_nws_alerts",
                      requested_at))
    got = {tuple(r) for r in ingest.alerts_flatten(spark, small_dir).collect()}
    assert got == want


def test_declared_checks_count_planted_failures(spark):
    # Small made-up models with planted NULLs and repeated ids.
    cities = spark.createDataFrame(
        [(1, "A", None, "X", None, None, "UTC", True, None), (1, None, None, None, None, None, "UTC", True, None),
         (2, "B", None, "X", None, None, "UTC", True, None)], schemas.CITIES)
    hourly = spark.createDataFrame([(1, dt.datetime(2026, 1, 1)), (None, dt.datetime(2026, 1, 1))],
                                   "city_id long, observation_time timestamp_ntz")
    latest = spark.createDataFrame([(1, dt.datetime(2026, 1, 1)), (1, dt.datetime(2026, 1, 2)),
                                    (2, dt.datetime(2026, 1, 2)), (2, None)],
                                   "city_id long, observation_time timestamp_ntz")
    bi = latest.select("city_id", F.lit("A").alias("city_name"), F.col("observation_time").alias("latest_observation_time"))
    trends = hourly.withColumn("city_name", F.lit(None).cast("string"))
    anomalies = hourly.withColumn("us_aqi", F.lit(1)).withColumn("is_aqi_anomaly", F.lit(None).cast("boolean"))
    forecast = hourly.withColumn("us_aqi", F.lit(None).cast("int"))
    alerts = spark.createDataFrame([(1, "A", 0, "None", False), (3, "C", 0, None, False)],
                                   "city_id long, city_name string, active_alert_count long, "
                                   "highest_alert_severity string, has_active_alert boolean")
    models = Models(
        {"stg_cities": cities, "stg_weather_hourly": hourly, "stg_air_quality_hourly": hourly},
        {"mart_city_hourly_risk": hourly, "mart_latest_city_risk": latest, "mart_bi_city_risk_summary": bi,
         "mart_bi_hourly_city_trends": trends, "mart_aqi_anomalies": anomalies,
         "mart_aqi_forecast_baseline": forecast, "mart_city_weather_alerts": alerts},
    )
    got = {r.check_name: (r.failures, r.passed) for r in run_checks(models).collect()}
    assert len(got) == 33
    assert got["unique_stg_cities_city_id"] == (1, False)
    assert got["not_null_stg_cities_city_name"] == (1, False)
    assert got["not_null_stg_cities_country"] == (1, False)
    assert got["not_null_stg_weather_hourly_city_id"] == (1, False)
    assert got["unique_mart_latest_city_risk_city_id"] == (2, False)
    assert got["not_null_mart_latest_city_risk_observation_time"] == (1, False)
    assert got["not_null_mart_bi_hourly_city_trends_city_name"] == (2, False)
    assert got["not_null_mart_aqi_anomalies_is_aqi_anomaly"] == (2, False)
    assert got["not_null_mart_aqi_forecast_baseline_us_aqi"] == (2, False)
    assert got["not_null_mart_city_weather_alerts_highest_alert_severity"] == (1, False)
    assert got["unique_mart_city_weather_alerts_city_id"] == (0, True)
    assert got["not_null_stg_cities_city_id"] == (0, True)


def test_refresh_counts_match_the_marts(spark, small_dir, tmp_path):
    counts = {r.model_name: r.row_count for r in refresh.refresh_marts(spark, small_dir, out_dir=str(tmp_path)).collect()}
    assert counts["mart_city_hourly_risk"] == marts.hourly_risk(spark, small_dir).count()
    assert counts["mart_aqi_anomalies"] == marts.aqi_anomalies(spark, small_dir).count()
    assert counts["mart_city_weather_alerts"] == marts.alert_summary(spark, small_dir).count()
    assert counts["mart_data_quality_summary"] == 3
    suite = {r.check_name: r.passed for r in refresh.check_suite(spark, small_dir, out_dir=str(tmp_path / "c")).collect()}
    assert len(suite) == 33 and all(suite.values())


def test_scheduled_refresh_builds_marts_from_the_merged_tables(spark, small_dir, tmp_path):
    rows = {r.table_name: r.row_count for r in refresh.scheduled_refresh(spark, small_dir, out_dir=str(tmp_path)).collect()}
    assert len(rows) == 12
    ingested = {r.table_name: r.row_count for r in ingest.ingest_all_feeds(spark, small_dir, str(tmp_path / "i")).collect()}
    assert {k: rows[k] for k in ingested} == ingested
    merged_aq = spark.read.parquet(str(tmp_path / "air_quality_hourly"))
    merged_w = spark.read.parquet(str(tmp_path / "weather_hourly"))
    from aeris.operators import marts as ops

    risk = ops.hourly_risk(ops.stage_air_quality(merged_aq), ops.stage_weather(merged_w),
                           ops.stage_cities(Tables(spark, small_dir).cities))
    assert rows["mart_city_hourly_risk"] == risk.count()
    assert rows["mart_city_hourly_risk"] != marts.hourly_risk(spark, small_dir).count()
