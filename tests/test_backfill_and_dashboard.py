"""Filling of missing hours, the dashboard's stored tables, and regional risk, on small rows and against plain loops."""

import datetime as dt
import shutil
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aeris.operators import analysis
from aeris.plans import backfill, dashboard, marts
from aeris.sources import schemas
from aeris.sources.sinks import Warehouse


def at(hour, minute=0):
    return dt.datetime(2026, 3, 7) + dt.timedelta(hours=hour, minutes=minute)


@pytest.fixture
def writes(spark):
    """A function from (city, hour, request, AQI) tuples, made up for the test, to air-quality rows with their response."""

    def make(rows):
        data = [(city, time, aqi, "feed", at(1000 + request), request, i) for i, (city, time, request, aqi) in enumerate(rows)]
        found = spark.createDataFrame(data, "city_id long, observation_time timestamp_ntz, us_aqi int, source string, ingested_at timestamp_ntz, request_id long, position int")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.AIR_QUALITY_HOURLY if f.name not in found.columns]
        return found.select("*", *missing).select(*[F.col(f.name).cast(f.dataType) for f in schemas.AIR_QUALITY_HOURLY], "request_id", "position")

    return make


def test_gaps_are_filled_by_the_latest_response(spark, writes, tmp_path):
    columns = schemas.AIR_QUALITY_HOURLY.fieldNames()
    # city 1 lacks hours 2-4 and, over two midnights, 6-60; city 2 has one hour only; city 3 lacks none, one is there twice
    current = writes([(1, at(0), 0, 1), (1, at(1, 30), 0, 1), (1, at(5), 0, 1), (1, at(61), 0, 1), (2, at(9), 0, 1), (3, at(1), 0, 1), (3, at(1, 5), 0, 1), (3, at(2), 0, 1)])
    landed = writes([
        (1, at(1), 9, 7),  # the hour has a row
        (1, at(3), 1, 10), (1, at(3), 2, 20), (1, at(3, 15), 1, 30),
        (1, at(30), 1, 40), (1, at(62), 1, 50), (2, at(8), 1, 60), (4, at(8), 1, 70),
    ])
    wh = Warehouse(spark, str(tmp_path / "a"))
    report = backfill.fill_table(wh, "air", current.select(columns), landed)
    assert sorted(map(tuple, report.collect())) == [("air", 1, at(2), at(4), 3, 1), ("air", 1, at(6), at(60), 55, 1)]
    filled = wh.read("air", schemas.AIR_QUALITY_HOURLY)
    assert filled.count() == current.count() + 3
    added = filled.join(current.select("city_id", "observation_time"), ["city_id", "observation_time"], "left_anti")
    assert sorted((r.observation_time, int(r.us_aqi)) for r in added.collect()) == [(at(3), 20), (at(3, 15), 30), (at(30), 40)]
    again = backfill.fill_table(Warehouse(spark, str(tmp_path / "b")), "air", filled, landed).collect()
    assert len(again) == 4 and {r.recovered_hours for r in again} == {0}


def test_gaps_match_a_loop(spark, small_dir, tmp_path):
    report = backfill.backfill_missing_hours(spark, small_dir, str(tmp_path)).collect()
    for name in ("weather_hourly", "air_quality_hourly"):
        hours = defaultdict(set)
        for city, time in spark.read.parquet(f"{small_dir}/{name}.parquet").select("city_id", "observation_time").distinct().collect():
            hours[city].add(time.replace(minute=0, second=0, microsecond=0))
        want = set()
        for city, met in hours.items():
            met = sorted(met)
            want |= {(city, a + dt.timedelta(hours=1), b - dt.timedelta(hours=1)) for a, b in zip(met, met[1:]) if b - a > dt.timedelta(hours=1)}
        got = [r for r in report if r.table_name == name]
        assert len(got) == len(want) and {(r.city_id, r.gap_start, r.gap_end) for r in got} == want
        assert all(r.missing_hours == (r.gap_end - r.gap_start) / dt.timedelta(hours=1) + 1 >= r.recovered_hours for r in got)


def test_reports_need_stored_marts_only(spark, tiny_dir, tmp_path):
    tables = str(tmp_path / "tables")
    shutil.copytree(tiny_dir, tables)
    first = dashboard.dashboard_reports(spark, tables, out_dir=str(tmp_path / "run"))
    counts = {r.report_name: r.row_count for r in first.collect()}
    assert set(counts) == {job.__name__ for job in dashboard.LOADED_REPORTS} and counts["quality_report"] == 3 and min(counts.values()) > 0
    (tmp_path / "tables").rename(tmp_path / "gone")
    again = dashboard.load_reports(spark, str(tmp_path / "run/marts"), str(tmp_path / "again"))
    assert {r.report_name: r.row_count for r in again.collect()} == counts
    for name in counts:
        old, new = (spark.read.parquet(str(tmp_path / part / name)) for part in ("run/reports", "again"))
        assert sorted(map(str, old.collect())) == sorted(map(str, new.collect()))


def test_regional_risk_matches_a_loop(spark, odd_dir):
    trends = marts.bi_hourly_trends(spark, odd_dir).checkpoint()
    groups = defaultdict(list)
    for r in trends.collect():
        month = r.observation_date.replace(day=1)
        for key in ((month, "region", r.country, r.state_region), (month, "country", r.country, None), (month, "all", None, None)):
            groups[key].append(r)
    found = {tuple(r)[:4]: r for r in analysis.bi_region_risk(trends).collect()}
    assert groups and found.keys() == groups.keys()
    for key, rows in groups.items():
        got = found[key]
        assert (got.locations, got.hours) == (len({r.city_id for r in rows}), len(rows))
        assert [got[f"{label.lower()}_hours"] for label in ("Low", "Moderate", "High", "Severe")] == [
            sum(r.risk_label == label for r in rows) for label in ("Low", "Moderate", "High", "Severe")]
        for mean, column in (("mean_risk_score", "environmental_risk_score"), ("mean_aqi", "us_aqi"), ("mean_pm2_5", "pm2_5"), ("mean_pm10", "pm10"), ("mean_ozone", "ozone")):
            values = [float(r[column]) for r in rows if r[column] is not None]
            assert got[mean] == (pytest.approx(sum(values) / len(values)) if values else None)
