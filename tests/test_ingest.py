"""Landed responses: validation rules, flattening cases and the seed law.

Response bodies here are made up for the tests.
"""

import datetime as dt
import json
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from aeris.operators import seed
from aeris.plans import ingest
from aeris.sources import payloads, schemas
from aeris.sources.tables import Tables

T = dt.datetime(2026, 6, 30, 6, 0)


def landed(spark, bodies, source="open_meteo_air_quality", status=200):
    rows = [(i, source, "x", 7, "u", status, b, T) for i, b in enumerate(bodies, start=1)]
    return spark.createDataFrame(rows, schemas.API_REQUESTS)


def reasons(spark, bodies, **kw):
    checked = payloads.with_reason(landed(spark, bodies, **kw))
    return [r.reason for r in checked.orderBy("request_id").collect()]


def test_reasons_in_rule_order(spark):
    hourly = json.dumps({"hourly": {"time": ["2026-06-30T05:00"], "us_aqi": [1]}})
    assert reasons(spark, [hourly], status=503) == ["http_status"]
    assert reasons(spark, [None, ""]) == ["no_body", "no_body"]
    assert reasons(spark, ['{"hourly": {"time": ["2026', "[1, 2]", "42"]) == ["bad_json"] * 3
    assert reasons(spark, [json.dumps({"hourly": {"time": ["2026-06-30T05:00", ""]}}),
                           json.dumps({"hourly": {"time": [None]}}),
                           json.dumps({"hourly": {"time": ["30/06/2026"]}})]) == ["bad_time"] * 3
    assert reasons(spark, [json.dumps({"hourly": {"time": ["2026-06-30T05:00"], "us_aqi": ["n/a"]}}),
                           json.dumps({"hourly": {"time": ["2026-06-30T05:00"], "pm10": 5}}),
                           json.dumps({"hourly": {"time": ["2026-06-30T05:00"], "ozone": ["42"]}})]) == ["bad_value"] * 3


def test_accepted_shapes(spark):
    ok = [
        "{}",
        json.dumps({"hourly": {"us_aqi": [1, 2]}}),
        json.dumps({"hourly": {"time": ["2026-06-30T05:00Z", "2026-06-30T06:00:00-06:00"], "us_aqi": [1.5, None],
                               "unknown": ["x"]}, "extra": 1}),
        json.dumps({"error": True, "reason": "quota"}),
    ]
    assert reasons(spark, ok) == [None] * 4


def test_alert_reasons(spark):
    feature = {"properties": {"id": "A", "effective": "tomorrow", "expires": None}}
    no_id = {"properties": {"id": "", "effective": "tomorrow"}}
    bodies = [json.dumps({"features": [feature]}), json.dumps({"features": [no_id]}),
              json.dumps({"features": [{"properties": {"id": "B", "effective": "", "expires": None}}]})]
    assert reasons(spark, bodies, source="noaa_nws_alerts") == ["bad_time", None, None]


def test_hourly_flatten_cases(spark):
    body = json.dumps({"hourly": {"time": ["2024-01-01T00:00", "2024-01-01T01:00"], "us_aqi": [42, None],
                                  "pm2_5": [8.5], "ozone": [1, 2, 3]}})
    rows = payloads.air_quality_flatten(landed(spark, [body, "{}", json.dumps({"hourly": {"us_aqi": [1]}})]))
    got = rows.orderBy("request_id", "position").collect()
    assert len(got) == 2
    assert [r.position for r in got] == [0, 1]
    assert [r.us_aqi for r in got][0] == 42 and got[1].us_aqi is None
    assert float(got[0].pm2_5) == 8.5 and got[1].pm2_5 is None
    assert [float(r.ozone) for r in got] == [1.0, 2.0]
    assert got[0].pm10 is None
    assert got[0].observation_time == dt.datetime(2024, 1, 1) and got[0].ingested_at == T
    assert got[0].source == "open_meteo_air_quality"


def test_alert_flatten_cases(spark):
    body = json.dumps({"features": [
        {"properties": {"id": "A-1", "event": "Wind Advisory", "effective": "2024-01-01T05:00:00-07:00",
                        "expires": "", "areaDesc": "North county"}},
        {"properties": {"id": ""}}, {"properties": {"event": "no id"}}, {},
        {"properties": {"id": "A-2", "severity": " severe"}},
    ]})
    got = payloads.alerts_flatten(landed(spark, [body], source="noaa_nws_alerts")).orderBy("position").collect()
    assert [(r.alert_id, r.position) for r in got] == [("A-1", 0), ("A-2", 4)]
    assert got[0].effective_at == dt.datetime(2024, 1, 1, 5) and got[0].expires_at is None
    assert got[0].area_desc == "North county" and got[1].severity == " severe"


def _python_reason(status, body, source):
    """An independent, per-row statement of the quarantine rules."""
    if not 200 <= status <= 299:
        return "http_status"
    if body is None or body == "":
        return "no_body"
    try:
        doc = json.loads(body)
    except ValueError:
        return "bad_json"
    if not isinstance(doc, dict):
        return "bad_json"
    shape = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$")

    def good_time(t):
        if not isinstance(t, str) or not shape.match(t):
            return False
        try:
            dt.datetime.fromisoformat(re.sub(r"(Z|[+-]\d{2}(:?\d{2})?)$", "", t))
            return True
        except ValueError:
            return False

    if source == "noaa_nws_alerts":
        for f in doc.get("features") or []:
            p = (f or {}).get("properties") or {}
            if p.get("id") in (None, ""):
                continue
            for k in ("effective", "expires"):
                if p.get(k) not in (None, "") and not good_time(p.get(k)):
                    return "bad_time"
        return None
    hourly = doc.get("hourly") or {}
    times = hourly.get("time")
    if times is not None and (not isinstance(times, list) or not all(good_time(t) for t in times)):
        return "bad_time"
    names = schemas.WEATHER_MEASURES if source == "open_meteo_weather" else schemas.AIR_QUALITY_MEASURES
    for name in names:
        values = hourly.get(name)
        if values is None:
            continue
        if not isinstance(values, list) or any(
                v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))) for v in values):
            return "bad_value"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_matches_per_row_rules(spark, folder):
    import os

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = duckdb.sql(f"SELECT DISTINCT request_id, source, city_id, status_code, response_json "
                      f"FROM '{tables_dir}/api_requests.parquet'").fetchall()
    want = {(r[0], r[1], r[2], r[3], _python_reason(r[3], r[4], r[1])) for r in rows}
    want = {w for w in want if w[4] is not None}
    got = {tuple(r) for r in ingest.quarantine_payloads(spark, tables_dir).collect()}
    assert got == want


def test_ingest_counts_match_flattened_rows(spark, small_dir):
    counts = ingest.ingest_counts(spark, small_dir)
    flat = {}
    for df in (ingest.weather_flatten(spark, small_dir), ingest.air_quality_flatten(spark, small_dir),
               ingest.alerts_flatten(spark, small_dir)):
        for r in df.groupBy("source", "city_id").count().collect():
            flat[(r.source, r.city_id)] = r["count"]
    for r in counts.collect():
        assert r.rows_submitted == flat.get((r.source, r.city_id), 0)
        assert r.accepted <= r.requests


def test_feed_rerun_changes_nothing(spark, small_dir, tmp_path):
    first = ingest.ingest_weather_feed(spark, small_dir, out_dir=str(tmp_path / "a"))
    again = ingest.ingest_weather_feed(spark, small_dir, out_dir=str(tmp_path / "b"))
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    counts = {r.table_name: r.row_count for r in ingest.ingest_all_feeds(spark, small_dir, str(tmp_path / "c")).collect()}
    counts2 = {r.table_name: r.row_count for r in ingest.ingest_all_feeds(spark, small_dir, str(tmp_path / "d")).collect()}
    assert counts == counts2 and counts["raw.open_meteo_weather_hourly"] == first.count()


def test_request_log_appends_each_request_once(spark, small_dir, tmp_path):
    out = str(tmp_path / "log")
    once = ingest.request_log(spark, small_dir, out_dir=out).count()
    twice = ingest.request_log(spark, small_dir, out_dir=out)
    assert twice.count() == once == twice.select("request_id").distinct().count()


def test_seed_law(spark, small_dir):
    t = Tables(spark, small_dir)
    cities, candidates = t.cities, t.city_seed
    first = seed.seed_locations(cities, candidates, "2026-06-20 00:00:00").cache()
    old_ids = {r.city_id for r in cities.collect()}
    inserted = [r for r in first.collect() if r.city_id not in old_ids]
    top = max(old_ids)
    assert all(r.city_id > top for r in inserted)
    present = {(r.city_name, r.state_region, r.country) for r in cities.collect() if r.state_region is not None}
    expected = []
    for line in sorted(candidates.collect(), key=lambda r: r.line_no):
        key = (line.city_name, line.state_region, line.country)
        if line.state_region is not None:
            if key in present:
                continue
            present.add(key)
        expected.append((top + len(expected) + 1, *key, line.latitude, line.longitude, line.timezone))
    got = [(r.city_id, r.city_name, r.state_region, r.country, r.latitude, r.longitude, r.timezone)
           for r in sorted(inserted, key=lambda r: r.city_id)]
    assert got == expected
    assert all(r.is_active and r.created_at == dt.datetime(2026, 6, 20) for r in inserted)
    unchanged = sorted(map(tuple, first.filter(F.col("city_id") <= top).collect()), key=str)
    assert unchanged == sorted(map(tuple, cities.collect()), key=str)
    second = seed.seed_locations(first, candidates, "2026-06-21 00:00:00")
    added = second.count() - first.count()
    assert added == candidates.filter(F.col("state_region").isNull()).count()
    first.unpersist()


def test_fail_mode_stops_the_feed_and_quarantine_mode_goes_on(spark, small_dir, tmp_path):
    with pytest.raises(ingest.RejectedResponses):
        ingest.ingest_air_quality_feed(spark, small_dir, out_dir=str(tmp_path / "f"), on_error="fail")
    assert ingest.ingest_air_quality_feed(spark, small_dir, out_dir=str(tmp_path / "q")).count() > 0



def test_runs_chained_on_previous_current_tables_equal_one_run(spark, small_dir, tmp_path):
    """Landing the responses in two runs, the second merging into the first's tables, equals one run."""
    t = Tables(spark, small_dir)
    first_half = str(tmp_path / "first")
    second_half = str(tmp_path / "second")
    landed = t.api_requests
    early = landed.filter(F.col("requested_at") < "2026-06-27")
    late = landed.filter(F.col("requested_at") >= "2026-06-27")
    for folder, responses in ((first_half, early), (second_half, late)):
        for name in ("cities", "weather_hourly", "air_quality_hourly", "weather_alerts"):
            getattr(t, name).write.parquet(f"{folder}/{name}.parquet")
        responses.write.parquet(f"{folder}/api_requests.parquet")
    ingest.ingest_all_feeds(spark, first_half, out_dir=str(tmp_path / "run1"))
    chained = ingest.ingest_all_feeds(spark, second_half, out_dir=str(tmp_path / "run2"),
                                      previous_dir=str(tmp_path / "run1"))
    single = ingest.ingest_all_feeds(spark, small_dir, out_dir=str(tmp_path / "one"))
    for name, schema in (("weather_hourly", schemas.WEATHER_HOURLY), ("air_quality_hourly", schemas.AIR_QUALITY_HOURLY),
                         ("weather_alerts", schemas.WEATHER_ALERTS)):
        two = spark.read.schema(schema).parquet(str(tmp_path / "run2" / name))
        one = spark.read.schema(schema).parquet(str(tmp_path / "one" / name))
        assert sorted(map(tuple, two.collect()), key=str) == sorted(map(tuple, one.collect()), key=str)
    logged = {r.request_id for r in spark.read.parquet(str(tmp_path / "run1" / "api_requests")).collect()}
    logged_again = {r.request_id for r in spark.read.parquet(str(tmp_path / "run2" / "api_requests")).collect()}
    assert not logged & logged_again
    assert len(logged | logged_again) == ingest.request_log(spark, small_dir, str(tmp_path / "log")).count()
    counts = {r.table_name: r.row_count for r in chained.collect()}
    assert counts == {r.table_name: r.row_count for r in single.collect()} | {
        "raw.api_requests": len(logged_again)}
