"""Polling and history replay against plain replays of their rules."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aeris.plans import ingest, poll
from aeris.plans.requests import planned_requests
from aeris.sources import payloads
from aeris.sources.sinks import Warehouse
from aeris.sources.tables import Tables
from aeris.streaming import history

ALERTS = "noaa_nws_alerts"


@pytest.mark.parametrize("folder", ["odd_dir", "tiny_dir"])
def test_attempts_match_a_replay(spark, request, tmp_path, folder):
    tables_dir = request.getfixturevalue(folder)
    recorded = ingest.checked_requests(spark, tables_dir).select("*", payloads.rows_submitted().alias("rows")).collect()
    queues = defaultdict(list)
    for r in sorted(recorded, key=lambda r: (r.requested_at, r.request_id)):
        queues[r.source, r.city_id].append(r)
    want = []
    for source, city in planned_requests(spark, tables_dir).select("source", "city_id").collect():
        attempts, answer = 0, None
        while attempts < (1 if source == ALERTS else 3) and answer is None:
            if attempts < len(queues[source, city]) and queues[source, city][attempts].reason not in poll.UNUSABLE:
                answer = queues[source, city][attempts]
            attempts += 1
        outcome = "failed" if answer is None else "rejected" if answer.reason else "ingested"
        want.append((source, city, attempts, answer and answer.request_id, outcome, answer.rows if outcome == "ingested" else 0))
    found = poll.poll_all_feeds(spark, tables_dir, out_dir=str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert {w[4] for w in want} >= {"failed", "ingested"}

    wh, landed = Warehouse(spark, str(tmp_path)), [w[3] for w in want if w[3] is not None]
    assert sorted(r[0] for r in spark.read.parquet(wh.path("landed")).select("request_id").collect()) == sorted(landed)
    flat = ingest.air_quality_flatten(spark, tables_dir).where(F.col("request_id").isin(landed))
    merged = ingest.merge_hourly(Tables(spark, tables_dir).air_quality_hourly, flat, ingest.schemas.AIR_QUALITY_HOURLY)
    assert merged.exceptAll(spark.read.parquet(wh.path("air_quality_hourly"))).count() == 0


def test_live_answers_are_landed_and_ingested(spark, tiny_dir, tmp_path):
    def transport(url, headers, timeout):  # a made-up feed whose weather service is down
        if "air-quality" in url:
            return 200, json.dumps({"hourly": {"time": ["2026-08-01T00:00"], "us_aqi": [42]}})
        return (503, "busy") if "forecast" in url else (200, json.dumps({"features": []}))

    found = poll.poll_all_feeds(spark, tiny_dir, transport, str(tmp_path), sleep=lambda s: None)
    assert {(r.source, r.attempts, r.outcome, r.rows_submitted) for r in found.collect()} == {
        ("open_meteo_weather", 3, "failed", 0), ("open_meteo_air_quality", 1, "ingested", 1), (ALERTS, 1, "ingested", 0)}
    new = spark.read.parquet(f"{tmp_path}/air_quality_hourly").where("observation_time = '2026-08-01 00:00:00'")
    assert new.count() == found.where("rows_submitted = 1").count() and {r.us_aqi for r in new.collect()} == {42}


def test_odd_features_hide_no_others(spark):
    bodies = [{"features": ["x", {"properties": {"id": "b", "event": "Flood"}}, None, {"properties": {"id": 5}}, {"properties": {"id": ""}}, {}, '{"properties":{"id":"c"}}']},
              {"features": "none"}, {"features": [{"properties": {"id": "d", "effective": "soon"}}]}, {"features": [{"properties": {"id": 7, "effective": "soon"}}]}]
    rows = [(i, ALERTS, "alerts/active", 1, "", 200, json.dumps(b), None) for i, b in enumerate(bodies)]
    checked = payloads.with_reason(spark.createDataFrame(rows, ingest.schemas.API_REQUESTS))
    assert {r.request_id: r.reason for r in checked.collect()} == {0: None, 1: None, 2: "bad_time", 3: None}
    flat = payloads.alerts_flatten(payloads.accepted(checked))
    assert [(r.request_id, r.position, r.alert_id, r.event) for r in flat.collect()] == [(0, 1, "b", "Flood")]
    assert {r[0]: r[1] for r in checked.select("request_id", payloads.rows_submitted()).collect()}[0] == 1


def landed(spark, tables_dir):
    """First landings of the history in plain Python, with their reasons, and the keys that each accepted one writes."""
    table = Tables(spark, tables_dir).landed_history
    first = {}
    for r in payloads.with_reason(table).select("request_id", "source", "requested_at", "landed_at", "reason").distinct().collect():
        if r.request_id not in first or r.landed_at < first[r.request_id].landed_at:
            first[r.request_id] = r
    good = payloads.accepted(payloads.with_reason(payloads.distinct_requests(table.drop("landed_at"))))
    keys = defaultdict(set)
    for flatten in (payloads.weather_flatten, payloads.air_quality_flatten):
        for r in flatten(good).select("request_id", "city_id", "observation_time").collect():
            keys[r[0]].add(r[1:])
    for r in payloads.alerts_flatten(good).select("request_id", "alert_id").collect():
        keys[r[0]].add(r[1])
    return first, keys


def test_history_is_the_same_however_it_is_cut(spark, odd_dir, tmp_path):
    first, keys = landed(spark, odd_dir)
    want, seen = defaultdict(lambda: [0, 0, 0, 0]), {}
    days = defaultdict(list)
    for r in first.values():
        days[r.landed_at.date(), r.source].append(r)
    for (day, source), responses in sorted(days.items()):
        latest = {}
        for r in responses:
            want[day, source][0] += 1
            want[day, source][1] += r.reason is None
            for key in keys[r.request_id]:
                latest[key] = max(r.requested_at, latest.get(key, r.requested_at))
        for key, time in latest.items():
            before = seen.get((source, key))
            want[day, source][2] += before is None
            want[day, source][3] += before is not None and time > before
            seen[source, key] = time if before is None else max(before, time)

    cut = f"{tmp_path}/landed"
    Tables(spark, odd_dir).landed_history.repartition(4).write.parquet(cut)
    history.replay_landed_history(spark, odd_dir, f"{tmp_path}/cut", max_files_per_trigger=3, source=cut)
    Tables(spark, odd_dir).landed_history.limit(200).write.mode("append").parquet(cut)  # some land again after a stop
    for found in (history.replay_landed_history(spark, odd_dir), history.replay_landed_history(spark, odd_dir, f"{tmp_path}/cut", source=cut)):
        assert {(r[0], r[1]): list(r)[2:] for r in found.collect()} == dict(want)

    replay = history.HistoryReplay(spark, odd_dir, f"{tmp_path}/cut")
    accepted = [r.request_id for r in first.values() if r.reason is None and r.source != ALERTS]
    assert sorted(r.request_id for r in replay.request_log.current().collect()) == sorted(accepted)
    assert replay.quarantine().count() == sum(r.reason is not None for r in first.values())
    lineage = ingest.response_lineage(spark, odd_dir).collect()
    now = {(r.source, r.city_id, r.observation_time): r._rank.request_id for s in replay.hours.values() for r in s.current().collect()}
    assert {tuple(r)[:3]: r.request_id for r in lineage} == now

    holders = defaultdict(list)
    for r in first.values():
        for key in keys[r.request_id] if r.source != ALERTS else ():
            holders[(r.source, *key)].append((r.requested_at, r.request_id))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in lineage} == {k: (*max(h)[::-1], min(h)[0], len(h)) for k, h in holders.items()}
