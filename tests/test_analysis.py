"""Approximate aggregates stay within their stated error."""

import math

from pyspark.sql import functions as F

from aeris.plans import analysis, current
from aeris.sources.tables import Tables


def test_quantiles_meet_rank_error(spark, small_dir):
    got = {r.city_id: r for r in analysis.aqi_quantiles_approx(spark, small_dir).collect()}
    values = {}
    for r in current.air_quality_upsert(spark, small_dir).filter(F.col("us_aqi").isNotNull()).collect():
        values.setdefault(r.city_id, []).append(float(r.us_aqi))
    assert set(got) == set(values)
    for city, vs in values.items():
        n = len(vs)
        assert got[city].n == n
        for q, v in ((0.5, got[city].p50), (0.9, got[city].p90), (0.99, got[city].p99)):
            assert v in vs
            assert sum(x <= v for x in vs) >= (q - 0.01) * n
            assert sum(x >= v for x in vs) >= (1 - q - 0.01) * n


def test_distinct_hours_within_five_percent(spark, small_dir):
    t = Tables(spark, small_dir)
    got = {(r.table_name, r.city_id): r.approx_hours for r in analysis.distinct_hours_approx(spark, small_dir).collect()}
    for name, df in (("air_quality_hourly", t.air_quality_hourly), ("weather_hourly", t.weather_hourly)):
        for r in df.groupBy("city_id").agg(F.count_distinct("observation_time").alias("n")).collect():
            estimate = got[(name, r.city_id)]
            if r.n < 100:
                assert abs(estimate - r.n) <= 5
            else:
                assert math.isclose(estimate, r.n, rel_tol=0.05)


def test_risk_by_hour_of_day_matches_python(spark, small_dir):
    from aeris.plans import marts

    got = {(r.city_id, r.observation_hour): r for r in analysis.risk_by_hour_of_day(spark, small_dir).collect()}
    groups = {}
    for r in marts.bi_hourly_trends(spark, small_dir).collect():
        groups.setdefault((r.city_id, r.observation_hour), []).append(r)
    assert set(got) == set(groups)
    for key, rows in groups.items():
        g = got[key]
        aqi = [float(r.us_aqi) for r in rows if r.us_aqi is not None]
        assert g.hours == len(rows) and g.aqi_hours == len(aqi)
        assert (g.mean_aqi is None and not aqi) or math.isclose(g.mean_aqi, sum(aqi) / len(aqi), rel_tol=1e-9)
        scores = [r.environmental_risk_score for r in rows]
        assert math.isclose(g.mean_risk_score, sum(scores) / len(scores), rel_tol=1e-9)
        assert g.max_risk_score == max(scores)
        assert g.severe_hours == sum(r.risk_label == "Severe" for r in rows)


def test_alert_revisions_match_python(spark, small_dir):
    rows = {(r.alert_id, r.city_id, r.ingested_at, r.severity, r.expires_at)
            for r in Tables(spark, small_dir).weather_alerts.collect()}
    by_alert = {}
    for r in rows:
        by_alert.setdefault(r[0], []).append(r)

    def key(r):
        return ((r[2] is not None, r[2]), r[1], (r[3] is not None, r[3]), (r[4] is not None, r[4]))

    want = set()
    for alert_id, writes in by_alert.items():
        prev, revision = None, 0
        for w in sorted(writes, key=key):
            if prev is None:
                change = "first"
            else:
                sev, exp = w[3] != prev[3], w[4] != prev[4]
                change = "severity+expiry" if sev and exp else "severity" if sev else "expiry" if exp else None
            if change:
                revision += 1
                want.add((alert_id, revision, w[1], w[2], w[3], w[4], change))
            prev = w
    got = {tuple(r) for r in analysis.alert_revisions(spark, small_dir).collect()}
    assert got == want
