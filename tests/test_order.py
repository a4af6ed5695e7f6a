"""Ordered reports: rows come back sorted, positions are gap-free."""

import pytest
from aeris.plans import reports


@pytest.mark.parametrize("job,key,descending", [
    (reports.hourly_history, "observation_time", False),
    (reports.scored_history, "observation_time", True),
    (reports.flagged_anomalies, "observation_time", True),
    (reports.forecast_history, "observation_time", False),
    (reports.location_history, "observation_time", False),
])
def test_history_order(spark, small_dir, job, key, descending):
    values = [r[key] for r in job(spark, small_dir).collect()]
    assert values == sorted(values, reverse=descending)


def test_rankings_come_back_in_position_order(spark, small_dir):
    for job in (reports.risk_ranking, reports.alert_ranking, reports.risk_order, reports.alerted_locations):
        positions = [r.position for r in job(spark, small_dir).collect()]
        assert positions == list(range(1, len(positions) + 1))


def test_forecast_history_for_one_name_is_newest_first(spark, small_dir):
    rows = reports.forecast_history(spark, small_dir, city_name="Harrowmere").collect()
    assert rows and {r.city_name for r in rows} == {"Harrowmere"}
    times = [r.observation_time for r in rows]
    assert times == sorted(times, reverse=True)


def test_risk_order_ascending(spark, small_dir):
    rows = reports.risk_order(spark, small_dir, ascending=True).collect()
    scores = [r.environmental_risk_score for r in rows]
    assert scores == sorted(scores)


def test_location_options_sorted_within_view(spark, small_dir):
    rows = reports.location_options(spark, small_dir).collect()
    assert [(r.view, r.position) for r in rows] == sorted((r.view, r.position) for r in rows)
    for view in {r.view for r in rows}:
        names = [r.city_name for r in rows if r.view == view]
        assert names == sorted(names, key=lambda n: n.encode())
