"""Reports over the marts of a refresh: same rows as computed ones, and no scan of a base table."""

import pytest

from aeris.plans import analysis, refresh, reports

JOBS = [
    reports.risk_ranking, reports.location_history, reports.forecast_history, reports.flagged_anomalies,
    reports.metric_series, reports.location_options, reports.alert_ranking, reports.overview_kpis,
    analysis.daily_city_risk, analysis.forecast_error_by_city, analysis.anomaly_counts_by_city,
]


@pytest.fixture(scope="module")
def marts_dir(spark, tiny_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("marts"))
    refresh.refresh_marts(spark, tiny_dir, out_dir=folder)
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stored_marts_give_the_same_report(spark, tiny_dir, marts_dir, job):
    stored = job(spark, "/no/base/tables", marts_dir=marts_dir)
    computed = job(spark, tiny_dir)
    timeless = [c for c in computed.columns if c != "modeled_at"]
    assert sorted(map(str, stored.select(timeless).collect())) == sorted(map(str, computed.select(timeless).collect()))
