"""Every batch job with expected-result SQL returns the same rows as DuckDB."""

import pytest

from aeris.plans import analysis, checks, current, marts, reports, requests, sql
from tests.compare import assert_same

JOBS = {
    "weather_upsert": current.weather_upsert,
    "air_quality_upsert": current.air_quality_upsert,
    "alerts_upsert": current.alerts_upsert,
    "stage_cities": current.stage_cities,
    "stage_weather": current.stage_weather,
    "stage_air_quality": current.stage_air_quality,
    "latest_risk": marts.latest_risk,
    "aqi_anomalies": marts.aqi_anomalies,
    "aqi_forecast": marts.aqi_forecast,
    "active_alerts": marts.active_alerts,
    "alert_summary": marts.alert_summary,
    "bi_risk_summary": marts.bi_risk_summary,
    "bi_hourly_trends": marts.bi_hourly_trends,
    "data_quality_summary": marts.data_quality_summary,
    "risk_ranking": reports.risk_ranking,
    "risk_order": reports.risk_order,
    "hourly_history": reports.hourly_history,
    "location_history": reports.location_history,
    "forecast_history": reports.forecast_history,
    "scored_history": reports.scored_history,
    "flagged_anomalies": reports.flagged_anomalies,
    "metric_series": reports.metric_series,
    "location_options": reports.location_options,
    "quality_report": reports.quality_report,
    "alert_ranking": reports.alert_ranking,
    "alerted_locations": reports.alerted_locations,
    "location_alert_context": reports.location_alert_context,
    "overview_kpis": reports.overview_kpis,
    "alert_kpis": reports.alert_kpis,
    "anomaly_kpis": reports.anomaly_kpis,
    "forecast_kpis": reports.forecast_kpis,
    "daily_city_risk": analysis.daily_city_risk,
    "forecast_error_by_city": analysis.forecast_error_by_city,
    "anomaly_counts_by_city": analysis.anomaly_counts_by_city,
    "city_freshness": analysis.city_freshness,
    "revision_counts": analysis.revision_counts,
    "late_rows": analysis.late_rows,
    "namesake_locations": analysis.namesake_locations,
    "alert_city_reassignments": analysis.alert_city_reassignments,
    "source_conflicts": analysis.source_conflicts,
    "risk_by_hour_of_day": analysis.risk_by_hour_of_day,
    "alert_revisions": analysis.alert_revisions,
    "stale_forecast_hours": analysis.stale_forecast_hours,
    "daily_alert_exposure": analysis.daily_alert_exposure,
    "active_locations": requests.active_locations,
    "us_locations": requests.us_locations,
    "hourly_requests": requests.hourly_requests,
    "alert_requests": requests.alert_requests,
    "check_not_null": checks.check_not_null,
    "check_unique": checks.check_unique,
    "check_references": checks.check_references,
}


@pytest.fixture(scope="module")
def hubs(spark, tmp_path_factory):
    """The hourly-risk mart of a folder, written once; hand-worked rows test the mart itself."""
    written = {}

    def of(tables_dir):
        if tables_dir not in written:
            written[tables_dir] = str(tmp_path_factory.mktemp("hub") / "hourly_risk")
            marts.hourly_risk(spark, tables_dir).write.parquet(written[tables_dir])
        return written[tables_dir]

    return of


@pytest.mark.parametrize("name", sorted(JOBS))
def test_small_scale(spark, small_dir, hubs, name):
    assert_same(JOBS[name](spark, small_dir), small_dir, getattr(sql, f"{name.upper()}_SQL"), hourly_risk=hubs(small_dir))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_odd_rows(spark, odd_dir, hubs, name):
    assert_same(JOBS[name](spark, odd_dir), odd_dir, getattr(sql, f"{name.upper()}_SQL"), hourly_risk=hubs(odd_dir))
