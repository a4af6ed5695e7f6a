"""Last-write-wins laws and the alert summary's hand-worked cases."""

import datetime as dt

from pyspark.sql import functions as F

from aeris.operators import marts, upsert
from aeris.sources import schemas
from aeris.sources.tables import Tables

AS_OF = "2026-06-20 00:00:00"
T0 = dt.datetime(2026, 6, 19, 12)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_hourly_upsert_is_idempotent_and_order_free(spark, small_dir):
    log = Tables(spark, small_dir).air_quality_hourly
    once = upsert.hourly_upsert(log)
    assert rows_of(upsert.hourly_upsert(once)) == rows_of(once)
    a, b, c = log.randomSplit([0.3, 0.3, 0.4], seed=7)
    merged = upsert.hourly_upsert(upsert.hourly_upsert(c).unionByName(upsert.hourly_upsert(b.unionByName(a))))
    assert rows_of(merged) == rows_of(once)


def test_later_null_replaces_and_null_ingest_counts_earliest(spark):
    rows = [
        (1, dt.datetime(2026, 1, 1), "42", "open_meteo_air_quality", dt.datetime(2026, 1, 1, 1)),
        (1, dt.datetime(2026, 1, 1), None, "open_meteo_air_quality", dt.datetime(2026, 1, 1, 2)),
        (2, dt.datetime(2026, 1, 1), "7", "open_meteo_air_quality", None),
        (2, dt.datetime(2026, 1, 1), "8", "open_meteo_air_quality", dt.datetime(2026, 1, 1, 0)),
    ]
    df = spark.createDataFrame(rows, "city_id long, observation_time timestamp_ntz, us_aqi string, source string, "
                                     "ingested_at timestamp_ntz").withColumn("us_aqi", F.col("us_aqi").cast("decimal(18,6)"))
    got = {r.city_id: r for r in upsert.hourly_upsert(df).collect()}
    assert got[1].us_aqi is None and got[1].ingested_at == dt.datetime(2026, 1, 1, 2)
    assert float(got[2].us_aqi) == 8.0


# Alert rows below are made up for the tests.
def alert(alert_id, city_id, severity="Moderate", status="Actual", effective=T0, expires=T0 + dt.timedelta(days=2),
          ingested=T0, event="Wind Advisory"):
    return (alert_id, city_id, event, f"{event} headline", severity, "Expected", "Likely", status, effective, expires,
            "Area", None, "noaa_nws_alerts", ingested)


def summary(spark, alert_rows, cities=((1, "Austin"), (2, "Dallas"), (3, "Quiet"))):
    city_df = spark.createDataFrame(
        [(i, n, "Texas", "United States", None, None, "America/Chicago", True, None) for i, n in cities],
        schemas.CITIES)
    alerts = spark.createDataFrame(list(alert_rows), schemas.WEATHER_ALERTS)
    current = upsert.alerts_upsert(alerts, city_df)
    return {r.city_id: r for r in marts.alert_summary(city_df, marts.active_alerts(current, AS_OF), AS_OF).collect()}


def test_no_alerts(spark):
    row = summary(spark, [alert("A", 1)])[3]
    assert (row.active_alert_count, row.highest_alert_severity, row.has_active_alert) == (0, "None", False)
    assert row.latest_alert_event is None and row.latest_alert_expires_at is None


def test_expiry_at_as_of_and_test_status_are_inactive(spark):
    at = dt.datetime(2026, 6, 20)
    got = summary(spark, [alert("A", 1, expires=at), alert("B", 1, status="Test")])
    assert got[1].active_alert_count == 0


def test_null_expiry_and_status_are_active_and_future_alerts_count(spark):
    got = summary(spark, [alert("A", 1, status=None, expires=None),
                          alert("B", 2, effective=dt.datetime(2026, 6, 25), expires=dt.datetime(2026, 6, 26))])
    assert got[1].active_alert_count == 1 and got[2].active_alert_count == 1


def test_unrecognised_severity_shows_none_but_flags(spark):
    row = summary(spark, [alert("A", 1, severity="Other")])[1]
    assert (row.active_alert_count, row.highest_alert_severity, row.has_active_alert) == (1, "None", True)


def test_highest_and_latest_differ(spark):
    row = summary(spark, [alert("A", 1, severity="Extreme", effective=T0 - dt.timedelta(hours=5)),
                          alert("B", 1, severity="Minor", effective=T0)])[1]
    assert row.highest_alert_severity == "Extreme" and row.latest_alert_severity == "Minor"


def test_dated_effective_beats_null(spark):
    row = summary(spark, [alert("A", 1, severity="Severe", effective=None),
                          alert("B", 1, severity="Minor", effective=T0)])[1]
    assert row.latest_alert_severity == "Minor"


def test_shared_alert_ends_on_greater_name(spark):
    cities = ((1, "Austin"), (2, "Dallas"))
    city_df = spark.createDataFrame(
        [(i, n, "Texas", "United States", None, None, "America/Chicago", True, None) for i, n in cities],
        schemas.CITIES)
    alerts = spark.createDataFrame([alert("A", 1), alert("A", 2), alert("A", 99)], schemas.WEATHER_ALERTS)
    got = upsert.alerts_upsert(alerts, city_df).collect()
    assert len(got) == 1 and got[0].city_id == 2


def test_alert_upsert_is_idempotent(spark, small_dir):
    t = Tables(spark, small_dir)
    once = upsert.alerts_upsert(t.weather_alerts, t.cities)
    assert rows_of(upsert.alerts_upsert(once, t.cities)) == rows_of(once)
