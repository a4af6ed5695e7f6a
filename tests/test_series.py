"""Trailing statistics: hand-worked series, exact spike flag, block-size independence."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aeris.operators import analysis, marts

BASE_SCHEMA = ("city_id long, city_name string, state_region string, country string, observation_time timestamp_ntz, "
               "us_aqi decimal(18,6), pm2_5 decimal(18,6), pm10 decimal(18,6), ozone decimal(18,6), "
               "environmental_risk_score double, risk_label string")


def series(spark, values, city=1, start=dt.datetime(2026, 3, 1)):
    """A made-up hourly series for one location with the given AQI readings."""
    rows = []
    for i, v in enumerate(values):
        aqi = None if v is None else str(v)
        rows.append((city, "Town", "Region", "Land", start + dt.timedelta(hours=i), aqi, "1", "1", "1", 10.0, "Low"))
    df = spark.createDataFrame(rows, BASE_SCHEMA.replace("decimal(18,6)", "string"))
    for c in ("us_aqi", "pm2_5", "pm10", "ozone"):
        df = df.withColumn(c, F.col(c).cast("decimal(18,6)"))
    return df


def stats_rows(spark, values, **kw):
    stats = marts.aqi_series_stats(series(spark, values), **kw)
    return stats.orderBy("observation_time").collect()


def test_hand_worked_series(spark):
    rows = stats_rows(spark, [10, 20, None, 30, 45])
    assert [float(r.us_aqi) for r in rows] == [10, 20, 30, 45]
    assert [r.rolling_avg_aqi_24h for r in rows] == [None, 10.0, 15.0, 20.0]
    assert rows[0].rolling_std_aqi_24h is None and rows[1].rolling_std_aqi_24h is None
    assert rows[2].rolling_std_aqi_24h == pytest.approx(7.0710678, abs=1e-6)
    assert rows[3].rolling_std_aqi_24h == pytest.approx(10.0)
    assert [r.aqi_z_score for r in rows][:2] == [None, None]
    assert rows[2].aqi_z_score == pytest.approx(2.1213203, abs=1e-6)
    assert rows[3].aqi_z_score == pytest.approx(2.5)
    assert [r.is_aqi_anomaly for r in rows] == [False, False, False, True]
    forecast = marts.aqi_forecast(marts.aqi_series_stats(series(spark, [10, 20, None, 30, 45])))
    f = forecast.orderBy("observation_time").collect()
    assert [r.forecast_aqi_baseline for r in f] == [None, 10.0, 15.0, 20.0]
    assert [r.forecast_absolute_error for r in f] == [None, 10.0, 15.0, 25.0]
    assert sum(r.forecast_absolute_error for r in f[1:]) / 3 == pytest.approx(16.6667, abs=1e-4)


def test_flat_history_spike_is_not_flagged(spark):
    rows = stats_rows(spark, [10, 10, 10, 500])
    assert rows[-1].aqi_z_score is None
    assert rows[-1].is_aqi_anomaly is False


def test_one_to_twenty_six(spark):
    f = marts.aqi_forecast(marts.aqi_series_stats(series(spark, list(range(1, 27))))).orderBy("observation_time")
    last = f.collect()[-1]
    assert last.rolling_avg_aqi_6h == 22.5
    assert last.rolling_avg_aqi_12h == 19.5
    assert last.forecast_aqi_baseline == 22.5
    assert last.forecast_absolute_error == 3.5
    a = marts.aqi_series_stats(series(spark, list(range(1, 27)))).orderBy("observation_time").collect()[-1]
    assert a.rolling_avg_aqi_24h == 13.5


def test_exact_threshold_is_flagged_and_drops_never_are(spark):
    # z is exactly 2.5 for the last reading; a drop of the same size is not a spike
    up = stats_rows(spark, [10, 20, 30, 45])
    down = stats_rows(spark, [30, 20, 10, -5])
    assert up[-1].is_aqi_anomaly is True
    assert down[-1].is_aqi_anomaly is False


def test_frames_cross_block_boundaries(spark, small_dir):
    from aeris.plans import marts as jobs

    risk = jobs.hourly_risk(spark, small_dir).cache()
    cols = ["city_id", "observation_time", "us_aqi", "rolling_avg_aqi_24h", "rolling_std_aqi_24h", "aqi_z_score",
            "is_aqi_anomaly", "rolling_avg_aqi_6h", "rolling_avg_aqi_12h", "previous_aqi"]

    def rows(block):
        df = marts.aqi_series_stats(risk, block_rows=block).select(*cols)
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)

    assert rows(25) == rows(100_000)
    risk.unpersist()


def test_block_must_cover_lookback(spark):
    with pytest.raises(ValueError):
        marts.aqi_series_stats(series(spark, [1, 2, 3]), block_rows=10)


def test_forecast_horizon_example(spark):
    df = series(spark, [0, 0, 0, 0, 0, 60])
    risk = df.withColumn("latitude", F.lit(None))
    got = analysis.aqi_forecast_horizon(risk, horizon=3).orderBy("step").collect()
    assert [r.step for r in got] == [1, 2, 3]
    assert [round(r.forecast_aqi, 6) for r in got] == [10.0, 11.666667, 13.611111]
    assert got[0].observation_time == dt.datetime(2026, 3, 1, 6)
    assert got[0].forecast_aqi_category == "Good"


def test_forecast_horizon_matches_brute_force(spark, small_dir):
    from aeris.plans import marts as jobs

    risk = jobs.hourly_risk(spark, small_dir)
    got = {(r.city_id, r.step): r.forecast_aqi for r in analysis.aqi_forecast_horizon(risk, horizon=5).collect()}
    rows = risk.filter(F.col("us_aqi").isNotNull()).select(
        "city_id", "observation_time", "us_aqi", "pm2_5", "pm10", "ozone", "environmental_risk_score").collect()
    by_city = {}
    for r in rows:
        by_city.setdefault(r.city_id, []).append(r)

    def key(r):
        return (r.observation_time,) + tuple((x is not None, x) for x in r[2:])

    for city, rs in by_city.items():
        seq = [float(r.us_aqi) for r in sorted(rs, key=key)]
        for step in range(1, 6):
            recent = seq[-6:]
            value = sum(recent) / len(recent)
            seq.append(value)
            assert got[(city, step)] == pytest.approx(value, rel=1e-12)
