"""Episodes, alert conditions, correlations and forecasts against plain loops over small rows."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aeris.operators import analysis, forecasting
from aeris.plans import analysis as jobs
from aeris.plans import marts
from aeris.sources.tables import Tables


def hour(n):
    return dt.datetime(2026, 3, 1) + dt.timedelta(hours=n)


@pytest.fixture(scope="module")
def risk(spark, odd_dir):
    return marts.hourly_risk(spark, odd_dir).checkpoint()


def test_episodes_of_small_rows(spark):
    # made-up readings: an episode over midnight with a gap and a second source, one of a single reading, an open one
    aqi = {1: {20: 160, 22: 151, 30: 170, 31: 170, 32: 150, 33: 151, 34: 10, 40: None, 80: 200}, 2: {0: 150}}
    rows = [(city, hour(h), None if v is None else Decimal(v)) for city, hours in aqi.items() for h, v in hours.items()]
    found = analysis.unhealthy_episodes(spark.createDataFrame([*rows, (1, hour(32), Decimal(90)), (1, hour(22), None)],
                                                              "city_id long, observation_time timestamp_ntz, us_aqi decimal(18,6)"))
    assert sorted(map(tuple, found.collect())) == [
        (1, hour(20), hour(31), 4, Decimal(170), hour(30), False),
        (1, hour(33), hour(33), 1, Decimal(151), hour(33), False),
        (1, hour(80), hour(80), 1, Decimal(200), hour(80), True),
    ]


def test_episodes_match_a_loop(risk):
    series = defaultdict(dict)
    for r in risk.where("us_aqi IS NOT NULL").select("city_id", "observation_time", "us_aqi").collect():
        series[r[0]][r[1]] = max(r[2], series[r[0]].get(r[1], r[2]))
    want = []
    for city, readings in series.items():
        run = []
        for time in [*sorted(readings), None]:
            if time and readings[time] > 150:
                run.append(time)
            elif run:
                peak = max(readings[t] for t in run)
                want.append((city, run[0], run[-1], len(run), peak, min(t for t in run if readings[t] == peak), time is None))
                run = []
    assert want and sorted(map(tuple, analysis.unhealthy_episodes(risk).collect())) == sorted(want)


def test_alert_conditions_match_a_loop(spark, odd_dir, risk):
    held = analysis.alerts_in_force(jobs.current.alerts_upsert(spark, odd_dir), Tables(spark, odd_dir).weather_alerts,
                                    Tables(spark, odd_dir).cities, jobs.EXPOSURE_AS_OF)
    readings = defaultdict(list)
    for r in risk.select("city_id", "observation_time", "us_aqi", "environmental_risk_score", "risk_label").collect():
        readings[r[0]].append(r)
    want = []
    for a in held.collect():
        met = [r for r in readings[a.city_id] if a._start <= r[1] < a._end]
        want.append((a.alert_id, a.city_id, a.event, a._start, a._end, len({r[1] for r in met}), len({r[1] for r in met if r[4] == "Severe"}),
                     max((r[2] for r in met if r[2] is not None), default=None), max((r[3] for r in met), default=None)))
    found = [tuple(r) for r in jobs.alert_conditions(spark, odd_dir).collect()]
    assert any(w[5] == 0 for w in want) and any(w[5] for w in want) and sorted(found) == sorted(want)


def test_correlations(spark):
    # made-up pairs: y falls with x, z never varies, w has one pair only
    rows = [(1, Decimal(x), Decimal(-2 * x), Decimal(7), Decimal(1) if x == 3 else None) for x in range(10)] + [(1, None, Decimal(5), Decimal(8), None), (2, Decimal(1), None, None, None)]
    table = spark.createDataFrame(rows, "city_id long, us_aqi decimal(18,6), y decimal(18,6), z decimal(18,6), w decimal(18,6)")
    found = {(r[0], r[1]): r[2:] for r in analysis.aqi_weather_correlation(table, ["y", "z", "w"]).collect()}
    assert found == {(1, "y"): (10, pytest.approx(-1)), (1, "z"): (10, None), (1, "w"): (1, None)}


def test_correlation_is_the_same_in_fahrenheit(risk):
    warm = risk.withColumn("apparent_temperature", (F.col("apparent_temperature") * F.lit(Decimal("1.8")) + 32).cast("decimal(18,6)"))
    a, b = ({r[0]: r[3] for r in analysis.aqi_weather_correlation(t, ["apparent_temperature"]).collect()} for t in (risk, warm))
    assert a and b == {k: v if v is None else pytest.approx(v, abs=1e-6) for k, v in a.items()}


def test_feed_forecasts_of_small_rows(spark):
    # made-up writes of the hour 50: 30.5 hours ahead and 20 minutes ahead, a copy, one after the hour, and the last
    def write(at, aqi, key=1):
        return key, hour(50), None if aqi is None else Decimal(aqi), "s", at
    late = hour(49) + dt.timedelta(minutes=40)
    rows = [write(hour(19) + dt.timedelta(minutes=30), 90), write(late, 130), write(late, 130), write(hour(51), 55), write(hour(60), 100), write(None, 1),
            write(hour(10), 80, 2), write(hour(20), None, 2), write(hour(10), 70, 3), write(hour(19), None, 3), write(hour(20), 71, 3)]
    found = analysis.feed_forecast_accuracy(spark.createDataFrame(rows, "city_id long, observation_time timestamp_ntz, us_aqi decimal(18,6), source string, ingested_at timestamp_ntz"))
    assert sorted(map(tuple, found.collect())) == [(0, 1, 30.0, 30.0), (30, 1, 10.0, -10.0), (40, 1, 1.0, -1.0)]


def test_trained_forecast_beats_the_baseline_and_sees_no_later_reading(spark, small_dir):
    series = marts.aqi_forecast(spark, small_dir).checkpoint()
    found = forecasting.trained_aqi_forecast(series, jobs.TRAINED_UPTO).checkpoint()
    errors = found.select(*[F.sqrt(F.avg(F.pow(F.col("us_aqi").cast("double") - F.col(c), 2))) for c in ("forecast_aqi_trained", "forecast_aqi_baseline")])
    trained, baseline = errors.first()
    assert trained <= 0.9 * baseline and found.where("forecast_aqi_trained IS NULL").count() == 0
    later = F.col("observation_time") >= F.lit("2026-06-10").cast("timestamp_ntz")
    risk = marts.hourly_risk(spark, small_dir).withColumn("us_aqi", F.when(later, F.lit(Decimal(400)).cast("decimal(18,6)")).otherwise(F.col("us_aqi")))
    changed = marts.marts.aqi_forecast(marts.marts.aqi_series_stats(risk, materialize=True))
    again = forecasting.trained_aqi_forecast(changed, jobs.TRAINED_UPTO).where(~later)
    old, new = ({(r[0], r[1], r[2]): r[4] for r in t.collect()} for t in (found.where(~later), again))
    assert old.keys() == new.keys() and all(new[k] == pytest.approx(old[k], abs=1e-6) for k in old)
