"""The hourly-risk mart on rows worked out by hand, and marts written by their own jobs."""

import datetime as dt
from decimal import Decimal

import pytest

from aeris.operators import marts
from aeris.plans import marts as jobs
from aeris.sources import schemas

NOON = dt.datetime(2026, 5, 1, 12)
EARLY, LATE = NOON - dt.timedelta(hours=2), NOON - dt.timedelta(hours=1)

# made-up readings: AQI, PM2.5, UV index, apparent temperature, wind; then category, score, label, temperature in Fahrenheit
CASES = [
    ((0, 0, 0, 20, 10), ("Good", 0.0, "Low", 68.0)),
    ((50, -50, None, None, 3), ("Good", 25.0, "Low", None)),
    (("50.000001", 0, 7, "94.999999", "3.000001"), ("Moderate", 35.0000007, "Moderate", 203.0)),
    ((100, 0, 8, 95, 3), ("Moderate", 90.0, "Severe", 203.0)),
    (("99.999999", 25, 0, 0, 0), ("Moderate", 74.9999993, "High", 32.0)),
    ((100, 5, 0, 0, 0), ("Moderate", 76.0, "Severe", 32.0)),
    ((None, 10, 9, "-0.25", None), (None, 7.0, "Low", 31.6)),
    ((150, None, None, None, None), ("Unhealthy for Sensitive Groups", 100.0, "Severe", None)),
    ((200, 0, 0, 0, 9), ("Unhealthy", 100.0, "Severe", 32.0)),
    ((300, 0, 0, 0, 9), ("Very Unhealthy", 100.0, "Severe", 32.0)),
    (("300.5", 0, 0, 0, 9), ("Hazardous", 100.0, "Severe", 32.0)),
    ((0, -100, 0, 0, 9), ("Good", 0.0, "Low", 32.0)),
]


def row(schema, **values):
    return tuple(Decimal(str(v)) if isinstance(v, (int, str)) and schema[n].dataType.typeName() == "decimal" else v
                 for n in schema.names for v in [values.get(n)])


def inputs(spark):
    air, weather = [], []
    for i, ((aqi, pm, uv, heat, wind), _) in enumerate(CASES):
        time = NOON + dt.timedelta(hours=i)
        air.append(row(schemas.AIR_QUALITY_HOURLY, city_id=1, observation_time=time, us_aqi=aqi, pm2_5=pm, uv_index=uv, source="a", ingested_at=EARLY))
        weather.append(row(schemas.WEATHER_HOURLY, city_id=1, observation_time=time, apparent_temperature=heat, wind_speed_10m=wind, source="w", ingested_at=LATE))
    air.append(row(schemas.AIR_QUALITY_HOURLY, city_id=1, observation_time=EARLY, us_aqi=10, source="a", ingested_at=EARLY))  # no weather
    air.append(row(schemas.AIR_QUALITY_HOURLY, city_id=9, observation_time=NOON, us_aqi=10, source="a"))  # no such location
    weather.append(row(schemas.WEATHER_HOURLY, city_id=1, observation_time=NOON, source="second"))
    cities = [row(schemas.CITIES, city_id=1, city_name="Made-up", country="Nowhere", latitude=1, longitude=2, timezone="UTC")]
    return [spark.createDataFrame(rows, schema) for rows, schema in ((air, schemas.AIR_QUALITY_HOURLY), (weather, schemas.WEATHER_HOURLY), (cities, schemas.CITIES))]


def test_hand_worked_rows(spark):
    found = marts.hourly_risk(*inputs(spark)).collect()
    first = {r.observation_time: r for r in found if r.latest_ingested_at == LATE}
    for i, (_, (category, score, label, fahrenheit)) in enumerate(CASES):
        r = first[NOON + dt.timedelta(hours=i)]
        assert (r.aqi_category, r.risk_label, r.apparent_temperature_f) == (category, label, fahrenheit), i
        assert r.environmental_risk_score == pytest.approx(score, abs=1e-12), i
    assert len(found) == len(CASES) + 2  # a second weather source doubles its hour, an hour without weather stays
    alone = next(r for r in found if r.observation_time == EARLY)
    assert (alone.apparent_temperature_c, alone.latest_ingested_at, alone.environmental_risk_score) == (None, EARLY, 7.0)


@pytest.mark.parametrize("name", ["hourly_risk", "alert_summary", "bi_risk_summary", "bi_hourly_trends", "data_quality_summary"])
def test_jobs_write_the_mart_they_return(spark, tiny_dir, tmp_path, name):
    job = getattr(jobs, name)
    found = getattr(jobs, f"write_{name}")(spark, tiny_dir, out_dir=str(tmp_path))
    assert found.exceptAll(jobs.mart(job, spark, tiny_dir, str(tmp_path))).count() == 0 < found.count()
    assert found.exceptAll(job(spark, tiny_dir)).count() == 0
