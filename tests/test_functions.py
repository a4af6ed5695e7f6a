"""Hand-worked cases for the scalar expressions."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aeris.functions import (
    alert_banner,
    aqi_category,
    display_table_name,
    display_time,
    label_rank,
    parse_wall_clock,
    risk_label,
    risk_score,
    severity_label,
    severity_rank,
    shortest_double_text,
    to_fahrenheit,
)

M = "decimal(18,6)"

# (aqi, pm2_5, apparent temperature, wind, uv) -> score, label, category, fahrenheit
SCORE_CASES = [
    ((40, 10, "20.25", 10, 2), 30.0, "Moderate", "Good", 68.5),
    ((30, 20, "0", 10, 2), 25.0, "Low", "Good", 32.0),
    ((50, 75, "35", 10, 2), 50.0, "Moderate", "Good", 95.0),
    ((50, 75, "95", 10, 2), 60.0, "High", "Good", 203.0),
    ((100, 0, "20", 3, 8), 80.0, "Severe", "Moderate", 68.0),
    ((100, 25, None, None, 2), 75.0, "High", "Moderate", None),
    ((301, 0, "20", 10, 2), 100.0, "Severe", "Hazardous", 68.0),
    ((None, None, None, None, None), 0.0, "Low", None, None),
]


def _measures(spark, rows):
    data = [tuple(None if v is None else str(v) for v in r) for r in rows]
    df = spark.createDataFrame(data, "aqi string, pm string, temp string, wind string, uv string")
    return df.select(*[F.col(c).cast(M).alias(c) for c in df.columns])


@pytest.mark.parametrize("inputs,score,label,category,fahrenheit", SCORE_CASES)
def test_score_label_category(spark, inputs, score, label, category, fahrenheit):
    df = _measures(spark, [inputs])
    s = risk_score(F.col("aqi"), F.col("pm"), F.col("temp"), F.col("wind"), F.col("uv"))
    row = df.select(s.alias("s"), risk_label(s).alias("l"), aqi_category(F.col("aqi")).alias("c"),
                    to_fahrenheit(F.col("temp")).alias("f")).first()
    assert row.s == score
    assert row.l == label
    assert row.c == category
    assert row.f == fahrenheit


def test_band_edges_are_inclusive(spark):
    values = ["50", "50.000001", "100", "150", "200", "300", "300.5", "-1"]
    df = spark.createDataFrame([(v,) for v in values], "v string").select(F.col("v").cast(M).alias("v"))
    got = [r.c for r in df.select(aqi_category(F.col("v")).alias("c")).collect()]
    assert got == ["Good", "Moderate", "Moderate", "Unhealthy for Sensitive Groups", "Unhealthy",
                   "Very Unhealthy", "Hazardous", "Good"]


def test_negative_fahrenheit_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("-20.25",), ("-17.75",)], "c string").select(F.col("c").cast(M).alias("c"))
    assert [r.f for r in df.select(to_fahrenheit(F.col("c")).alias("f")).collect()] == [-4.5, 0.1]


def test_severity_rank_and_label(spark):
    names = ["Extreme", "Severe", "Moderate", "Minor", "Unknown", "Other", "severe", " Severe", None]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    ranks = [r.r for r in df.select(severity_rank(F.col("s")).alias("r")).collect()]
    assert ranks == [5, 4, 3, 2, 1, 0, 0, 0, 0]
    labels = spark.createDataFrame([(r,) for r in [5, 4, 3, 2, 1, 0, None]], "r int")
    got = [r.l for r in labels.select(severity_label(F.col("r")).alias("l")).collect()]
    assert got == ["Extreme", "Severe", "Moderate", "Minor", "Unknown", "None", "None"]


def test_label_rank(spark):
    df = spark.createDataFrame([(x,) for x in ["Low", "Moderate", "High", "Severe", "low", None]], "l string")
    assert [r.k for r in df.select(label_rank(F.col("l")).alias("k")).collect()] == [1, 2, 3, 4, None, None]


def test_parse_wall_clock_drops_offsets(spark):
    texts = ["2024-01-01T05:00:00-07:00", "2024-01-01T05:00Z", "2026-06-30T05:00", "", None, "n/a",
             "2026-13-01T00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_wall_clock(F.col("t")).alias("p")).collect()]
    assert [g.isoformat() if g else None for g in got] == [
        "2024-01-01T05:00:00", "2024-01-01T05:00:00", "2026-06-30T05:00:00", None, None, None, None]


def test_display_time_reads_utc_and_shows_mountain_time(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2024-01-01 05:00:00' AS w, TIMESTAMP_NTZ'2024-07-01 05:00:00' AS s, "
                   "CAST(NULL AS TIMESTAMP_NTZ) AS n")
    row = df.select(display_time(F.col("w")).alias("w"), display_time(F.col("s")).alias("s"),
                    display_time(F.col("n")).alias("n")).first()
    assert (row.w, row.s, row.n) == ("2023-12-31 22:00 MT", "2024-06-30 23:00 MT", None)


def test_display_table_name(spark):
    df = spark.createDataFrame([("raw.open_meteo_weather_hourly",), ("analytics.mart_city_hourly_risk",), (None,)],
                               "t string")
    got = [r.d for r in df.select(display_table_name(F.col("t")).alias("d")).collect()]
    assert got == ["Raw / Open Meteo Weather Hourly", "Analytics / Mart City Hourly Risk", None]


def test_alert_banner(spark):
    df = spark.sql("SELECT 'Wind Advisory' AS e, CAST(NULL AS STRING) AS h, "
                   "TIMESTAMP_NTZ'2024-01-01 17:00:00' AS x, CAST(NULL AS TIMESTAMP_NTZ) AS n")
    row = df.select(alert_banner(F.col("e"), F.col("h"), F.col("x")).alias("a"),
                    alert_banner(F.col("e"), F.col("e"), F.col("n")).alias("b")).first()
    assert row.a == "Wind Advisory: None (expires 2024-01-01 10:00 MT)"
    assert row.b == "Wind Advisory: Wind Advisory (expires Not provided)"


def test_shortest_double_text_matches_python(spark):
    values = ["39.500000", "-104.990251", "39.000000", "0.000050", "-0.000015", "0.000000", "0.000100",
              "-0.000123", "89.999999", "-180.000000"]
    df = spark.createDataFrame([(v,) for v in values], "v string").select(F.col("v").cast("decimal(9,6)").alias("v"))
    got = [r.t for r in df.select(shortest_double_text(F.col("v")).alias("t")).collect()]
    assert got == [repr(float(Decimal(v))) for v in values]
