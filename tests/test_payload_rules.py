"""Which responses may be flattened, and that written numbers survive. All responses are made up."""

import datetime as dt
import json

from pyspark.sql import functions as F

from aeris.config import FEEDS
from aeris.functions.timefmt import display_time, hours_between
from aeris.sources import payloads, schemas

TIMES = [f"2026-03-{1 + i // 24:02d}T{i % 24:02d}:00" for i in range(720)]


def responses(spark, bodies, source=FEEDS.air_quality_source):
    rows = [(i, source, "air-quality", 1, "u", 200, body, dt.datetime(2026, 3, 1)) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.API_REQUESTS)


def test_objects_and_arrays_of_any_length(spark):
    long = json.dumps({"hourly": {"time": TIMES[:1] * 9000, "us_aqi": [1.5, None, -2e3] * 3000}})
    bodies = [long, '{"a":1}', "{}", "{} x", '{"a":1}}', "{'a':1}", "[1]", '{"a":"it\'s"}',
              '{"hourly":{"us_aqi":[1,"n/a"]}}', '{"hourly":{"us_aqi":[1,[2]]}}', '{"hourly":{"us_aqi":[true]}}', '{"hourly":{"us_aqi":[]}}']
    found = [r["reason"] for r in payloads.with_reason(responses(spark, bodies)).orderBy("request_id").collect()]
    assert found == [None, None, None, *["bad_json"] * 4, None, *["bad_value"] * 3, None]


def test_numbers_keep_their_written_value(spark):
    body = '{"hourly": {"time": ["2026-03-01T00:00", "2026-03-01T01:00"], "us_aqi": [12345678901.123456, null, 7], "pm10": [0.1]}}'
    rows = payloads.air_quality_flatten(responses(spark, [body])).orderBy("position").collect()
    assert [(str(r["us_aqi"]), r["pm10"] and str(r["pm10"])) for r in rows] == [("12345678901.123456", "0.100000"), ("None", None)]


def test_times_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    row = spark.range(1).select(F.lit("2026-03-29 01:30:00").cast("timestamp_ntz").alias("a"), F.lit("2026-03-08 02:30:00").cast("timestamp_ntz").alias("b"))
    try:
        for zone in ("UTC", "America/Denver", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            shown = row.select(display_time(F.lit("2026-03-29 08:30:00").cast("timestamp_ntz"), "America/Denver", "MT"), hours_between(F.col("a"), F.col("b"))).first()
            assert tuple(shown) == ("2026-03-29 02:30 MT", 503.0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
