"""Hours under an alert, worked out by hand on made-up alerts."""

import datetime as dt

from aeris.operators.analysis import daily_alert_exposure

ALERT = "alert_id string, city_id long, severity string, status string, effective_at timestamp_ntz, expires_at timestamp_ntz"


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute)


def test_overlaps_open_ends_and_midnight(spark):
    alerts = spark.createDataFrame([
        ("a", 1, "Minor", "Actual", at(1, 10), at(1, 12)),         # hours 10 and 11
        ("b", 1, "Severe", None, at(1, 11, 30), at(1, 13, 1)),     # hours 11, 12 and 13
        ("c", 1, "Extreme", "Test", at(1, 0), at(2, 0)),           # only a test
        ("d", 2, "odd", "Actual", None, None),                     # from its first write to the end
        ("e", 3, "Minor", "Actual", at(1, 5), at(1, 5)),           # no time at all
        ("f", 9, "Minor", "Actual", at(1, 5), at(1, 6)),           # no such location
    ], ALERT)
    log = spark.createDataFrame([("d", at(1, 22, 59)), ("d", at(2, 8))], "alert_id string, ingested_at timestamp_ntz")
    cities = spark.createDataFrame([(1,), (2,), (3,)], "city_id long")
    got = {tuple(r) for r in daily_alert_exposure(alerts, log, cities, "2026-03-03 01:00:00").collect()}
    assert got == {
        (1, dt.date(2026, 3, 1), 4, "Severe"),
        (2, dt.date(2026, 3, 1), 2, "None"), (2, dt.date(2026, 3, 2), 24, "None"), (2, dt.date(2026, 3, 3), 1, "None"),
    }
