"""Fixed schemas of the base tables and of the feed payloads.

Tables are read with these schemas, never with inference, so a file with a
drifted type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

MEASURE = T.DecimalType(18, 6)
COORD = T.DecimalType(9, 6)
NTZ = T.TimestampNTZType()

# Hourly measures of each feed, in table column order.
WEATHER_MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "apparent_temperature",
    "precipitation",
    "rain",
    "weather_code",
    "cloud_cover",
    "wind_speed_10m",
    "wind_gusts_10m",
    "surface_pressure",
)
AIR_QUALITY_MEASURES = (
    "us_aqi",
    "pm10",
    "pm2_5",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "sulphur_dioxide",
    "ozone",
    "uv_index",
)
INTEGER_MEASURES = frozenset({"weather_code"})

# Alert properties and the table columns they land in.
ALERT_PROPERTIES = (
    ("id", "alert_id"),
    ("event", "event"),
    ("headline", "headline"),
    ("severity", "severity"),
    ("urgency", "urgency"),
    ("certainty", "certainty"),
    ("status", "status"),
    ("effective", "effective_at"),
    ("expires", "expires_at"),
    ("areaDesc", "area_desc"),
    ("instruction", "instruction"),
)


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


def _measures(names):
    return [_f(n, T.IntegerType() if n in INTEGER_MEASURES else MEASURE) for n in names]


CITIES = T.StructType(
    [
        _f("city_id", T.LongType()),
        _f("city_name", T.StringType()),
        _f("state_region", T.StringType()),
        _f("country", T.StringType()),
        _f("latitude", COORD),
        _f("longitude", COORD),
        _f("timezone", T.StringType()),
        _f("is_active", T.BooleanType()),
        _f("created_at", NTZ),
    ]
)

CITY_SEED = T.StructType(
    [
        _f("line_no", T.LongType()),
        _f("city_name", T.StringType()),
        _f("state_region", T.StringType()),
        _f("country", T.StringType()),
        _f("latitude", COORD),
        _f("longitude", COORD),
        _f("timezone", T.StringType()),
    ]
)

WEATHER_HOURLY = T.StructType(
    [_f("city_id", T.LongType()), _f("observation_time", NTZ)]
    + _measures(WEATHER_MEASURES)
    + [_f("source", T.StringType()), _f("ingested_at", NTZ)]
)

AIR_QUALITY_HOURLY = T.StructType(
    [_f("city_id", T.LongType()), _f("observation_time", NTZ)]
    + _measures(AIR_QUALITY_MEASURES)
    + [_f("source", T.StringType()), _f("ingested_at", NTZ)]
)

WEATHER_ALERTS = T.StructType(
    [
        _f("alert_id", T.StringType()),
        _f("city_id", T.LongType()),
        _f("event", T.StringType()),
        _f("headline", T.StringType()),
        _f("severity", T.StringType()),
        _f("urgency", T.StringType()),
        _f("certainty", T.StringType()),
        _f("status", T.StringType()),
        _f("effective_at", NTZ),
        _f("expires_at", NTZ),
        _f("area_desc", T.StringType()),
        _f("instruction", T.StringType()),
        _f("source", T.StringType()),
        _f("ingested_at", NTZ),
    ]
)

API_REQUESTS = T.StructType(
    [
        _f("request_id", T.LongType()),
        _f("source", T.StringType()),
        _f("endpoint", T.StringType()),
        _f("city_id", T.LongType()),
        _f("request_url", T.StringType()),
        _f("status_code", T.IntegerType()),
        _f("response_json", T.StringType()),
        _f("requested_at", NTZ),
    ]
)

LANDED_HISTORY = T.StructType([*API_REQUESTS.fields, _f("landed_at", NTZ)])

TABLES = {
    "cities": CITIES,
    "city_seed": CITY_SEED,
    "weather_hourly": WEATHER_HOURLY,
    "air_quality_hourly": AIR_QUALITY_HOURLY,
    "weather_alerts": WEATHER_ALERTS,
    "api_requests": API_REQUESTS,
    "landed_history": LANDED_HISTORY,
}

# One feature of an alert body; its properties are texts.
ALERT_FEATURE = T.StructType([_f("properties", T.StructType([_f(p, T.StringType()) for p, _ in ALERT_PROPERTIES]))])
