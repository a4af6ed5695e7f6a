"""Landed HTTP responses: validation, quarantine reasons and flattening.

Responses are JSON text in ``api_requests.response_json``. Validation runs
entirely on JSON functions and regular expressions in the JVM, once per
response; accepted hourly bodies are exploded by position into one row per
entry of ``hourly.time``, and alert bodies into one row per feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeris.config import FEEDS
from aeris.functions.alerts import array_value
from aeris.functions.timefmt import parse_wall_clock, wall_clock_shape
from aeris.sources import schemas

# Text of a JSON array without strings, objects, nested arrays and booleans: only numbers and nulls are left.
# No group repeats, so arrays may be of any length.
NUMERIC_ARRAY_PATTERN = r"^\[[^\[{\"tf]*\]$"

MEASURES_BY_SOURCE = {
    FEEDS.weather_source: schemas.WEATHER_MEASURES,
    FEEDS.air_quality_source: schemas.AIR_QUALITY_MEASURES,
}

REASONS = ("http_status", "no_body", "bad_json", "bad_time", "bad_value")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; a response landed twice is the same row twice."""
    return requests.dropDuplicates(["request_id"])


def _is_array_text(text: Column) -> Column:
    return F.ltrim(text).startswith("[")


def _is_json_object(body: Column) -> Column:
    """True for one JSON object with nothing after it and no single-quoted texts."""
    strict = F.from_json(body, "map<string,string>", {"allowSingleQuotes": "false"})
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(body).isNotNull() & strict.isNotNull() & alone, F.lit(False))


ALL_MEASURES = tuple(dict.fromkeys(m for ms in MEASURES_BY_SOURCE.values() for m in ms))


def _alert_properties(body: Column) -> Column:
    """The properties of each feature of an alert body, in order; NULL for one whose id is not a non-empty text.

    Features keep their JSON types until then: a number is no id, and a
    feature that is no object doesn't hide the others.
    """
    def properties(feature):
        id_ = F.try_variant_get(feature, "$.properties.id", "variant")
        named = F.schema_of_variant(id_) == F.lit("STRING")
        return F.when(named & (F.try_variant_get(id_, "$", "string") != F.lit("")),
                      F.from_json(F.to_json(feature), schemas.ALERT_FEATURE)["properties"])

    return F.transform(F.from_json(body, "features array<variant>")["features"], properties)


def _alert_problem(body: Column) -> Column:
    def bad(props):
        def wrong(text):
            return text.isNotNull() & (text != F.lit("")) & ~wall_clock_shape(text)

        return wrong(props["effective"]) | wrong(props["expires"])

    return F.when(F.coalesce(F.exists(_alert_properties(body), bad), F.lit(False)), F.lit("bad_time"))


def with_reason(requests: DataFrame) -> DataFrame:
    """Add ``reason``: why a response must not be flattened, or NULL when it is accepted.

    The first rule that applies wins: ``http_status`` (status outside
    200-299), ``no_body`` (NULL or empty), ``bad_json`` (not a JSON object),
    then ``bad_time`` / ``bad_value`` for hourly bodies and ``bad_time`` for
    alert bodies. Unknown keys, ``{}`` and missing arrays are accepted.

    The body is parsed a few times only: ``hourly`` once out of the body,
    then every hourly field at once with ``json_tuple``; each step is a small
    projection so Spark's generated code stays compact.
    """
    body = F.col("response_json")
    source = F.col("source")
    is_alert = source == F.lit(FEEDS.alerts_source)
    columns = requests.columns
    fields = ["time", *ALL_MEASURES]
    staged = requests.select(
        *columns,
        F.when(~is_alert, F.get_json_object(body, "$.hourly")).alias("_hourly"),
    ).select(
        *columns,
        F.json_tuple(F.col("_hourly"), *fields).alias(*[f"_f_{f}" for f in fields]),
    )
    time_text = F.col("_f_time")
    times = F.from_json(time_text, T.ArrayType(T.StringType()))
    bad_time = time_text.isNotNull() & (
        ~_is_array_text(time_text) | F.exists(times, lambda t: ~wall_clock_shape(t)))

    def bad_values(measures):
        flag = F.lit(False)
        for m in measures:
            text = F.col(f"_f_{m}")
            flag = flag | (text.isNotNull() & ~text.rlike(NUMERIC_ARRAY_PATTERN))
        return flag

    bad_value = F.lit(False)
    for name, measures in MEASURES_BY_SOURCE.items():
        bad_value = F.when(source == F.lit(name), bad_values(measures)).otherwise(bad_value)
    checked = staged.select(
        *columns,
        F.coalesce(bad_time, F.lit(False)).alias("_bad_time"),
        F.coalesce(bad_value, F.lit(False)).alias("_bad_value"),
    )
    hourly = F.when(F.col("_bad_time"), F.lit("bad_time")).when(F.col("_bad_value"), F.lit("bad_value"))
    content = F.when(is_alert, _alert_problem(body)).when(source.isin(*MEASURES_BY_SOURCE), hourly)
    reason = (
        F.when(~F.col("status_code").between(200, 299), F.lit("http_status"))
        .when(body.isNull() | (body == F.lit("")), F.lit("no_body"))
        .when(~_is_json_object(body), F.lit("bad_json"))
        .otherwise(content)
    )
    return checked.select(*columns, reason.alias("reason"))


def quarantine(checked: DataFrame) -> DataFrame:
    """Rejected responses with their reason."""
    return checked.filter(F.col("reason").isNotNull()).select(
        "request_id", "source", "city_id", "status_code", "reason")


def accepted(checked: DataFrame) -> DataFrame:
    """Responses that may be flattened, in the ``api_requests`` schema."""
    return checked.filter(F.col("reason").isNull()).select(*schemas.API_REQUESTS.fieldNames())


def hourly_flatten(responses: DataFrame, source: str, measures) -> DataFrame:
    """One row per entry of ``hourly.time``; each measure taken at the same position.

    A missing or short measure array gives NULL, surplus entries are ignored,
    and a body without ``time`` gives no rows. Numbers keep their written
    decimal value.
    """
    rows = responses.filter(F.col("source") == F.lit(source))
    hourly = T.StructType([T.StructField("time", T.ArrayType(T.StringType())),
                           *[T.StructField(m, T.ArrayType(schemas.MEASURE)) for m in measures]])
    parsed = rows.select("request_id", "city_id", "requested_at",
                         F.from_json("response_json", T.StructType([T.StructField("hourly", hourly)]))["hourly"].alias("_h"))
    arrays = parsed.select("request_id", "city_id", "requested_at", F.col("_h.time").alias("_time"),
                           *[F.col(f"_h.{m}").alias(f"_m_{m}") for m in measures])
    exploded = arrays.select("*", F.posexplode("_time").alias("position", "_t"))
    values = []
    for m in measures:
        v = array_value(F.col(f"_m_{m}"), F.col("position"))
        values.append((v.cast("int") if m in schemas.INTEGER_MEASURES else v).alias(m))
    return exploded.select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        "city_id",
        parse_wall_clock(F.col("_t")).alias("observation_time"),
        *values,
        F.lit(source).alias("source"),
        F.col("requested_at").alias("ingested_at"),
    )


def weather_flatten(responses: DataFrame) -> DataFrame:
    return hourly_flatten(responses, FEEDS.weather_source, schemas.WEATHER_MEASURES)


def air_quality_flatten(responses: DataFrame) -> DataFrame:
    return hourly_flatten(responses, FEEDS.air_quality_source, schemas.AIR_QUALITY_MEASURES)


def alerts_flatten(responses: DataFrame) -> DataFrame:
    """One row per alert feature with a non-empty id, properties renamed to table columns."""
    rows = responses.filter(F.col("source") == F.lit(FEEDS.alerts_source))
    parsed = rows.select("request_id", "city_id", "requested_at",
                         _alert_properties(F.col("response_json")).alias("_f"))
    exploded = parsed.select("*", F.posexplode("_f").alias("position", "_properties"))
    props = F.col("_properties")
    kept = exploded.filter(props.isNotNull())
    renamed = {column: props[prop] for prop, column in schemas.ALERT_PROPERTIES}
    return kept.select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        renamed["alert_id"].alias("alert_id"),
        "city_id",
        *[renamed[c].alias(c) for c in ("event", "headline", "severity", "urgency", "certainty", "status")],
        parse_wall_clock(renamed["effective_at"]).alias("effective_at"),
        parse_wall_clock(renamed["expires_at"]).alias("expires_at"),
        renamed["area_desc"].alias("area_desc"),
        renamed["instruction"].alias("instruction"),
        F.lit(FEEDS.alerts_source).alias("source"),
        F.col("requested_at").alias("ingested_at"),
    )


def rows_submitted() -> Column:
    """Rows a response flattens to, without exploding it: time entries or features with an id."""
    body = F.col("response_json")
    time_text = F.get_json_object(F.get_json_object(body, "$.hourly"), "$.time")
    hourly_rows = F.coalesce(F.size(F.from_json(time_text, T.ArrayType(T.StringType()))), F.lit(0))
    alert_rows = F.coalesce(F.size(F.filter(_alert_properties(body), lambda p: p.isNotNull())), F.lit(0))
    is_alert = F.col("source") == F.lit(FEEDS.alerts_source)
    return F.when(is_alert, alert_rows).otherwise(hourly_rows)
