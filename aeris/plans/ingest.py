"""Ingestion jobs: validate landed responses, log, flatten, merge into current tables.

One run reads the landed responses once, validates them (each rejected
response is quarantined with its reason and the rest of the run goes on),
appends accepted hourly responses to the request log, flattens them, and
merges the flattened rows with the write log into the current table by the
last-write-wins rule. Every table is written to the run's warehouse folder
and read back from there.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeris.config import FEEDS
from aeris.operators import seed, upsert
from aeris.plans.marts import ALERTS_AS_OF
from aeris.session import ensure_session_settings
from aeris.sources import payloads, schemas
from aeris.sources.sinks import Warehouse
from aeris.sources.tables import Tables

HOURLY_SOURCES = (FEEDS.weather_source, FEEDS.air_quality_source)
QUARANTINE = "quarantine"
REQUEST_LOG = "api_requests"
INGEST_COUNTS = "ingest_counts"
APPENDED = {QUARANTINE, REQUEST_LOG, INGEST_COUNTS}
# Warehouse table written for each published table name.
WAREHOUSE_NAMES = {
    FEEDS.weather_table: "weather_hourly",
    FEEDS.air_quality_table: "air_quality_hourly",
    FEEDS.alerts_table: "weather_alerts",
    FEEDS.request_log_table: REQUEST_LOG,
}


# --------------------------------------------------------------------------- building blocks

def checked_requests(spark: SparkSession, tables_dir: str, sources=None) -> DataFrame:
    """Distinct landed responses (of ``sources``) with their rejection ``reason``."""
    ensure_session_settings(spark)
    landed = Tables(spark, tables_dir).api_requests
    if sources:
        landed = landed.filter(F.col("source").isin(*sources))
    return payloads.with_reason(payloads.distinct_requests(landed))


def request_log_rows(accepted: DataFrame) -> DataFrame:
    """Accepted hourly-feed responses, all eight columns, as appended to the request log."""
    return accepted.filter(F.col("source").isin(*HOURLY_SOURCES)).select(*schemas.API_REQUESTS.fieldNames())


def submitted_counts(checked: DataFrame) -> DataFrame:
    """Per source and location: distinct requests, accepted ones and rows they submit."""
    ok = F.col("reason").isNull()
    return checked.groupBy("source", "city_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(ok).cast("bigint").alias("accepted"),
        F.coalesce(F.sum(F.when(ok, payloads.rows_submitted())), F.lit(0)).cast("bigint").alias("rows_submitted"),
    )


def append_request_log(wh: Warehouse, rows: DataFrame, previous: Warehouse | None = None) -> DataFrame:
    """Append responses whose ``request_id`` is not logged yet (here or by ``previous``); a re-run adds nothing."""
    existing = wh.read_or_empty(REQUEST_LOG, schemas.API_REQUESTS).select("request_id")
    if previous is not None:
        existing = existing.unionByName(previous.read_or_empty(REQUEST_LOG, schemas.API_REQUESTS).select("request_id"))
    fresh = rows.join(existing, "request_id", "left_anti")
    return wh.append(fresh.select(*schemas.API_REQUESTS.fieldNames()), REQUEST_LOG)


def with_landed(log: DataFrame, flat: DataFrame, table_schema) -> DataFrame:
    """Rows of the write log and newly flattened ones, with ``_rank``, which breaks ties on ``ingested_at``.

    The log's row stays; of two landed ones, the later request, then the later entry of its time array wins.
    """
    names = table_schema.fieldNames()
    old = F.struct(F.lit(2**63 - 1).cast("bigint").alias("request_id"), F.lit(0).alias("position"))
    return log.select(*names, old.alias("_rank")).unionByName(
        flat.select(*names, F.struct("request_id", "position").alias("_rank")))


def merge_hourly(log: DataFrame, flat: DataFrame, table_schema) -> DataFrame:
    """Current hourly table from the write log and newly flattened rows."""
    return upsert.hourly_upsert(with_landed(log, flat, table_schema), "_rank")


def merge_alerts(log: DataFrame, flat: DataFrame, cities: DataFrame) -> DataFrame:
    """Current alert table from the alert log and newly flattened features (feature position breaks ties)."""
    names = schemas.WEATHER_ALERTS.fieldNames()
    both = log.select(*names, F.lit(None).cast("int").alias("_position")).unionByName(
        flat.select(*names, F.col("position").alias("_position")))
    return upsert.alerts_upsert(both, cities, position=F.col("_position"))


FEED_TABLES = {
    FEEDS.weather_source: ("weather_hourly", schemas.WEATHER_HOURLY, payloads.weather_flatten),
    FEEDS.air_quality_source: ("air_quality_hourly", schemas.AIR_QUALITY_HOURLY, payloads.air_quality_flatten),
}


class RejectedResponses(RuntimeError):
    """Raised by a feed run with ``on_error="fail"`` when any response is rejected."""


def run_feed(spark: SparkSession, tables_dir: str, source: str, wh: Warehouse, checked: DataFrame,
             on_error: str = "quarantine", previous: Warehouse | None = None) -> DataFrame:
    """Quarantine, log, flatten, count and merge one feed; returns the written current table.

    ``on_error="quarantine"`` sets rejected responses aside and goes on;
    ``on_error="fail"`` records the rejected responses, then stops the feed
    before it logs or merges anything, leaving other feeds' writes in place.

    The flattened rows are merged into the write log of ``tables_dir``, or,
    with ``previous``, into the current table an earlier run wrote there.
    The merge is associative, so both give the same table, but the second
    reads the current state instead of the whole, ever-growing history.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    tables = Tables(spark, tables_dir)
    mine = checked.filter(F.col("source") == F.lit(source))
    rejected = payloads.quarantine(mine)
    wh.append(rejected, QUARANTINE)
    if on_error == "fail" and rejected.limit(1).count() > 0:
        raise RejectedResponses(f"{source}: rejected responses are listed in {wh.path(QUARANTINE)}")
    good = payloads.accepted(mine)
    wh.append(submitted_counts(mine), INGEST_COUNTS)
    if source == FEEDS.alerts_source:
        flat = payloads.alerts_flatten(good)
        base = previous.read("weather_alerts", schemas.WEATHER_ALERTS) if previous else tables.weather_alerts
        merged = merge_alerts(base, flat, tables.cities)
        return wh.replace(merged, "weather_alerts")
    append_request_log(wh, request_log_rows(good), previous)
    name, schema, flatten = FEED_TABLES[source]
    base = previous.read(name, schema) if previous else getattr(tables, name)
    merged = merge_hourly(base, flatten(good), schema)
    return wh.replace(merged, name)


def _feed_job(spark: SparkSession, tables_dir: str, source: str, out_dir: str | None, job: str,
              on_error: str = "quarantine") -> DataFrame:
    wh = Warehouse.for_job(spark, job, out_dir)
    checked = checked_requests(spark, tables_dir, [source]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return run_feed(spark, tables_dir, source, wh, checked, on_error)
    finally:
        checked.unpersist()


# --------------------------------------------------------------------------- jobs

def quarantine_payloads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed responses that must not be flattened, with the first reason that applies."""
    wh = Warehouse.for_job(spark, "quarantine_payloads", out_dir)
    return wh.replace(payloads.quarantine(checked_requests(spark, tables_dir)), QUARANTINE)


def request_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append accepted hourly-feed responses to the request log; one row per request id."""
    wh = Warehouse.for_job(spark, "request_log", out_dir)
    good = payloads.accepted(checked_requests(spark, tables_dir, HOURLY_SOURCES))
    return append_request_log(wh, request_log_rows(good))


def weather_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted weather responses as hourly rows, one per time entry."""
    return payloads.weather_flatten(payloads.accepted(checked_requests(spark, tables_dir, [FEEDS.weather_source])))


def air_quality_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted air-quality responses as hourly rows, one per time entry."""
    return payloads.air_quality_flatten(
        payloads.accepted(checked_requests(spark, tables_dir, [FEEDS.air_quality_source])))


def alerts_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted alert responses as one row per feature with an id."""
    return payloads.alerts_flatten(payloads.accepted(checked_requests(spark, tables_dir, [FEEDS.alerts_source])))


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, accepted requests and submitted rows per feed and location."""
    return submitted_counts(checked_requests(spark, tables_dir))


def ingest_weather_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        on_error: str = "quarantine") -> DataFrame:
    """Validate, log, flatten and merge the weather feed; returns the current weather table."""
    return _feed_job(spark, tables_dir, FEEDS.weather_source, out_dir, "ingest_weather_feed", on_error)


def ingest_air_quality_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            on_error: str = "quarantine") -> DataFrame:
    """Validate, log, flatten and merge the air-quality feed; returns the current air-quality table."""
    return _feed_job(spark, tables_dir, FEEDS.air_quality_source, out_dir, "ingest_air_quality_feed", on_error)


def ingest_alert_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      on_error: str = "quarantine") -> DataFrame:
    """Validate, flatten and merge the alert feed; returns the current alert table."""
    return _feed_job(spark, tables_dir, FEEDS.alerts_source, out_dir, "ingest_alert_feed", on_error)


def ingest_all_feeds_into(spark: SparkSession, tables_dir: str, wh: Warehouse, previous: Warehouse | None = None,
                          landed: DataFrame | None = None) -> dict[str, DataFrame]:
    """Weather, then air quality, then alerts over the same landed responses.

    Each feed's failures stay in the quarantine; no feed undoes another's
    writes. With ``previous`` (an earlier run's warehouse) new rows are merged
    into its current tables. ``landed`` responses, by default the
    ``api_requests`` table, are ingested. Returns the written tables by
    published name.
    """
    checked = checked_requests(spark, tables_dir) if landed is None else payloads.with_reason(payloads.distinct_requests(landed))
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        written = {
            FEEDS.weather_table: run_feed(spark, tables_dir, FEEDS.weather_source, wh, checked, previous=previous),
            FEEDS.air_quality_table: run_feed(spark, tables_dir, FEEDS.air_quality_source, wh, checked,
                                              previous=previous),
            FEEDS.alerts_table: run_feed(spark, tables_dir, FEEDS.alerts_source, wh, checked, previous=previous),
        }
    finally:
        checked.unpersist()
    written[FEEDS.request_log_table] = wh.read_or_empty(REQUEST_LOG, schemas.API_REQUESTS)
    return written


def written_counts(spark: SparkSession, wh: Warehouse, names: dict[str, str], name_col: str = "table_name") -> DataFrame:
    """One row per published name with the rows written to its warehouse table (counted during the write)."""
    rows = [(published, wh.rows_written[table]) for published, table in names.items()]
    return spark.createDataFrame(rows, f"{name_col} string, row_count bigint")


def table_counts(spark: SparkSession, tables: dict[str, DataFrame], name_col: str = "table_name",
                 wh: Warehouse | None = None) -> DataFrame:
    """One row per table with its row count: from the write when ``wh`` replaced it whole, else counted."""
    def rows(name, df):
        known = wh.rows_written if wh is not None else {}
        for table in (name, WAREHOUSE_NAMES.get(name)):
            if table in known and table not in APPENDED:
                return known[table]
        return df.count()

    data = [(name, rows(name, df)) for name, df in tables.items()]
    return spark.createDataFrame(data, f"{name_col} string, row_count bigint")


def ingest_all_feeds(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     previous_dir: str | None = None) -> DataFrame:
    """One ingestion run over all feeds; one row per table written with its row count.

    ``previous_dir`` is the warehouse folder of the previous run: new rows are
    then merged into its current tables instead of the full write logs, and
    requests it logged are not logged again. It must differ from ``out_dir``.
    """
    if previous_dir is not None and out_dir is not None and previous_dir.rstrip("/") == out_dir.rstrip("/"):
        raise ValueError("previous_dir must differ from out_dir: a run never overwrites what it reads")
    wh = Warehouse.for_job(spark, "ingest_all_feeds", out_dir)
    previous = Warehouse(spark, previous_dir) if previous_dir else None
    return table_counts(spark, ingest_all_feeds_into(spark, tables_dir, wh, previous), wh=wh)


def seed_locations(spark: SparkSession, tables_dir: str, as_of=ALERTS_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Insert candidate locations whose natural key is absent; write and return the location table."""
    ensure_session_settings(spark)
    t = Tables(spark, tables_dir)
    wh = Warehouse.for_job(spark, "seed_locations", out_dir)
    return wh.replace(seed.seed_locations(t.cities, t.city_seed, as_of), "cities")


def response_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each hour in the landed history the response that supplies its current values, and how many contain it."""
    ensure_session_settings(spark)
    landed = Tables(spark, tables_dir).landed_history.filter(F.col("source").isin(*HOURLY_SOURCES))
    good = payloads.accepted(payloads.with_reason(payloads.distinct_requests(landed.drop("landed_at"))))
    hours = payloads.hourly_flatten(good, HOURLY_SOURCES[0], ()).unionByName(payloads.hourly_flatten(good, HOURLY_SOURCES[1], ()))
    newest = F.max(F.struct("ingested_at", "request_id")).alias("newest")
    return hours.groupBy("source", "city_id", "observation_time").agg(
        newest, F.min("ingested_at").alias("first_requested_at"), F.size(F.collect_set("request_id")).cast("bigint").alias("responses"),
    ).select("source", "city_id", "observation_time", "newest.request_id", F.col("newest.ingested_at").alias("requested_at"),
             "first_requested_at", "responses")
