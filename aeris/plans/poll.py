"""One whole run from the location list to the current tables.

Every active location's feeds are called, with retries. Answers are written
before anything reads them, so a task that Spark repeats can't show later
steps another answer. What was landed is then ingested like any other
responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aeris.config import FEEDS
from aeris.plans.ingest import ingest_all_feeds_into
from aeris.plans.requests import planned_requests
from aeris.session import ensure_session_settings
from aeris.sources import fetch, payloads, schemas
from aeris.sources.sinks import Warehouse
from aeris.sources.tables import Tables

UNUSABLE = ("http_status", "no_body", "bad_json")
"""Reasons for which a request is tried again."""

RETRIES = 3


def recorded_answers(planned: DataFrame, recorded: DataFrame, retries: int = RETRIES, alert_retries: int = 1) -> tuple[DataFrame, DataFrame]:
    """Answers to planned requests from ``recorded`` responses, as if the feeds gave them one after the other.

    The first attempt for a source and location gets its earliest response, the
    next one the next. Returns the requests with ``attempts`` made and the
    ``request_id`` of the answer (None: every attempt failed), and the answers.
    """
    allowed = F.when(F.col("source") == FEEDS.alerts_source, alert_retries).otherwise(retries)
    failed = F.coalesce(F.col("reason").isin(*UNUSABLE), F.lit(False)).alias("failed")
    # only ids and times are ranked; bodies follow for the answers that count
    tries = payloads.with_reason(recorded).select("source", "city_id", "requested_at", "request_id", failed).distinct()
    order = Window.partitionBy("source", "city_id").orderBy("requested_at", "request_id")
    tries = tries.withColumn("attempt", F.row_number().over(order)).where((F.col("attempt") <= max(retries, alert_retries)) & (F.col("attempt") <= allowed))
    first = tries.where("NOT failed").groupBy("source", "city_id").agg(F.min(F.struct("attempt", "request_id")).alias("answer"))
    called = planned.join(first, ["source", "city_id"], "left").select(
        "source", "city_id", F.coalesce("answer.attempt", allowed).cast("int").alias("attempts"), "answer.request_id")
    answers = payloads.distinct_requests(recorded.join(called.select("request_id"), "request_id", "left_semi"))
    return called, answers.select(*schemas.API_REQUESTS.fieldNames())


def fetched_answers(planned: DataFrame, wh: Warehouse, transport: fetch.Transport, **options) -> tuple[DataFrame, DataFrame]:
    """The same from the live feeds: each request is called through ``transport`` and what it gave is kept in ``fetched``."""
    fetched = wh.append(fetch.fetch_payloads(planned, transport=transport, **options), "fetched")
    landed = fetch.to_landed(fetched).join(fetched.select("source", "city_id", "requested_at", "attempts", "error"), ["source", "city_id", "requested_at"])
    called = landed.select("source", "city_id", "attempts", F.when(F.col("error").isNull(), F.col("request_id")).alias("request_id"))
    return called, landed.where("error IS NULL").select(*schemas.API_REQUESTS.fieldNames())


def poll_all_feeds(spark: SparkSession, tables_dir: str, transport: fetch.Transport | None = None, out_dir: str | None = None, **options) -> DataFrame:
    """Plan, call, land and ingest every feed's requests; one row per request with what became of it.

    Without a ``transport`` the responses recorded in ``api_requests`` answer;
    ``aeris.sources.fetch.http_transport`` calls the live feeds. A request that
    fails or is rejected stops no other.
    """
    ensure_session_settings(spark)
    wh = Warehouse.for_job(spark, "poll_all_feeds", out_dir)
    planned = planned_requests(spark, tables_dir)
    if transport is None:
        called, answers = recorded_answers(planned, Tables(spark, tables_dir).api_requests, **options)
    else:
        called, answers = fetched_answers(planned, wh, transport, **options)
    landed = wh.replace(answers, "landed")
    ingest_all_feeds_into(spark, tables_dir, wh, landed=landed)
    became = payloads.with_reason(landed).select("request_id", "reason", payloads.rows_submitted().alias("rows"))
    used = F.col("reason").isNull() & F.col("rows").isNotNull()
    outcome = F.when(F.col("request_id").isNull(), "failed").when(used, "ingested").otherwise("rejected")
    return wh.replace(called.join(became, "request_id", "left").select(
        "source", "city_id", "attempts", "request_id", outcome.alias("outcome"), F.when(used, F.col("rows")).otherwise(0).cast("bigint").alias("rows_submitted"),
    ), "poll_report")
