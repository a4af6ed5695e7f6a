"""Fetching planned requests on executors, with retries.

``fetch_payloads`` spreads the planned requests over ``partitions`` tasks
(which also caps how many requests run at once) and calls a transport in
``mapInPandas``. The transport is injected so tests and replays need no
network. Spark may run a task twice, so a fetch may repeat a request: the
caller lands the output once (writes it) before anything else reads it.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeris.config import FEEDS

# transport(url, headers, timeout) -> (status_code, body_text); raises on a
# network failure. An HTTP status outside 200-299 is returned, not raised.
Transport = Callable[[str, dict, float], tuple[int, str]]

FETCH_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("response_json", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
])


def http_transport(url: str, headers: dict, timeout: float) -> tuple[int, str]:
    request = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", errors="replace")


def fetch_one(url: str, headers: dict, transport: Transport, attempts: int, backoff: float, timeout: float,
              sleep: Callable[[float], None]) -> tuple[int | None, str | None, int, str | None]:
    """Call ``url`` up to ``attempts`` times, sleeping ``backoff * attempt`` between failures.

    A network error or a status outside 200-299 counts as a failure.
    Returns (status, body, attempts used, last error).
    """
    status, body, error = None, None, None
    for attempt in range(1, attempts + 1):
        try:
            status, body = transport(url, headers, timeout)
            error = None if 200 <= status <= 299 else f"HTTP {status}"
        except Exception as exc:  # network failures of any kind are retried
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        if error is None:
            return status, body, attempt, None
        if attempt < attempts:
            sleep(backoff * attempt)
    return status, body, attempts, error


def utc_now() -> dt.datetime:
    """The same clock on every executor: request times decide which write wins."""
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def fetch_payloads(planned: DataFrame, transport: Transport = http_transport, retries: int = 3,
                   backoff: float = 10.0, timeout: float = 60.0, alert_retries: int = 1,
                   partitions: int = 8, sleep: Callable[[float], None] = time.sleep,
                   clock: Callable[[], dt.datetime] = utc_now) -> DataFrame:
    """Fetch every planned request; one output row per request with status and body.

    ``planned`` has ``city_id, source, endpoint, request_url`` and optionally
    ``user_agent`` and ``accept`` headers. Hourly feeds try ``retries`` times;
    the alert feed ``alert_retries`` times.
    """
    cols = set(planned.columns)
    headers = [F.col(c) if c in cols else F.lit(None).cast("string").alias(c) for c in ("user_agent", "accept")]
    work = planned.select("city_id", "source", "endpoint", "request_url", *headers).repartition(partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):  # one body at a time is held
                hdr = {}
                if isinstance(row.user_agent, str):
                    hdr["User-Agent"] = row.user_agent
                if isinstance(row.accept, str):
                    hdr["Accept"] = row.accept
                tries = alert_retries if row.source == FEEDS.alerts_source else retries
                started = clock()
                status, body, used, error = fetch_one(row.request_url, hdr, transport, tries, backoff, timeout, sleep)
                answer = (row.city_id, row.source, row.endpoint, row.request_url, status, body, started, used, error)
                frame = pd.DataFrame([answer], columns=FETCH_SCHEMA.fieldNames())
                frame["status_code"] = frame["status_code"].astype("Int32")
                frame["attempts"] = frame["attempts"].astype("Int32")
                yield frame

    return work.mapInPandas(run, FETCH_SCHEMA)


def to_landed(fetched: DataFrame) -> DataFrame:
    """Shape fetched rows as ``api_requests`` rows, with a request id from source, location and time."""
    rid = F.xxhash64("source", "city_id", "request_url", "requested_at")
    return fetched.select(
        rid.alias("request_id"), "source", "endpoint", "city_id", "request_url",
        F.coalesce(F.col("status_code"), F.lit(0)).cast("int").alias("status_code"),
        "response_json", "requested_at",
    )
