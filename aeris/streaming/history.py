"""Replay of a landed history into current tables and one lasting request log.

Responses arrive late, twice or out of order, and the stream may be cut into
batches in any way. Every batch only adds what it saw: responses with the time
they landed, the keys they write, and their rows. All three are merged by rules
that don't depend on order (first landing per request, latest request per
key), so restarts and repeated batches change nothing. What a day's run added
or updated is worked out from the merged tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeris.config import FEEDS
from aeris.operators import upsert
from aeris.session import ensure_session_settings, materialize, run_folder
from aeris.sources import payloads, schemas
from aeris.sources.tables import Tables
from aeris.streaming.store import DeltaStore, run_available, table_glob

HOURLY = {FEEDS.weather_source: ("weather_hourly", schemas.WEATHER_HOURLY, payloads.weather_flatten),
          FEEDS.air_quality_source: ("air_quality_hourly", schemas.AIR_QUALITY_HOURLY, payloads.air_quality_flatten)}
RESPONSES = T.StructType([*(schemas.LANDED_HISTORY[c] for c in ("request_id", "source", "city_id", "status_code", "requested_at", "landed_at")),
                          T.StructField("reason", T.StringType())])
WRITES = T.StructType([T.StructField("source", T.StringType()), T.StructField("city_id", T.LongType()), T.StructField("observation_time", T.TimestampNTZType()),
                       T.StructField("alert_id", T.StringType()), T.StructField("request_id", T.LongType())])
RANK = T.StructField("_rank", T.StructType([T.StructField("request_id", T.LongType()), T.StructField("position", T.IntegerType())]))
POSITION = T.StructField("_position", T.IntegerType())


def first_landing(rows: DataFrame) -> DataFrame:
    """One row per request: the one that landed first."""
    first = F.min_by(F.struct(*rows.columns), "landed_at").alias("first")
    return rows.groupBy("request_id").agg(first).select("first.*")


def latest_hours(rows: DataFrame) -> DataFrame:
    """The latest write per location-hour, with the ``_rank`` that decides ties, so that results merge again."""
    order = F.struct("ingested_at", "_rank")
    return rows.groupBy(*upsert.HOURLY_KEY).agg(F.max_by(F.struct(*rows.columns), order).alias("last")).select("last.*")


class HistoryReplay:
    """The stored tables of one replay, in the folder ``root``."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str, compact_every: int = 16):
        self.spark, self.root = spark, root.rstrip("/")
        cities = Tables(spark, tables_dir).cities

        def store(name: str, schema: T.StructType, merge) -> DeltaStore:
            return DeltaStore(spark, f"{self.root}/{name}", schema, merge, compact_every)

        def latest_alerts(rows: DataFrame) -> DataFrame:
            return upsert.alerts_upsert(rows, cities, position=F.col("_position"), keep_position=True)

        self.responses = store("responses", RESPONSES, first_landing)
        self.request_log = store("api_requests", schemas.LANDED_HISTORY, first_landing)
        self.writes = store("writes", WRITES, DataFrame.distinct)
        self.hours = {source: store(name, T.StructType([*schema.fields, RANK]), latest_hours) for source, (name, schema, _) in HOURLY.items()}
        self.alerts = store("weather_alerts", T.StructType([*schemas.WEATHER_ALERTS.fields, POSITION]), latest_alerts)

    def on_batch(self, batch: DataFrame, epoch: int) -> None:
        checked = materialize(payloads.with_reason(first_landing(batch)))
        self.responses.write_batch(checked.select(*RESPONSES.fieldNames()), epoch)
        good = checked.where("reason IS NULL")
        self.request_log.write_batch(good.where(F.col("source").isin(*HOURLY)).select(*schemas.LANDED_HISTORY.fieldNames()), epoch)
        writes = []
        for source, (_, schema, flatten) in HOURLY.items():
            rows = flatten(good)
            self.hours[source].write_batch(rows.select(*schema.fieldNames(), F.struct("request_id", "position").alias("_rank")), epoch)
            writes.append(rows.select("source", "city_id", "observation_time", F.lit(None).cast("string").alias("alert_id"), "request_id"))
        alerts = payloads.alerts_flatten(good)
        self.alerts.write_batch(alerts.select(*schemas.WEATHER_ALERTS.fieldNames(), F.col("position").alias("_position")), epoch)
        # an alert's key is its id alone, whatever location reported it
        writes.append(alerts.select("source", F.lit(None).cast("bigint").alias("city_id"), F.lit(None).cast("timestamp_ntz").alias("observation_time"), "alert_id", "request_id"))
        self.writes.write_batch(writes[0].unionByName(writes[1]).unionByName(writes[2]), epoch)

    def quarantine(self) -> DataFrame:
        """Rejected responses, once each."""
        return payloads.quarantine(self.responses.current())

    def runs(self) -> DataFrame:
        """Per day and source: responses that first landed then, and the keys they added or updated."""
        responses = materialize(self.responses.current().withColumn("run_date", F.to_date("landed_at")))
        totals = responses.groupBy("run_date", "source").agg(
            F.count(F.lit(1)).alias("responses"), F.count_if(F.col("reason").isNull()).alias("accepted"))
        key = ("source", "city_id", "observation_time", "alert_id")
        written = self.writes.current().join(responses.select("request_id", "run_date", "requested_at"), "request_id")
        latest = written.groupBy(*key, "run_date").agg(F.max("requested_at").alias("latest"))
        earlier = F.max("latest").over(Window.partitionBy(*key).orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1))
        changed = latest.withColumn("earlier", earlier).groupBy("run_date", "source").agg(
            F.count_if(F.col("earlier").isNull()).alias("keys_added"), F.count_if(F.col("latest") > F.col("earlier")).alias("keys_updated"))
        return totals.join(changed, ["run_date", "source"], "left").select(
            "run_date", "source", "responses", "accepted", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("keys_added", "keys_updated")])


def replay_landed_history(spark: SparkSession, tables_dir: str, root: str | None = None, max_files_per_trigger: int | None = None,
                          source: str | None = None) -> DataFrame:
    """Replay landed responses as a stream, from empty tables; what each day's run changed.

    ``source`` is the folder or pattern they landed in, by default the
    ``landed_history`` table of ``tables_dir``. Calling again with the same
    ``root`` goes on after the last finished batch.
    """
    ensure_session_settings(spark)
    replay = HistoryReplay(spark, tables_dir, root or run_folder(spark, "replay_landed_history"))
    run_available(spark, source or table_glob(tables_dir, "landed_history"), schemas.LANDED_HISTORY, replay.on_batch,
                  f"{replay.root}/checkpoint", max_files_per_trigger)
    return replay.runs()
