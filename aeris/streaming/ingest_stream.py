"""Continuous ingestion of landed responses with Structured Streaming.

Landed responses are read as a file stream with a fixed schema. Each
micro-batch is validated (rejected responses go to the quarantine with their
reason), accepted hourly responses are added to the request log, which is
merged by request id when it is read, and the flattened rows are merged into the three current tables'
``DeltaStore``s. The current tables are the merge of the existing write logs
and everything the stream has merged, so after all files are processed they
equal one batch ingestion over the same responses, whatever the split into
batches, and after stops, restarts or replays.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeris.config import FEEDS
from aeris.operators import upsert
from aeris.plans.ingest import request_log_rows
from aeris.session import ensure_session_settings, run_folder
from aeris.sources import payloads, schemas
from aeris.sources.tables import Tables
from aeris.sources.sinks import path_exists
from aeris.streaming.store import DeltaStore, run_available, table_glob

ALERT_STATE = T.StructType(schemas.WEATHER_ALERTS.fields + [T.StructField("_position", T.IntegerType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("city_id", T.LongType()), T.StructField("status_code", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])


class IngestStream:
    """The stores and folders of one continuous ingestion, rooted at ``root``."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str, compact_every: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = Tables(spark, tables_dir)
        cities = self.tables.cities

        def merge_alerts(df: DataFrame) -> DataFrame:
            return upsert.alerts_upsert(df, cities, position=F.col("_position"), keep_position=True)

        self.weather = DeltaStore(spark, f"{self.root}/weather_hourly", schemas.WEATHER_HOURLY,
                                  upsert.hourly_upsert, compact_every)
        self.air_quality = DeltaStore(spark, f"{self.root}/air_quality_hourly", schemas.AIR_QUALITY_HOURLY,
                                      upsert.hourly_upsert, compact_every)
        self.alerts = DeltaStore(spark, f"{self.root}/weather_alerts", ALERT_STATE, merge_alerts, compact_every)

    def on_batch(self, batch: DataFrame, epoch: int) -> None:
        checked = payloads.with_reason(payloads.distinct_requests(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            payloads.quarantine(checked).write.mode("overwrite").parquet(f"{self.root}/quarantine/epoch={epoch}")
            good = payloads.accepted(checked)
            request_log_rows(good).write.mode("overwrite").parquet(f"{self.root}/request_log/epoch={epoch}")
            names = schemas.WEATHER_HOURLY.fieldNames()
            self.weather.write_batch(payloads.weather_flatten(good).select(*names), epoch)
            names = schemas.AIR_QUALITY_HOURLY.fieldNames()
            self.air_quality.write_batch(payloads.air_quality_flatten(good).select(*names), epoch)
            alerts = payloads.alerts_flatten(good).select(*schemas.WEATHER_ALERTS.fieldNames(),
                                                          F.col("position").alias("_position"))
            self.alerts.write_batch(alerts, epoch)
        finally:
            checked.unpersist()

    def run(self, source: str, max_files_per_trigger: int | None = None) -> None:
        run_available(self.spark, source, schemas.API_REQUESTS, self.on_batch, f"{self.root}/checkpoint",
                      max_files_per_trigger)

    # ------------------------------------------------------------------ current tables
    def current_weather(self) -> DataFrame:
        return self.weather.current(base=self.tables.weather_hourly)

    def current_air_quality(self) -> DataFrame:
        return self.air_quality.current(base=self.tables.air_quality_hourly)

    def current_alerts(self) -> DataFrame:
        log = self.tables.weather_alerts.withColumn("_position", F.lit(None).cast("int"))
        return self.alerts.current(base=log).drop("_position")

    def request_log(self) -> DataFrame:
        """Accepted hourly responses, once per request id, in whatever batches they landed."""
        path = f"{self.root}/request_log"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schemas.API_REQUESTS)
        return payloads.distinct_requests(self.spark.read.schema(schemas.API_REQUESTS).parquet(path))

    def quarantine(self) -> DataFrame:
        path = f"{self.root}/quarantine"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], QUARANTINE_SCHEMA)
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(path).dropDuplicates(["request_id"])

    def summary(self) -> DataFrame:
        """Per table and location: rows of the current table and the newest ingest time."""
        def per_city(df, name):
            return df.groupBy("city_id").agg(
                F.count(F.lit(1)).alias("row_count"), F.max("ingested_at").alias("max_ingested_at")
            ).select(F.lit(name).alias("table_name"), "city_id", "row_count", "max_ingested_at")

        return (per_city(self.current_weather(), FEEDS.weather_table)
                .unionByName(per_city(self.current_air_quality(), FEEDS.air_quality_table))
                .unionByName(per_city(self.current_alerts(), FEEDS.alerts_table)))


def incremental_ingest_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                              max_files_per_trigger: int | None = None, source: str | None = None) -> DataFrame:
    """Ingest landed responses as they arrive; summarise the three current tables per location.

    ``source`` is the folder (or pattern) the responses land in; by default
    the ``api_requests`` table of ``tables_dir``. Calling again with the same
    ``root`` resumes from the checkpoint.
    """
    ensure_session_settings(spark)
    stream = IngestStream(spark, tables_dir, root or run_folder(spark, "incremental_ingest_stream"))
    stream.run(source or table_glob(tables_dir, "api_requests"), max_files_per_trigger)
    return stream.summary()
