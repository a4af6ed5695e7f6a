"""Streaming current tables and running counts over the hourly and alert write logs.

Each job reads a write log as a file stream with its fixed schema, merges
every micro-batch into a ``DeltaStore`` and returns the current table after
all available files are processed. Restarting with the same ``root`` resumes
from the checkpoint; replaying a batch changes nothing. There is no lateness
bound: a late write with an older ingest time never replaces a newer one,
because the merge orders writes by ingest time, not by arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeris.operators import upsert
from aeris.session import ensure_session_settings, run_folder
from aeris.sources import schemas
from aeris.sources.tables import Tables
from aeris.streaming.store import DeltaStore, run_available, table_glob


def _root(spark: SparkSession, job: str, root: str | None) -> str:
    return root or run_folder(spark, job)


def keep_current(spark: SparkSession, source: str, schema: T.StructType, merge, root: str,
                 max_files_per_trigger: int | None = None, compact_every: int = 16) -> DataFrame:
    store = DeltaStore(spark, f"{root}/table", schema, merge, compact_every)
    run_available(spark, source, schema, store.write_batch, f"{root}/checkpoint", max_files_per_trigger)
    return store.current()


def stream_weather_state(spark: SparkSession, tables_dir: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Current weather table kept up to date from the stream of weather writes."""
    ensure_session_settings(spark)
    return keep_current(spark, table_glob(tables_dir, "weather_hourly"), schemas.WEATHER_HOURLY,
                        upsert.hourly_upsert, _root(spark, "stream_weather_state", root), max_files_per_trigger)


def stream_air_quality_state(spark: SparkSession, tables_dir: str, root: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Current air-quality table kept up to date from the stream of air-quality writes."""
    ensure_session_settings(spark)
    return keep_current(spark, table_glob(tables_dir, "air_quality_hourly"), schemas.AIR_QUALITY_HOURLY,
                        upsert.hourly_upsert, _root(spark, "stream_air_quality_state", root), max_files_per_trigger)


def stream_alert_state(spark: SparkSession, tables_dir: str, root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Current alert table (one row per alert id) kept up to date from the stream of alert writes."""
    ensure_session_settings(spark)
    cities = Tables(spark, tables_dir).cities

    def merge(df: DataFrame) -> DataFrame:
        return upsert.alerts_upsert(df, cities)

    return keep_current(spark, table_glob(tables_dir, "weather_alerts"), schemas.WEATHER_ALERTS, merge,
                        _root(spark, "stream_alert_state", root), max_files_per_trigger)


COUNT_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("rows_received", T.LongType()),
    T.StructField("last_ingested_at", T.TimestampNTZType()),
])


def _sum_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("city_id").agg(
        F.sum("rows_received").cast("bigint").alias("rows_received"),
        F.max("last_ingested_at").alias("last_ingested_at"))


def _batch_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("rows_received"), F.max("ingested_at").alias("last_ingested_at"))


def stream_ingest_counts(spark: SparkSession, tables_dir: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows received and newest ingest time per location for both hourly logs, kept over the streams.

    Each batch's counts are written once under its batch id, so a replay
    overwrites instead of adding.
    """
    ensure_session_settings(spark)
    root = _root(spark, "stream_ingest_counts", root)
    parts = []
    for name, schema in (("air_quality_hourly", schemas.AIR_QUALITY_HOURLY), ("weather_hourly", schemas.WEATHER_HOURLY)):
        store = DeltaStore(spark, f"{root}/{name}/table", COUNT_SCHEMA, _sum_counts)

        def on_batch(df, epoch, store=store):
            store.write_batch(_batch_counts(df), epoch)

        run_available(spark, table_glob(tables_dir, name), schema, on_batch, f"{root}/{name}/checkpoint",
                      max_files_per_trigger)
        parts.append(store.current().select(F.lit(name).alias("table_name"), "*"))
    return parts[0].unionByName(parts[1])
