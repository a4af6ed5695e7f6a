"""Repair of the current hourly tables from responses that are still stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeris.operators import backfill, upsert
from aeris.session import ensure_session_settings, materialize
from aeris.sources import payloads
from aeris.sources.sinks import Warehouse
from aeris.sources.tables import Tables
from aeris.streaming.history import HOURLY, first_landing


def fill_table(wh: Warehouse, name: str, current: DataFrame, landed_rows: DataFrame) -> DataFrame:
    """Write ``current`` as table ``name`` with the ``landed_rows`` that fall into its missing hours; one row per stretch of these.

    Rows already there never change: recovered ones are appended to them.
    ``landed_rows`` are flattened responses with ``request_id`` and ``position``.
    """
    stored = wh.replace(current, name)
    stretches = materialize(backfill.missing_stretches(stored))
    offered = landed_rows.select(*current.columns, F.struct("request_id", "position").alias("_rank"))
    added = materialize(backfill.rows_in_stretches(stretches, offered, "_rank"))
    wh.append(added.select(*current.columns), name)
    return backfill.stretch_report(stretches, added, name)


def backfill_missing_hours(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill the hours that locations lack from stored responses, and report each gap.

    Where ``recovered_hours`` is less than ``missing_hours``, the feed must be
    asked again. Both current tables are written with the recovered rows.
    """
    ensure_session_settings(spark)
    tables = Tables(spark, tables_dir)
    wh = Warehouse.for_job(spark, "backfill_missing_hours", out_dir)
    first = first_landing(tables.landed_history).where(F.col("source").isin(*HOURLY))
    good = materialize(payloads.accepted(payloads.with_reason(first)))
    weather, air_quality = (
        fill_table(wh, name, upsert.hourly_upsert(getattr(tables, name)), flatten(good)) for name, _, flatten in HOURLY.values())
    return weather.unionByName(air_quality)
