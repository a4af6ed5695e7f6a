"""The dashboard's tables, served from stored marts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from aeris.plans import refresh, reports
from aeris.plans.ingest import written_counts
from aeris.plans.marts import ALERTS_AS_OF
from aeris.session import ensure_session_settings
from aeris.sources.sinks import Warehouse

LOADED_REPORTS = (reports.risk_ranking, reports.hourly_history, reports.forecast_history, reports.scored_history,
                  reports.quality_report, reports.alert_ranking)
"""What the dashboard loads when it opens."""


def load_reports(spark: SparkSession, marts_dir: str, out_dir: str | None = None, parallelism: int = 3) -> DataFrame:
    """Write the tables that the dashboard loads, each from the marts in ``marts_dir`` alone; one row per table with its row count."""
    ensure_session_settings(spark)
    wh = Warehouse.for_job(spark, "dashboard", out_dir)
    with ThreadPoolExecutor(parallelism) as pool:
        written = [pool.submit(wh.replace, job(spark, "", marts_dir=marts_dir), job.__name__) for job in LOADED_REPORTS]
    for table in written:
        table.result()
    return written_counts(spark, wh, {job.__name__: job.__name__ for job in LOADED_REPORTS}, "report_name")


def dashboard_reports(spark: SparkSession, tables_dir: str, as_of=ALERTS_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Refresh the marts at ``as_of`` and load the dashboard from them.

    Marts are stored in the folder ``marts`` of the run, tables in ``reports``.
    """
    run = Warehouse.for_job(spark, "dashboard_reports", out_dir)
    refresh.refresh_marts(spark, tables_dir, as_of, run.path("marts"))
    return load_reports(spark, run.path("marts"), run.path("reports"))
