"""Session settings and the shared working folder.

Jobs that write intermediate tables (marts read by several consumers, stream
state, quarantines) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be on shared storage so a lost
executor's work can be recomputed or re-read from any node.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins against derived per-location tables are broadcast only when the
    # measured shuffle output is under this size; otherwise they sort-merge.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "aeris", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_session_settings(spark: SparkSession) -> None:
    """Pin the runtime setting the results depend on: ANSI arithmetic (errors, not silent NULLs).

    Times are wall-clock ``timestamp_ntz`` values handled without zone
    conversions, so the session time zone does not change any result.
    """
    spark.conf.set("spark.sql.ansi.enabled", "true")


def shared_folder(spark: SparkSession) -> str | None:
    """The folder named by ``spark.checkpoint.dir``, or None when the cluster names none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") if root else None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several readers.

    With a shared checkpoint folder the rows are checkpointed there, which
    also cuts the lineage. Without one they are persisted; ``df`` must then be
    deterministic, so a partition lost with an executor is recomputed to the
    same rows.
    """
    if shared_folder(df.sparkSession):
        return df.checkpoint()
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: falling back to a machine-local folder
    would lose data when an executor goes away.
    """
    root = shared_folder(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for intermediate tables"
        )
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/aeris/{job}/{uuid.uuid4().hex}"
