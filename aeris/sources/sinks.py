"""Where jobs write their tables.

A ``Warehouse`` is a folder of Parquet tables. Marts are replaced whole
(``overwrite``); logs are appended. Jobs write a table and read the written
files back, which cuts the lineage and lets several readers share one copy.
Large hourly tables can be stored by date, so that a run replaces only the
dates that it changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeris.session import materialize, run_folder

DATE = "stored_date"
"""The column that tables stored by date are partitioned on; not part of the table."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_written: dict[str, int] = {}

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, root: str | None = None) -> "Warehouse":
        """The given folder, or a fresh folder for this run under the shared checkpoint folder."""
        return cls(spark, root or run_folder(spark, job))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _write(self, df: DataFrame, name: str, mode: str) -> DataFrame:
        """Write ``df``, counting its rows during the write itself (no second pass)."""
        schema = df.schema
        seen = Observation(f"rows_{name}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(self.path(name))
        written = seen.get.get("rows", 0)
        self.rows_written[name] = written if mode == "overwrite" else self.rows_written.get(name, 0) + written
        return self.read(name, schema)

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name``, replacing it whole, and return the written table."""
        return self._write(df, name, "overwrite")

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Append ``df`` to table ``name`` and return the whole table."""
        return self._write(df, name, "append")

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        """The table, or an empty one with ``schema`` when nothing was written yet."""
        if path_exists(self.spark, self.path(name)):
            return self.read(name, schema)
        return self.spark.createDataFrame([], schema)

    # ------------------------------------------------------------------ tables stored by date
    def replace_dates(self, df: DataFrame, name: str, dates: list | None = None, by: Column | None = None,
                      laid_out: bool = False) -> None:
        """Replace all rows of the given ``dates`` (None: the whole table) by those of ``df``, which has no others.

        A date left without rows keeps one empty row, which ``read_dates``
        leaves out: only partitions that get rows are replaced. ``df`` may
        read the dates that it replaces, as files are exchanged at the end.
        Rows taken one by one from another table stored by date are
        ``laid_out`` already: they are written where they are read.
        """
        rows = df.withColumn(DATE, F.to_date("observation_time") if by is None else by)
        if dates is not None:
            rows = rows if laid_out else materialize(rows)
            kept = {r[0] for r in rows.select(DATE).distinct().collect()}
            if empty := [(d,) for d in dates if d not in kept]:
                rows = rows.unionByName(self.spark.createDataFrame(empty, f"{DATE} date"), allowMissingColumns=True)
        order = [c for c in ("city_id", "observation_time") if c in df.columns]
        placed = rows if laid_out else rows.hint("rebalance", DATE)
        (placed.sortWithinPartitions(DATE, *order).write.partitionBy(DATE).mode("overwrite")
         .option("partitionOverwriteMode", "static" if dates is None else "dynamic").parquet(self.path(name)))

    def read_dates(self, name: str, dates: list | None = None, keep_date: bool = False) -> DataFrame:
        """A table stored by date, or only some of its ``dates``; with ``keep_date`` their column too."""
        rows = self.spark.read.parquet(self.path(name))
        rows = rows.where(F.coalesce(*[F.col(c).cast("string") for c in rows.columns if c in ("city_id", "table_name")]).isNotNull())
        if dates is not None:
            rows = rows.where(F.col(DATE).isin(dates))
        return rows if keep_date or "observation_time" not in rows.columns else rows.drop(DATE)
