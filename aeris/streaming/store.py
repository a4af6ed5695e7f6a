"""A keyed table maintained by micro-batches, safe under replays and restarts.

Each micro-batch writes its own rows, already reduced by the table's merge
rule, to ``deltas/epoch=<batch id>`` with ``overwrite``; a replayed batch
rewrites the same folder with the same rows. Every ``compact_every`` batches
the store writes a compacted snapshot to a new folder and only then records it
in a small manifest, so a half-written snapshot is never read, and a replayed
batch never writes over the snapshot it reads. The current table is the
merge of the latest recorded snapshot and the later deltas.

This requires the merge rule to be associative, commutative and idempotent
(last write wins by a total order, or sums of per-batch counts that are
written exactly once per batch id), which holds for every table here. Each
batch costs work proportional to the batch, not to the whole table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeris.sources.sinks import path_exists

Merge = Callable[[DataFrame], DataFrame]


class DeltaStore:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, merge: Merge,
                 compact_every: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.merge = merge
        self.compact_every = compact_every

    # ------------------------------------------------------------------ writing
    def write_batch(self, batch: DataFrame, epoch: int) -> None:
        """Merge one micro-batch into the store under its batch id."""
        self.merge(batch).write.mode("overwrite").parquet(f"{self.root}/deltas/epoch={epoch}")
        if self.compact_every and (epoch + 1) % self.compact_every == 0:
            self.compact(epoch)

    def compact(self, epoch: int) -> None:
        folder = uuid.uuid4().hex
        self._merged(upto=epoch).write.parquet(f"{self.root}/snapshots/{folder}")
        self.spark.createDataFrame([(folder,)], "folder string").write.mode("overwrite").json(
            f"{self.root}/manifest/epoch={epoch}")

    # ------------------------------------------------------------------ reading
    def _read(self, folder: str, schema: T.StructType) -> DataFrame | None:
        path = f"{self.root}/{folder}"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else None

    def _latest_snapshot(self, upto: int | None) -> tuple[int, str] | None:
        """Batch id and folder of the newest recorded snapshot."""
        path = f"{self.root}/manifest"
        if not path_exists(self.spark, path):
            return None
        manifest = self.spark.read.schema("folder string, epoch long").json(path)
        if upto is not None:
            manifest = manifest.filter(F.col("epoch") <= upto)
        newest = manifest.agg(F.max(F.struct("epoch", "folder"))).first()[0]
        return tuple(newest) if newest else None

    def _merged(self, upto: int | None = None, base: DataFrame | None = None) -> DataFrame:
        with_epoch = T.StructType(self.schema.fields + [T.StructField("epoch", T.LongType())])
        names = self.schema.fieldNames()
        parts = [] if base is None else [base.select(*names)]
        snap = self._latest_snapshot(upto)
        if snap is not None:
            parts.append(self.spark.read.schema(self.schema).parquet(f"{self.root}/snapshots/{snap[1]}"))
        deltas = self._read("deltas", with_epoch)
        if deltas is not None:
            if snap is not None:
                deltas = deltas.filter(F.col("epoch") > snap[0])
            if upto is not None:
                deltas = deltas.filter(F.col("epoch") <= upto)
            parts.append(deltas.select(*names))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return self.merge(out)

    def current(self, base: DataFrame | None = None) -> DataFrame:
        """The current table: ``base`` (e.g. the existing log), snapshot and later deltas, merged."""
        return self._merged(base=base)


def run_available(spark: SparkSession, source: str, schema: T.StructType, on_batch, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Process every file available under ``source`` in micro-batches, then stop.

    Progress is kept in ``checkpoint``: a later call resumes after the last
    committed batch, and a batch that was interrupted is replayed with the
    same id and the same files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def table_glob(tables_dir: str, name: str) -> str:
    """A path pattern matching table ``name`` whether it is one file or a folder of files."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"
