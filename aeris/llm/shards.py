"""Joins that hot keys don't slow down: probes of sharded structures, and rows with what is known of their group."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def probe(shards: DataFrame, probes: DataFrame, answer: Callable[[Any, pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Answers of each shard to its probes.

    `shards` has `shard`, `copies` and `content` (a pickled structure);
    `probes` has `shard` and further columns. A shard that many probes ask for
    is copied, and its probes are spread over the copies, so that no task gets
    them all. A task holds one shard at a time and reads probes batch by batch.
    """
    names = [c for c in probes.columns if c != "shard"]
    shards = shards.checkpoint()  # it is read twice, and costly to build
    copies = shards.select("shard", "copies")
    spread = probes.join(copies, "shard").withColumn("copy", F.pmod(F.xxhash64(*names), F.col("copies")).cast("int"))
    empty = [F.lit(None).cast(probes.schema[n].dataType).alias(n) for n in names]
    both = shards.select("shard", F.explode(F.sequence(F.lit(0), F.col("copies").cast("int") - 1)).alias("copy"), F.lit(0).alias("order"), "content", *empty).union(
        spread.select("shard", "copy", F.lit(1), F.lit(None).cast("binary"), *names)
    )

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            heads = [i for i, order in enumerate(batch["order"].to_pylist()) if order == 0]
            for low, high in zip([-1, *heads], [*heads, len(batch)], strict=True):
                if low >= 0:
                    shard = pickle.loads(batch["content"][low].as_py())
                if high > low + 1:
                    yield answer(shard, batch.slice(low + 1, high - low - 1).select(names))

    return both.repartition("shard", "copy").sortWithinPartitions("shard", "copy", "order").mapInArrow(answered, schema)


HOT_GROUPS = 1_000


def with_group(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """`rows` joined with `groups` on `key`; each group's `size` is its number of rows, `total` the number of all rows.

    Groups with over a thousandth of all rows are fewer than `HOT_GROUPS`. They
    are broadcast, so their rows stay where they are; only the others are
    shuffled. Both inputs are read more than once and should be checkpoints.
    """
    hot = F.col(size) * HOT_GROUPS > total
    few = F.broadcast(groups.where(hot))
    return rows.join(few, key).unionByName(rows.join(few, key, "left_anti").join(groups.where(~hot), key))
