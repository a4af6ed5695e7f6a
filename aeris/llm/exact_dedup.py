"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of fixed size. Equal blocks get equal integer
names: blocks are sorted, and each distinct one takes the next number of its
partition. Adjacent names are then paired and each distinct pair is named
again, until every text has one name. Two texts have the same name after the
same number of rounds exactly when they are identical; no hash decides.

A batch of rows sends each distinct block once, with the places where it
occurs, so a text that a third of the rows repeat is not sent for each of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeris.llm.arrow import small_batches, with_row_key
from aeris.llm.shards import with_group

BLOCK_BYTES = 16_384
PLACE = np.dtype([("row", "<i8"), ("doc_id", "<i8"), ("has_id", "<i8"), ("block", "<i8"), ("blocks", "<i8"), ("sha", "V32")])


def block_places(rows: DataFrame) -> DataFrame:
    """Distinct blocks of each batch (`row`, `doc_id`, `text`) with the packed places where they occur."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places: dict[bytes, list[tuple]] = {}
            for row, doc_id, text in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "text")), strict=True):
                raw = (text or "").encode()
                n = max(1, -(-len(raw) // BLOCK_BYTES))
                sha = hashlib.sha256(raw).digest()
                for i in range(n):
                    places.setdefault(raw[i * BLOCK_BYTES : (i + 1) * BLOCK_BYTES], []).append((row, doc_id or 0, doc_id is not None, i, n, sha))
            packed = [np.array(p, PLACE).tobytes() for p in places.values()]
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.binary()), pa.array(packed, pa.binary())], names=["content", "places"])

    return rows.select("row", "doc_id", "text").mapInArrow(cut, "content binary, places binary")


def name_blocks(blocks: DataFrame) -> DataFrame:
    """One row per block of each text with its name: equal blocks, and no others, share one."""

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, last = TaskContext.get().partitionId() << 36, None
        for batch in batches:
            names = []
            for content in batch["content"].to_pylist():
                name += content != last
                last = content
                names.append(name)
            packed = batch["places"].to_pylist()
            places = np.frombuffer(b"".join(packed), PLACE)
            ids = pa.array(places["doc_id"], mask=places["has_id"] == 0)
            sha = pa.array([s.tobytes().hex() if b == 0 else None for s, b in zip(places["sha"], places["block"], strict=True)], pa.string())
            repeated = np.repeat(np.array(names, np.int64), [len(p) // PLACE.itemsize for p in packed])
            columns = [pa.array(places["row"]), ids, pa.array(places["block"]), pa.array(places["blocks"]), pa.array(repeated), sha]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "block", "blocks", "name", "text_sha256"])

    schema = "row long, doc_id long, block long, blocks long, name long, text_sha256 string"
    return blocks.repartition("content").sortWithinPartitions("content").mapInArrow(named, schema)


def name_pairs(names: DataFrame) -> DataFrame:
    """One round: each text's adjacent names become one. A pair is named after the first place where it occurs."""
    half, even = F.expr("block div 2"), F.col("block") % 2 == 0
    none = F.struct(F.lit(-1).cast("long").alias("x"), F.lit(-1).cast("long").alias("y"))
    pairs = names.groupBy("row", half.alias("block")).agg(
        F.max(F.when(even, F.col("name"))).alias("a"), F.coalesce(F.max(F.when(~even, F.col("name"))), none).alias("b")
    )
    pairs = pairs.checkpoint()  # it is read twice, and rounds build on each other
    named = pairs.groupBy("a", "b").agg(F.min(F.struct(F.col("row").alias("x"), F.col("block").alias("y"))).alias("name"))
    return pairs.join(named, ["a", "b"]).select("row", "block", "name")


def exact_groups(docs: DataFrame) -> DataFrame:
    """Which texts are identical, one row per row of `docs` (`doc_id`, `text`; other columns are ignored).

    `row` is the key that `with_row_key` gives, `keep_id` the largest
    `doc_id` among the rows with the same text, `group_size` their number.
    `kept` marks one row of each group: the one with `keep_id`, and of several
    such rows the last. A null text is equal to an empty one. A null `doc_id`
    counts as smallest. An empty table gives no rows.
    """
    small_batches(docs.sparkSession)
    blocks = name_blocks(block_places(with_row_key(docs, "row"))).checkpoint()
    single = F.struct(F.col("name").alias("x"), F.lit(-2).cast("long").alias("y"))
    texts = blocks.where("block = 0").withColumn("name", single)
    longest, total = blocks.agg(F.max("blocks"), F.count_if(F.col("block") == 0)).first()
    if (longest or 1) > 1:
        names = blocks.where("blocks > 1").select("row", "block", single.alias("name"))
        for _ in range((longest - 1).bit_length()):
            names = name_pairs(names)
        texts = texts.where("blocks = 1").unionByName(
            texts.where("blocks > 1").drop("name").join(names.select("row", "name"), "row").select(texts.columns)
        )
    last = F.max(F.struct("doc_id", "row"))
    groups = texts.groupBy("name").agg(last.alias("last"), F.count("*").alias("group_size")).checkpoint()
    return with_group(texts, groups, "name", "group_size", total).select(
        "row", "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"), "text_sha256"
    )
