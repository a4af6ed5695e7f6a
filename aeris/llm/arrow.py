"""Helpers shared by the text operators: Arrow column functions, batch size, row keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_BATCH = 500
"""Texts sent to a Python worker at once; bounds a worker's memory by 500 of the longest texts."""

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size to `ROWS_PER_BATCH` rows if it is larger or unlimited."""
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= ROWS_PER_BATCH:
        spark.conf.set(BATCH_SETTING, str(ROWS_PER_BATCH))


def text_function(rows: Callable[[Iterator[pa.Array]], Iterator[list[tuple]]], fields: str) -> Callable[[Column], Column]:
    """A column function from texts to structs.

    `rows` gets an iterator over batches of texts (null texts arrive as empty)
    and yields, for each batch, one tuple per text in the order of `fields`
    (a DDL list such as ``"n long, label string"``).
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for out in rows(batch.fill_null("") for batch in batches):
            columns = list(zip(*out, strict=True)) or [()] * len(types)
            arrays = [pa.array(c, type=t) for c, t in zip(columns, types.values(), strict=True)]
            yield pa.StructArray.from_arrays(arrays, names=list(types))

    names = [f.strip().split(" ") for f in fields.split(",")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
    types = {name: kinds[kind] for name, kind in names}
    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(apply, f"struct<{', '.join(f'{n}: {k}' for n, k in names)}>")


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offsets where each text starts (one more than texts)."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def with_row_key(rows: DataFrame, name: str) -> DataFrame:
    """`rows` with a number that each row has in every scan.

    Rows of files are numbered by file and place there, so the number does not
    depend on how a scan splits files; it is a 63-bit hash of the file's path
    plus the row's index. Other rows are numbered by partition, which is as
    stable as their partitions are.
    """
    try:
        return rows.withColumn(name, F.shiftright(F.xxhash64("_metadata.file_path"), 1) + F.col("_metadata.row_index"))
    except AnalysisException:
        return rows.withColumn(name, F.monotonically_increasing_id())
