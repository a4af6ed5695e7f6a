"""Whitening of embeddings: projection on the leading principal components, each scaled to variance one.

Entries are first put on a grid of whole numbers. Two passes over the table
add up their sums and, centred on the rounded means, their products; both
are sums of whole numbers, so they come out the same in any order and after
any retry. The covariance has the size of the vectors, not of the table, and
its eigenvectors are found by the caller. They go to all tasks, which project
their rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeris.llm.arrow import small_batches
from aeris.llm.eigen import EPS, leading_eigen

STEPS = 64
"""Grid steps per unit."""

LIFT = 1_000_000
LARGEST = 2.0**52 / STEPS
"""Entries beyond this have no exact place on the grid and count as not finite."""


@dataclass
class Whitening:
    """What one length of vectors needs: count and sums of the rows, the projection, and how good it is."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float

    def deviations(self, grid: np.ndarray) -> list[int | None]:
        """The exact squared length of n*x - sums for each row, or None where it doesn't fit 64 bits."""
        middle = self.sums // self.n
        rest, moved = self.sums - self.n * middle, grid - middle
        if grid.shape[1] * (float(self.n) * (np.abs(moved).max(initial=0) + 1.0)) ** 2 < 2.0**62:
            return ((self.n * moved - rest) ** 2).sum(axis=1).tolist()
        exact = [sum((self.n * int(x) - int(r)) ** 2 for x, r in zip(row, rest, strict=True)) for row in moved]
        return [e if e < 1 << 63 else None for e in exact]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is not null or empty and holds only finite numbers, as `id`, `vector` and `size`."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return vectors.where(F.coalesce(finite, F.lit(False)) & (F.size("vector") > 0)).select("id", "vector", F.size("vector").alias("size"))


def by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length of vectors in a batch: the length, the positions of its rows, and their entries on the grid."""
    sizes = batch["size"].to_numpy()
    entries, ends = batch["vector"].flatten().to_numpy().astype(np.float64), np.cumsum(sizes)
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        places = (ends[rows] - size)[:, None] + np.arange(size)
        yield size, rows, np.floor(STEPS * entries[places]).astype(np.int64) + LIFT


def grid_sums(rows: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """For each length of vectors the number of rows and the exact sum of each dimension."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, grid in by_size(batch):
                found[size] = found.get(size, 0) + np.append(grid.sum(axis=0), len(grid))
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(list(found.values()), pa.list_(pa.int64()))], names=["size", "sums"])

    parts = rows.select("vector", "size").mapInArrow(partial, "size int, sums array<long>").select("size", F.posexplode("sums").alias("at", "part"))
    total = parts.groupBy("size", "at").agg(F.sum(F.col("part").cast("decimal(38,0)")).cast("long").alias("total"))
    sums: dict[int, dict[int, int]] = {}
    for size, at, value in total.collect():  # one row per dimension
        sums.setdefault(size, {})[at] = value
    return {size: (of[size], np.array([of[i] for i in range(size)], np.int64)) for size, of in sums.items()}


def centred_products(rows: DataFrame, middles: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """For each length of vectors the sum over all rows of the products of any two dimensions, less `middles`."""
    schema = "size int, dimension int, products array<double>"

    def table(found: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
        keys = np.array(list(found), np.int32).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([*map(pa.array, keys.T), pa.array(list(found.values()), pa.list_(pa.float64()))], names=["size", "dimension", "products"])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, grid in by_size(batch):
                moved = (grid - middles[size]).astype(np.float64)
                found[size] = found.get(size, 0) + moved.T @ moved
        for size, products in found.items():
            yield table({(size, i): row for i, row in enumerate(products)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for size, i, row in zip(*(batch[c].to_pylist() for c in ("size", "dimension")), batch["products"], strict=True):
                found[size, i] = found.get((size, i), 0) + row.values.to_numpy()
        yield table(found)

    parts = rows.select("vector", "size").mapInArrow(partial, schema)
    total = {size: np.zeros((size, size)) for size in middles}
    for size, i, row in parts.repartition("size", "dimension").mapInArrow(add, schema).collect():  # the covariance: dimensions squared
        total[size][i] = row
    return total


def fit_whitening(rows: DataFrame, components: int) -> dict[int, Whitening]:
    """The whitening of each length of vectors in `rows`, a result of `usable`."""
    fitted = {}
    sums = grid_sums(rows)
    middles = {size: np.round(total / n).astype(np.int64) for size, (n, total) in sums.items()}
    products = centred_products(rows, middles) if sums else {}
    for size, (n, total) in sums.items():
        off = (total - n * middles[size]) / n  # the mean less the rounded mean
        covariance = products[size] / n - np.outer(off, off)
        values, vectors = leading_eigen(covariance, min(components, size))
        real = values > size * EPS * max(values[0], 0)
        projection = np.where(real, vectors / np.sqrt(np.where(real, values, 1)), np.nan)
        white = projection[:, real].T @ covariance @ projection[:, real]
        trace = covariance.trace()
        fitted[size] = Whitening(
            n, total, projection, np.where(real, values, 0) / trace if trace > 0 else np.full(len(values), np.nan),
            float(np.abs(white - np.eye(len(white))).max(initial=0)),
        )
    return fitted


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """The leading whitened components of every row of `vectors` (`id`, `vector`; other columns are ignored).

    An entry c stands on the grid as x = floor(64 c) + 1000000. Components are
    unit eigenvectors of the covariance of x over all rows, by falling
    eigenvalue. One row per row and component, numbered from 1: `n` rows took
    part, `deviation` is the squared length of n*x less the sums of x (null if
    beyond 64 bits), `whitened` the centred row projected on the component over
    the root of its eigenvalue, `explained` the component's share of the
    variance, `identity_error` the largest entry of the whitened covariance
    less the identity.

    Rows whose vector is null, empty, or holds null, NaN, infinite or huge
    entries take no part. Vectors of different lengths are whitened each among
    their own. A component without variance has null `whitened`. Repeated rows
    count each time; an empty table gives no rows.
    """
    small_batches(vectors.sparkSession)
    rows = usable(vectors)
    fitted = vectors.sparkSession.sparkContext.broadcast(fit_whitening(rows, components))
    names = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, at, grid in by_size(batch):
                fit = fitted.value[size]
                k = fit.projection.shape[1]
                middle = fit.sums // fit.n
                centred = (grid - middle) - (fit.sums - fit.n * middle) / fit.n
                columns = [
                    batch["id"].take(pa.array(np.repeat(at, k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(at))),
                    pa.array(np.full(k * len(at), fit.n)),
                    pa.array(fit.deviations(grid), pa.int64()).take(pa.array(np.repeat(np.arange(len(at)), k))),
                    pa.array((centred @ fit.projection).ravel(), from_pandas=True),
                    pa.array(np.tile(fit.explained, len(at)), from_pandas=True),
                    pa.array(np.full(k * len(at), fit.identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(project, f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
