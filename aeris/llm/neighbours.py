"""Approximate nearest neighbours by inner product, over sharded proximity graphs.

Equal vectors become one node, so a vector that many rows share stays one
point. Nodes are dealt to shards of similar length and bounded size: among
vectors of one length, the largest inner product has the smallest angle, so a
shard's graph links directions. It is built in batches: greedy searches
propose neighbours for each new node, and robust pruning keeps those that no
closer neighbour covers. Queries run a beam search in every shard, by inner
product, and their best results are merged.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aeris.llm.arrow import small_batches
from aeris.llm.shards import probe

SHARD_NODES, MOST_NODES = 8_192, 32_768
"""Nodes of a shard. It grows from the first number to the second with the table, since each query visits every shard."""

SHARDS = 64
"""Shards grow rather than become more than this, while they may."""

BAND = 1.25
"""The longest vector of a shard is at most so many times as long as the shortest."""

DEGREE = 32
BEAM = 64
SEARCH_BEAM = 128
STARTS = 8
RELAXATION = 1.2
"""A neighbour is dropped if a kept one is closer to it than the node is, by this factor."""

BATCH = 512
QUERIES_PER_COPY = 2_000


SHARD = ("size", "band", "part")


@dataclass
class Graph:
    """Each node's vector, the same on a scale where the longest is 1, its neighbours (-1: none) and rows. Searches start at the first nodes."""

    points: np.ndarray
    near: np.ndarray
    members: list[np.ndarray]
    vectors: np.ndarray


def scaled(vectors: np.ndarray, each: bool) -> np.ndarray:
    """`vectors` divided by the greatest length, or `each` by its own."""
    largest = np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    lengths = largest * np.linalg.norm(vectors / largest, axis=1, keepdims=True)
    return (vectors / (lengths if each else lengths.max())).astype(np.float32)


def beam_search(points: np.ndarray, near: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The `beam` nodes closest to each query that a greedy search finds, with their inner products; -1 fills up."""
    n = len(queries)
    rows = np.arange(n)
    starts = min(STARTS, len(points), beam)
    nodes = np.full((n, beam), -1)
    scores = np.full((n, beam), -np.inf, np.float32)
    first = queries @ points[:starts].T
    nodes[:, :starts] = np.argsort(-first, axis=1, kind="stable")
    scores[:, :starts] = np.take_along_axis(first, nodes[:, :starts], axis=1)
    done = np.zeros((n, beam), bool)
    seen = np.zeros((n, len(points) + 1), bool)
    seen[:, :starts] = seen[:, -1] = True  # the last place is no node: empty places (-1) point there
    while len(rows):
        open_ = ~done[rows] & (nodes[rows] >= 0)
        rows = rows[open_.any(axis=1)]
        if not len(rows):
            break
        best = (~done[rows] & (nodes[rows] >= 0)).argmax(axis=1)  # scores are in falling order
        done[rows, best] = True
        next_ = near[nodes[rows, best]]
        new = ~seen[rows[:, None], next_]
        seen[rows[:, None], next_] = True
        found = (points[next_] @ queries[rows][:, :, None])[:, :, 0]
        found[~new] = -np.inf
        all_scores = np.concatenate([scores[rows], found], axis=1)
        order = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
        scores[rows] = np.take_along_axis(all_scores, order, axis=1)
        nodes[rows] = np.take_along_axis(np.concatenate([nodes[rows], np.where(new, next_, -1)], axis=1), order, axis=1)
        done[rows] = np.take_along_axis(np.concatenate([done[rows], np.zeros_like(new)], axis=1), order, axis=1)
    return nodes, scores


def prune(points: np.ndarray, of: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Robust pruning: up to `DEGREE` diverse neighbours for each node in `of` from its row of `candidates`."""
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates[candidates == of[:, None]] = -1
    there = points[candidates]
    away = 2 * (points[0] @ points[0] - np.einsum("nkd,nd->nk", there, points[of]))
    away[candidates < 0] = np.inf
    order = np.argsort(away, axis=1, kind="stable")
    candidates, away = np.take_along_axis(candidates, order, 1), np.take_along_axis(away, order, 1)
    there = np.take_along_axis(there, order[:, :, None], 1)
    between = 2 * (points[0] @ points[0] - there @ there.transpose(0, 2, 1))
    alive, kept, rows = np.isfinite(away), np.full((len(of), DEGREE), -1), np.arange(len(of))
    for k in range(DEGREE):
        best = alive.argmax(axis=1)
        some = alive[rows, best]
        if not some.any():
            break
        kept[some, k] = candidates[some, best[some]]
        alive &= RELAXATION**2 * between[rows, best] > away
        alive[rows, best] = False
    return kept


def build_graph(vectors: np.ndarray, members: list[np.ndarray]) -> Graph:
    """The graph of a shard's distinct vectors; `members` are the rows that have each of them."""
    points = scaled(vectors, each=True)
    middle = int((points @ points.mean(axis=0)).argmax())
    order = np.random.default_rng(len(points)).permutation(len(points))
    order = np.concatenate([[middle], order[order != middle]])
    points, vectors, members = points[order], vectors[order], [members[i] for i in order]
    near = np.full((len(points), DEGREE), -1, np.int32)
    at = 1
    while at < len(points):  # batches grow with the graph that they are searched in
        of = np.arange(at, min(len(points), at + min(BATCH, at)))
        found, _ = beam_search(points[:at], near[:at], points[of], BEAM)
        near[of] = prune(points, of, found)
        _link_back(points, near, of)
        at = int(of[-1]) + 1
    return Graph(scaled(vectors, each=False), near, members, vectors)


def _link_back(points: np.ndarray, near: np.ndarray, of: np.ndarray) -> None:
    """Add the new nodes `of` to their neighbours' lists, pruning those that overflow, a few links of each node at a time."""
    target, source = near[of].ravel(), np.repeat(of, DEGREE)
    order = np.argsort(target[target >= 0], kind="stable")
    target, source = target[target >= 0][order], source[target >= 0][order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    for turn in range(1 + int(place.max(initial=-1)) // (4 * DEGREE)):
        now = place // (4 * DEGREE) == turn
        nodes, row = np.unique(target[now], return_inverse=True)
        fresh = np.full((len(nodes), 4 * DEGREE), -1)
        fresh[row, place[now] % (4 * DEGREE)] = source[now]
        lists = np.concatenate([near[nodes], fresh[:, : 1 + int((place[now] % (4 * DEGREE)).max())]], axis=1)
        full = (lists >= 0).sum(axis=1) > DEGREE
        roomy = np.argsort(lists[~full] < 0, axis=1, kind="stable")[:, :DEGREE]
        near[nodes[~full]] = np.take_along_axis(lists[~full], roomy, axis=1)
        if full.any():
            near[nodes[full]] = prune(points, nodes[full], lists[full])


def search(graph: Graph, queries: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and exact inner products of the `k` best ids found, without its `own` id."""
    nodes, _ = beam_search(graph.points, graph.near, scaled(queries, each=True), max(SEARCH_BEAM, 2 * k))
    found = []
    for query, query_id, row in zip(queries.astype(np.float64), own, nodes, strict=True):
        row = row[row >= 0]
        scores = graph.vectors[row].astype(np.float64) @ query
        ids = np.concatenate([graph.members[i] for i in row])
        scores = np.repeat(scores, [len(graph.members[i]) for i in row])
        scores, ids = scores[ids != query_id], ids[ids != query_id]
        order = np.lexsort((ids, -scores))
        best = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]  # each id once, where it scores best
        found.append((ids[best], scores[best]))
    return found


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that is not null, empty or zero and has only finite components."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The `k` rows of `vectors` with the largest inner products found for each query, the query's own id left out.

    Both tables have `id` and `vector`. Returns `query_id`, `rank` from 1,
    `id` and `score`, the inner product in double precision; of equal ones
    the smaller id comes first. Queries are compared with vectors of their own
    dimension. Null, zero and non-finite vectors take no part; ids that repeat
    count once, with their best score.
    """
    small_batches(vectors.sparkSession)
    rows, queries = usable(vectors.select("id", "vector")), usable(queries.select("id", "vector"))
    rows = rows.distinct()
    # of equal vectors no more than k + 1 ids can be in a result
    alike = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = rows.withColumn("n", alike).where(F.col("n") <= k + 1).groupBy("vector").agg(F.collect_set("id").alias("members")).checkpoint()
    large = F.array_max(F.transform("vector", F.abs)).cast("double")
    length = F.log(large) + F.log(F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(x / large, F.lit(2.0)))) / 2
    nodes = nodes.withColumns({"size": F.size("vector"), "band": F.round(length / math.log(BAND)).cast("int")})
    filled = nodes.groupBy("size", "band").agg(F.count("*").alias("n"))  # few rows: lengths of a number's whole range make 6,400 bands
    wanted = F.greatest(F.lit(SHARD_NODES), F.least(F.lit(MOST_NODES), F.sum("n").over(Window.partitionBy("size")) / SHARDS))
    bands = filled.select("size", "band", F.ceil(F.col("n") / wanted).cast("int").alias("parts")).checkpoint()
    copies = 1 + queries.count() // QUERIES_PER_COPY

    def build(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        points = group["vector"].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
        graph = build_graph(points, [np.array(m) for m in group["members"].to_pylist()])
        return pa.table({**{c: group[c][:1] for c in SHARD}, "content": pa.array([pickle.dumps(graph)], pa.binary())})

    def answer(graph: Graph, probes: pa.RecordBatch) -> pa.RecordBatch:
        points, ids = probes["vector"].flatten().to_numpy().reshape(len(probes), -1), probes["query_id"].to_numpy()
        found = search(graph, points, ids, k)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ids, [len(i) for i, _ in found])), *(pa.array(np.concatenate(c)) for c in zip(*found, strict=True))],
            names=["query_id", "id", "score"],
        )

    placed = nodes.join(bands, ["size", "band"]).withColumn("part", F.pmod(F.xxhash64("vector"), F.col("parts")).cast("int"))
    graphs = placed.select(*SHARD, "vector", "members").groupBy(*SHARD).applyInArrow(build, "size int, band int, part int, content binary")
    shards = graphs.select(F.struct(*SHARD).alias("shard"), F.lit(copies).alias("copies"), "content")
    every = bands.select("size", "band", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    asked = queries.withColumn("size", F.size("vector")).join(every, "size").select(F.struct(*SHARD).alias("shard"), F.col("id").alias("query_id"), "vector")
    found = probe(shards, asked, answer, "query_id long, id long, score double").groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
