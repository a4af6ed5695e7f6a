"""Keyed last-write-wins merge of write logs into current tables.

The winner of a key is the greatest ``struct(ordering..., payload...)``. A
``max`` over structs is associative and commutative, so merging batches in
any order, or merging a result with itself, gives the same table; Spark runs
it as a partial aggregate before the shuffle and a final one after it. Keys
are fine grained (one location-hour-source, or one alert), so no key can
dominate a partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


HOURLY_KEY = ("city_id", "observation_time", "source")
LOCATION_HOUR = ("city_id", "observation_time")


def latest_write(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str] | None = None,
                 cluster_by: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` expressions are compared left to right; NULL compares lowest.
    Ties on the whole tuple are broken by the remaining columns, so the pick
    is deterministic. ``columns`` (default all of ``df``) are returned in order.
    With ``cluster_by`` (a prefix of ``keys``) rows are hash-partitioned on it
    first: the aggregate then needs no shuffle of its own, and a later join or
    aggregate on ``cluster_by`` reuses the same partitioning.
    """
    columns = list(columns or df.columns)
    payload = [c for c in columns if c not in keys]
    ordering = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    winner = F.max(F.struct(*ordering, *[F.col(c) for c in payload])).alias("_w")
    if cluster_by:
        df = df.repartition(*cluster_by)
    out = df.groupBy(*keys).agg(winner)
    return out.select(*[F.col(c) if c in keys else F.col(f"_w.{c}").alias(c) for c in columns])


def hourly_upsert(log: DataFrame, tie_break: str | None = None) -> DataFrame:
    """Current hourly table: latest ``ingested_at`` per location, hour and source.

    A NULL ``ingested_at`` counts earliest. The winner supplies every column,
    so a later NULL measure replaces an earlier value. Writes of a key with equal
    ``ingested_at`` are copies of each other, or the one with the greatest
    ``tie_break``, a column left out of the result, wins. The result is
    partitioned by (location, hour), the key the hourly-risk join uses.
    Writes of one key come from different polls and so rarely share an input
    split; a map-side partial aggregate would save little, while clustering
    first saves the join two shuffles.
    """
    # one aggregate per column, so that readers of a few columns scan only those
    when = F.coalesce(F.col("ingested_at"), F.lit("0001-01-01 00:00:00").cast("timestamp_ntz"))
    order = F.struct(when, F.col(tie_break)) if tie_break else when
    columns = [c for c in log.columns if c != tie_break]
    newest = [F.max_by(c, order).alias(c) for c in columns if c not in HOURLY_KEY]
    return log.repartition(*LOCATION_HOUR).groupBy(*HOURLY_KEY).agg(*newest).select(*columns)


def alerts_upsert(log: DataFrame, cities: DataFrame, position: Column | None = None, keep_position: bool = False) -> DataFrame:
    """Current alert table: one row per ``alert_id``, the last write winning.

    Ties on ``ingested_at`` (one poll writing the alert for several locations)
    go to the location with the greater ``city_name`` in byte order (a
    ``city_id`` without a location lowest), then the greater ``city_id``, then
    the later feature ``position`` when given. The winner's ``city_id`` is kept.
    With ``keep_position`` a ``_position`` column of ``log`` is carried along,
    so results can be merged again with the same tie-breaks.
    """
    columns = list(log.columns)
    names = cities.select("city_id", F.col("city_name").alias("_loc_name"))
    named = log.join(names, "city_id", "left")
    order = [
        F.col("ingested_at").isNotNull(),
        F.col("ingested_at"),
        F.col("_loc_name").isNotNull(),
        F.col("_loc_name"),
        F.col("city_id"),
    ]
    if position is not None:
        order.append(position)
    cols = [c for c in columns if keep_position or c != "_position"]
    return latest_write(named, ["alert_id"], order, cols)
