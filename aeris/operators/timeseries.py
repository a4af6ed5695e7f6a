"""Per-location series operators: latest row, trailing-row statistics.

Trailing frames are defined in **rows**, not hours: the up to N readings just
before a row, whatever gaps lie between them. A plain
``Window.partitionBy(location)`` would send a location's whole history to one
task, and one location may hold a large share of all rows. Instead:

1. every row gets its 0-based index in its location's series: a row number
   within (location, day) plus the count of the location's earlier days,
   taken from a small per-(location, day) count table;
2. the series is cut into blocks of ``block_rows`` indices, and the last
   ``lookback`` rows of each block are copied into the next block as
   read-only context (a halo);
3. the window runs per (location, block), ordered by index, and the halo
   copies are dropped.

Every task then holds at most ``block_rows + lookback`` rows, and the frames
are exactly those of a window over the whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_BLOCK_ROWS = 8192


def series_order(df: DataFrame) -> list[Column]:
    """Order of an hourly-risk series: time, then the measures, NULLs first."""
    return [
        F.col("observation_time").asc_nulls_first(),
        F.col("us_aqi").asc_nulls_first(),
        F.col("pm2_5").asc_nulls_first(),
        F.col("pm10").asc_nulls_first(),
        F.col("ozone").asc_nulls_first(),
        F.col("environmental_risk_score").asc_nulls_first(),
    ]


def with_series_index(df: DataFrame, key: str, time_col: str, order: Sequence[Column],
                      index_col: str = "_idx") -> DataFrame:
    """Add the 0-based position of each row in its ``key`` series, ordered by ``order``.

    ``order`` must start with ``time_col`` ascending so that the day of a row
    never decreases along the series.
    """
    day = F.to_date(F.col(time_col))
    local = Window.partitionBy(key, "_day").orderBy(*order)
    ranked = df.withColumn("_day", day).withColumn("_local", F.row_number().over(local) - F.lit(1))
    # counted before the shuffle, which then carries one row per input partition and day
    days = df.groupBy(key, day.alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select(key, "_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per location-day: adaptive execution broadcasts it when its
    # measured size is small and otherwise joins on the existing partitioning.
    indexed = ranked.join(offsets, [key, "_day"], "inner")
    return indexed.withColumn(index_col, F.col("_offset") + F.col("_local")).drop("_day", "_local", "_offset")


def trailing_window(df: DataFrame, key: str, index_col: str, lookback: int,
                    columns: dict[str, "callable"], block_rows: int = DEFAULT_BLOCK_ROWS,
                    running: dict[str, Column] | None = None) -> DataFrame:
    """Evaluate window expressions over trailing frames of up to ``lookback`` rows.

    ``columns`` maps output names to functions ``f(window) -> Column`` where
    ``window`` is partitioned per series block and ordered by ``index_col``;
    the functions choose their own ``rowsBetween`` no wider than ``lookback``.
    ``running`` aggregates, taken from the start of the block up to each row,
    can be read by ``columns``: the sum of a frame is the difference of two
    running sums, which costs the same for any width.
    """
    if block_rows < lookback:
        raise ValueError("block_rows must be at least lookback")
    block = F.floor(F.col(index_col) / F.lit(block_rows))
    in_tail = (F.col(index_col) % F.lit(block_rows)) >= F.lit(block_rows - lookback)
    targets = F.when(in_tail, F.array(block, block + F.lit(1))).otherwise(F.array(block))
    spread = (
        df.withColumn("_home", block)
        .withColumn("_block", F.explode(targets))
        .withColumn("_halo", F.col("_block") != F.col("_home"))
    )
    w = Window.partitionBy(key, "_block").orderBy(index_col)
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = spread.withColumns({name: total.over(so_far) for name, total in (running or {}).items()})
    out = summed.withColumns({name: fn(w) for name, fn in columns.items()})
    return out.filter(~F.col("_halo")).drop("_home", "_block", "_halo", *(running or {}))


def latest_per_key(df: DataFrame, key: str, time_col: str, rn_col: str = "rn",
                   tie_break: Sequence[str] = ()) -> DataFrame:
    """Newest row per ``key`` by ``time_col``, kept whole, with ``rn`` = 1.

    Rows sharing the newest time are ordered by ``tie_break`` columns,
    greatest first, so the pick is repeatable. Spark plans
    ``row_number() == 1`` as a group limit, applied once before the shuffle
    and once after, so a large location contributes one row per input
    partition to the exchange, not its whole history.
    """
    keys = [F.col(time_col).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_break]
    w = Window.partitionBy(key).orderBy(*keys)
    return df.withColumn(rn_col, F.row_number().over(w)).filter(F.col(rn_col) == 1)
