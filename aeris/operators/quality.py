"""Data-quality checks. Each returns its violations or counts as a DataFrame.

Checks are grouped aggregates, so they run in parallel over any table size;
a check that finds nothing returns zero counts (or no rows), never fails.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: NULL rows in it (repeats counted); one aggregate over the table."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(0)).cast("bigint")
                               .alias("null_count")) for c in columns])
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(pairs))


def repeated_keys(df: DataFrame, check_name: str, keys: Sequence[str]) -> DataFrame:
    """Key values occurring at least twice; rows with a NULL key part are skipped.

    ``key_text`` joins the parts with ``|``; times are written YYYY-MM-DD HH:MM:SS.
    """
    complete = df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    grouped = complete.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") >= 2)

    def text(k):
        dtype = dict(df.dtypes)[k]
        if dtype.startswith("timestamp"):
            return F.substring(F.col(k).cast("string"), 1, 19)
        return F.col(k).cast("string")

    return grouped.select(F.lit(check_name).alias("check_name"),
                          F.concat_ws("|", *[text(k) for k in keys]).alias("key_text"), "occurrences")


def orphan_references(df: DataFrame, table_name: str, cities: DataFrame) -> DataFrame:
    """Non-NULL ``city_id`` values with no location, and how many rows carry each."""
    rows = df.filter(F.col("city_id").isNotNull()).groupBy("city_id").agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(cities.select("city_id"), "city_id", "left_anti").select(
        F.lit(table_name).alias("table_name"), "city_id", "rows")


def failing_not_null(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """Declared not-null checks of one model: ``not_null_<model>_<column>`` and its NULL rows."""
    counts = null_counts(df, model, columns)
    return counts.select(F.concat(F.lit(f"not_null_{model}_"), F.col("column_name")).alias("check_name"),
                         F.col("null_count").alias("failures"))


def failing_unique(df: DataFrame, model: str, column: str) -> DataFrame:
    """Declared unique check: distinct non-NULL values occurring twice or more."""
    repeated = (df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") >= 2))
    return repeated.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(f"unique_{model}_{column}").alias("check_name"), "failures")
