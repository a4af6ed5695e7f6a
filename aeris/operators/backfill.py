"""Stretches of hours that a location lacks, and the stored rows that fill them.

Clock hours are numbered from 1970-01-01 00:00 by their wall clock, so no time
zone or clock change moves them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeris.operators import upsert


def hour_number(time: Column) -> Column:
    return (F.unix_date(F.to_date(time)) * 24 + F.hour(time)).cast("int")


def hour_start(number: Column) -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(hours=number)


def missing_stretches(rows: DataFrame) -> DataFrame:
    """The longest runs of hours without a row between a location's first and last: ``city_id``, ``first`` and ``last`` hour.

    The hours of a day are the bits of one number, so a location's window sees
    one row per day, however many sources and readings it has.
    """
    time = F.col("observation_time")
    days = rows.where(time.isNotNull()).groupBy("city_id", F.unix_date(F.to_date(time)).alias("_day")).agg(
        F.bit_or(F.expr("shiftleft(1, hour(observation_time))")).alias("_bits"))
    met = F.filter(F.sequence(F.col("_day") * 24, F.col("_day") * 24 + 23), lambda h: F.getbit("_bits", F.pmod(h, F.lit(24))) == 1)
    days = days.select("city_id", "_day", met.alias("_met"))
    before = F.lag(F.element_at("_met", -1)).over(Window.partitionBy("city_id").orderBy("_day"))
    between = F.transform("_met", lambda hour, i: F.struct(
        (F.coalesce(F.get("_met", i - 1), F.col("_before")) + 1).alias("first"), (hour - 1).alias("last")))
    return days.withColumn("_before", before).select("city_id", F.inline(between)).where("first <= last")


def rows_in_stretches(stretches: DataFrame, rows: DataFrame, tie_break: str) -> DataFrame:
    """The latest of ``rows`` per missing hour and time, with the ``first`` hour of the stretch it fills.

    Both sides meet by location and day, so neither a location with many rows
    nor a stretch of years lands in one task. Writes with equal ``ingested_at``
    are decided by the greatest ``tie_break``.
    """
    day_of = lambda hour: hour - F.pmod(hour, F.lit(24))
    days = stretches.withColumn("_day", F.explode(F.sequence(day_of(F.col("first")), day_of(F.col("last")), F.lit(24))))
    hour = hour_number(F.col("observation_time"))
    met = rows.withColumn("_day", day_of(hour)).join(days, ["city_id", "_day"]).where(hour.between(F.col("first"), F.col("last")))
    return upsert.hourly_upsert(met.select(*rows.columns, "first"), tie_break)


def stretch_report(stretches: DataFrame, added: DataFrame, table_name: str) -> DataFrame:
    """One row per stretch: its bounds, its hours, and how many of them ``added`` rows recovered."""
    recovered = added.groupBy("city_id", "first").agg(F.count_distinct(hour_number(F.col("observation_time"))).alias("_n"))
    return stretches.join(recovered, ["city_id", "first"], "left").select(
        F.lit(table_name).alias("table_name"), "city_id", hour_start(F.col("first")).alias("gap_start"), hour_start(F.col("last")).alias("gap_end"),
        (F.col("last") - F.col("first") + 1).cast("bigint").alias("missing_hours"), F.coalesce("_n", F.lit(0)).cast("bigint").alias("recovered_hours"))
