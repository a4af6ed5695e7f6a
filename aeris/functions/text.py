"""Text helpers for display and request addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeris.functions.timefmt import display_time


def display_table_name(name: Column) -> Column:
    """``_`` to space, ``.`` to `` / ``, then each word capitalised; NULL stays NULL."""
    return F.initcap(F.replace(F.replace(name, F.lit("_"), F.lit(" ")), F.lit("."), F.lit(" / ")))


def alert_banner(event: Column, headline: Column, expires: Column) -> Column:
    """``<event>: <headline> (expires <time>)``; missing parts written ``None`` / ``Not provided``."""
    when = F.coalesce(display_time(expires), F.lit("Not provided"))
    return F.concat(
        F.coalesce(event, F.lit("None")), F.lit(": "), F.coalesce(headline, F.lit("None")),
        F.lit(" (expires "), when, F.lit(")"),
    )


def shortest_double_text(value: Column) -> Column:
    """Shortest decimal text of a decimal(p, 6) coordinate as a double, as Python writes it.

    Trailing zeros are dropped but one fractional digit stays (``39.0``);
    magnitudes under 1e-4 use an exponent (``5e-05``, ``1.5e-05``).
    """
    plain = F.regexp_replace(value.cast("decimal(20,6)").cast("string"), r"(\.\d*?[1-9])0+$|\.0+$", "$1")
    plain = F.when(plain.contains("."), plain).otherwise(F.concat(plain, F.lit(".0")))
    micro = F.abs(value * F.lit(1_000_000)).cast("bigint")
    sign = F.when(value < 0, F.lit("-")).otherwise(F.lit(""))
    mantissa = (
        F.when(micro < 10, micro.cast("string"))
        .when(micro % 10 == 0, (micro / 10).cast("bigint").cast("string"))
        .otherwise(F.concat((micro / 10).cast("bigint").cast("string"), F.lit("."), (micro % 10).cast("string")))
    )
    exponent = F.when(micro < 10, F.lit("e-06")).otherwise(F.lit("e-05"))
    tiny = F.concat(sign, mantissa, exponent)
    return F.when(value.isNull(), F.lit(None).cast("string")).when(
        (value != 0) & (F.abs(value) < F.lit(0.0001)), tiny).otherwise(plain)
