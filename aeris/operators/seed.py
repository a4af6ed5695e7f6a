"""Loading candidate locations into the location table.

A candidate is inserted only when no existing or earlier-inserted location
has the same (name, region, country), compared exactly; a NULL region equals
nothing, so such candidates are always inserted. Existing rows never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeris.operators.marts import ntz
from aeris.operators.ordering import with_position

NATURAL_KEY = ["city_name", "state_region", "country"]


def seed_locations(cities: DataFrame, seed: DataFrame, as_of) -> DataFrame:
    """``cities`` plus the inserted candidates, with new ids above every existing id.

    Among candidates sharing a complete natural key only the first line
    (smallest ``line_no``) can be inserted. New ids increase with ``line_no``.
    """
    keyed = seed.filter(F.col("state_region").isNotNull())
    first = keyed.groupBy(*NATURAL_KEY).agg(F.min("line_no").alias("line_no"))
    first_lines = keyed.join(first, [*NATURAL_KEY, "line_no"], "left_semi")
    fresh = first_lines.join(cities.select(*NATURAL_KEY), NATURAL_KEY, "left_anti")
    candidates = fresh.unionByName(seed.filter(F.col("state_region").isNull()))
    top = cities.agg(F.max("city_id").alias("m")).first()["m"] or 0
    placed = with_position(candidates, [F.col("line_no").asc()], "_rank", ordered=False)
    inserted = placed.select(
        (F.lit(top) + F.col("_rank")).cast("bigint").alias("city_id"),
        "city_name", "state_region", "country", "latitude", "longitude", "timezone",
        F.lit(True).alias("is_active"),
        ntz(as_of).alias("created_at"),
    )
    return cities.select(*inserted.columns).unionByName(inserted)
