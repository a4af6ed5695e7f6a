"""Property tests on made-up write logs: merge laws and partition independence."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from aeris.operators import upsert
from aeris.sources import schemas

T0 = dt.datetime(2026, 3, 1)

# One made-up write: location, hour offset, source, ingest offset (or None) and an AQI (or None).
writes = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 3), st.sampled_from(["a", "b"]),
              st.one_of(st.none(), st.integers(0, 5)), st.one_of(st.none(), st.integers(0, 500))),
    min_size=0, max_size=40)


def frame(spark, rows):
    data = [(c, T0 + dt.timedelta(hours=h), None if aqi is None else f"{aqi}.000000", None, None, None, None, None,
             None, None, s, None if ing is None else T0 + dt.timedelta(days=1, minutes=ing))
            for c, h, s, ing, aqi in rows]
    as_text = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.DecimalType)
                                          else f.dataType) for f in schemas.AIR_QUALITY_HOURLY.fields])
    df = spark.createDataFrame(data, as_text)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schemas.AIR_QUALITY_HOURLY.fields])


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@settings(max_examples=15, deadline=None)
@given(writes, st.integers(1, 4), st.integers(0, 40))
def test_upsert_laws(spark, rows, partitions, cut):
    log = frame(spark, rows)
    whole = rows_of(upsert.hourly_upsert(log))
    assert rows_of(upsert.hourly_upsert(log.repartition(partitions))) == whole
    first, second = frame(spark, rows[:cut]), frame(spark, rows[cut:])
    merged = upsert.hourly_upsert(upsert.hourly_upsert(second).unionByName(upsert.hourly_upsert(first)))
    assert rows_of(merged) == whole
    assert rows_of(upsert.hourly_upsert(upsert.hourly_upsert(log))) == whole
    keys = {(c, h, s) for c, h, s, _, _ in rows}
    assert len(whole) == len(keys)
