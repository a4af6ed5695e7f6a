"""Streams equal the batch jobs whatever the split, after restarts and replays."""


import pytest
from pyspark.sql import functions as F

from aeris.operators import upsert
from aeris.plans import current, ingest
from aeris.sources import schemas
from aeris.sources.tables import Tables
from aeris.streaming import ingest_stream, state
from aeris.streaming.store import DeltaStore


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def split_copy(spark, tables_dir, out_dir, name, parts, seed=3):
    """Copy table ``name`` into ``parts`` files of a folder, rows shuffled, to feed a stream."""
    df = Tables(spark, tables_dir).__getattr__(name)
    df.withColumn("_r", F.rand(seed)).repartition(parts, "_r").drop("_r").write.parquet(f"{out_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def staged(spark, small_dir, tmp_path_factory):
    """A copy of the small tables with each log split into several files."""
    folder = str(tmp_path_factory.mktemp("split"))
    for name in ("weather_hourly", "air_quality_hourly", "weather_alerts"):
        split_copy(spark, small_dir, folder, name, 5)
    for name in ("cities", "api_requests"):
        split_copy(spark, small_dir, folder, name, 1 if name == "cities" else 4)
    return folder


def test_state_streams_equal_batch_upserts(spark, staged, tmp_path):
    got = state.stream_air_quality_state(spark, staged, root=str(tmp_path / "aq"), max_files_per_trigger=1)
    assert rows_of(got) == rows_of(current.air_quality_upsert(spark, staged))
    got = state.stream_alert_state(spark, staged, root=str(tmp_path / "al"), max_files_per_trigger=2)
    assert rows_of(got) == rows_of(current.alerts_upsert(spark, staged))


def test_restart_resumes_from_checkpoint(spark, small_dir, tmp_path):
    landing = str(tmp_path / "landing")
    log = Tables(spark, small_dir).weather_hourly
    a, b = log.randomSplit([0.5, 0.5], seed=11)
    a.write.parquet(f"{landing}/weather_hourly.parquet")
    root = str(tmp_path / "root")
    first = state.stream_weather_state(spark, landing, root=root)
    assert rows_of(first) == rows_of(upsert.hourly_upsert(a))
    b.write.mode("append").parquet(f"{landing}/weather_hourly.parquet")
    second = state.stream_weather_state(spark, landing, root=root)
    assert rows_of(second) == rows_of(upsert.hourly_upsert(log))


def test_replayed_batch_changes_nothing(spark, small_dir, tmp_path):
    log = Tables(spark, small_dir).air_quality_hourly
    a, b = log.randomSplit([0.6, 0.4], seed=5)
    store = DeltaStore(spark, str(tmp_path / "store"), schemas.AIR_QUALITY_HOURLY, upsert.hourly_upsert,
                       compact_every=2)
    store.write_batch(a, 0)
    store.write_batch(b, 1)
    store.write_batch(b, 1)
    store.write_batch(a, 2)
    assert rows_of(store.current()) == rows_of(upsert.hourly_upsert(log))


def test_failed_replay_of_a_compaction_keeps_the_old_snapshot(spark, small_dir, tmp_path):
    log = Tables(spark, small_dir).weather_hourly.limit(500)
    failing = []

    def merge(df):
        return upsert.hourly_upsert(df).withColumn("source", F.raise_error(F.lit("lost"))) if failing else upsert.hourly_upsert(df)

    store = DeltaStore(spark, str(tmp_path / "store"), schemas.WEATHER_HOURLY, merge, compact_every=1)
    store.write_batch(log, 0)
    before = rows_of(store.current())
    failing.append(True)
    with pytest.raises(Exception, match="lost"):
        store.compact(0)
    failing.clear()
    assert rows_of(store.current()) == before


def test_ingest_counts_count_each_row_once(spark, staged, tmp_path):
    got = {(r.table_name, r.city_id): (r.rows_received, r.last_ingested_at)
           for r in state.stream_ingest_counts(spark, staged, root=str(tmp_path / "c"), max_files_per_trigger=2).collect()}
    t = Tables(spark, staged)
    for name, df in (("air_quality_hourly", t.air_quality_hourly), ("weather_hourly", t.weather_hourly)):
        for r in df.groupBy("city_id").agg(F.count(F.lit(1)).alias("n"), F.max("ingested_at").alias("m")).collect():
            assert got[(name, r.city_id)] == (r.n, r.m)


def test_incremental_ingest_equals_batch_feeds(spark, staged, tmp_path):
    stream = ingest_stream.IngestStream(spark, staged, str(tmp_path / "s"))
    stream.run(f"{staged}/api_requests.parque[t]", max_files_per_trigger=1)
    stream.run(f"{staged}/api_requests.parque[t]", max_files_per_trigger=1)
    out = str(tmp_path / "batch")
    assert rows_of(stream.current_weather()) == rows_of(ingest.ingest_weather_feed(spark, staged, out + "/w"))
    assert rows_of(stream.current_air_quality()) == rows_of(ingest.ingest_air_quality_feed(spark, staged, out + "/a"))
    assert rows_of(stream.current_alerts()) == rows_of(ingest.ingest_alert_feed(spark, staged, out + "/al"))
    logged = stream.request_log()
    assert logged.count() == logged.select("request_id").distinct().count()
    assert logged.count() == ingest.request_log(spark, staged, out + "/log").count()
