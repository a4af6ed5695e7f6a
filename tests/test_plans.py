"""Plan shapes that keep the jobs scalable: shuffles, group limits, pushdown."""

import contextlib
import io
import re

import pytest

from aeris.plans import analysis, current, marts


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def tree(text: str) -> str:
    return text.split("\n\n")[0]


@pytest.fixture()
def no_auto_broadcast(spark):
    """Plan as if every derived table were too large to broadcast."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def shuffles(text: str) -> int:
    return len(re.findall(r"(?<!Broadcast)Exchange \(", tree(text)))


@pytest.fixture()
def small_locations(spark, no_auto_broadcast):
    """Plan with locations small enough to broadcast, and logs that are not."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")


def test_hub_shuffles_each_log_once(spark, small_dir, small_locations):
    text = plan_text(marts.hourly_risk(spark, small_dir))
    assert shuffles(text) == 2
    assert "IsNotNull(observation_time)" in text


def test_latest_risk_limits_groups_before_the_shuffle(spark, small_dir, small_locations):
    text = tree(plan_text(marts.latest_risk(spark, small_dir)))
    assert text.count("WindowGroupLimit") == 2


def test_upsert_is_one_shuffle(spark, small_dir, no_auto_broadcast):
    assert shuffles(plan_text(current.air_quality_upsert(spark, small_dir))) == 1


def test_log_diagnostics_shuffle_each_log_once(spark, small_dir, no_auto_broadcast):
    assert shuffles(plan_text(analysis.revision_counts(spark, small_dir))) == 2
    assert shuffles(plan_text(analysis.late_rows(spark, small_dir))) == 2


def test_late_rows_shuffle_late_writes_only(spark, small_dir, no_auto_broadcast):
    steps = re.findall(r"(?<!Broadcast)(Exchange|Filter|Window) \(", tree(plan_text(analysis.late_rows(spark, small_dir))))
    assert steps == ["Window", "Exchange", "Filter"] * 2


def test_trailing_sums_do_not_visit_their_whole_frame(spark, small_dir):
    frames = re.findall(r"RowFrame, (-\d+), (-\d+)\)", plan_text(marts.aqi_anomalies(spark, small_dir)))
    assert frames and all(first == last for first, last in frames)  # single earlier rows


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan_text(analysis.namesake_locations(spark, small_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"city_id", "city_name", "country"}


def test_upsert_reads_only_the_columns_its_reader_needs(spark, small_dir):
    text = plan_text(current.air_quality_upsert(spark, small_dir).select("city_id", "us_aqi"))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"city_id", "observation_time", "source", "ingested_at", "us_aqi"}


def test_log_diagnostics_read_no_other_measures(spark, small_dir):
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan_text(analysis.revision_counts(spark, small_dir))).group(1)
    assert len(re.findall(r"(\w+):", schema)) == 5
