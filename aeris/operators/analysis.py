"""Per-location rollups and log diagnostics over the marts and write logs.

All are grouped aggregates (partial before the shuffle, final after), so a
location holding a large share of rows costs one partial row per input
partition, not one task holding its history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeris.config import ALERTS, RISK, AlertModel, RiskModel
from aeris.functions import bands
from aeris.functions.alerts import wall_clock
from aeris.functions.timefmt import hours_between
from aeris.operators.upsert import HOURLY_KEY


def _hours_between(later: Column, earlier: Column) -> Column:
    return hours_between(later, earlier)


def exact_mean(values: Column, scale: int) -> Column:
    """Mean of values with at most ``scale`` decimals, summed exactly as decimals.

    The sum does not depend on the order rows arrive in, so the mean is the
    same on any partitioning; NULL when there are no values.
    """
    total = F.sum(values.cast(f"decimal(30,{scale})"))
    return total.cast("double") / F.count(values)


# Scores are 0.70 * AQI + 0.20 * PM2.5 on six-decimal measures: eight decimals.
SCORE_SCALE = 8
# Forecast errors are doubles; each is taken to 12 decimals before the exact sum.
ERROR_SCALE = 12


def daily_city_risk(trends: DataFrame) -> DataFrame:
    """Per location and wall-clock date: hours, AQI hours, peak AQI, mean and peak score, Severe hours."""
    # city_name depends on city_id; keeping it a grouping key (not an aggregate
    # over strings) lets Spark use hash aggregation.
    return trends.groupBy("city_id", "observation_date", "city_name").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count("us_aqi").alias("aqi_hours"),
        F.max("us_aqi").alias("max_aqi"),
        exact_mean(F.col("environmental_risk_score"), SCORE_SCALE).alias("mean_risk_score"),
        F.max("environmental_risk_score").alias("max_risk_score"),
        F.count_if(F.col("risk_label") == F.lit("Severe")).cast("bigint").alias("severe_hours"),
    ).select("city_id", "observation_date", "city_name", "hours", "aqi_hours", "max_aqi", "mean_risk_score",
             "max_risk_score", "severe_hours")


def bi_region_risk(trends: DataFrame) -> DataFrame:
    """Monthly risk segments and pollutant means per region, with subtotals per country and over all.

    Hours are first added up per location and month; the three levels are then
    rolled up from these few rows. Sums stay exact decimals until the end, so a
    subtotal is the mean of its hours and not of other means.
    """
    means = {"mean_risk_score": ("environmental_risk_score", SCORE_SCALE),
             **{f"mean_{c.removeprefix('us_')}": (c, 6) for c in ("us_aqi", "pm2_5", "pm10", "ozone")}}
    labels = {f"{label.lower()}_hours": F.count_if(F.col("risk_label") == label) for label in ("Low", "Moderate", "High", "Severe")}
    group = ("month", "country", "state_region")
    locations = trends.groupBy("city_id", F.trunc("observation_date", "month").alias("month"), *group[1:]).agg(
        F.count(F.lit(1)).alias("hours"), *[n.alias(c) for c, n in labels.items()],
        *[F.sum(F.col(c).cast(f"decimal(30,{scale})")).alias(m) for m, (c, scale) in means.items()],
        *[F.count(c).alias(f"_{m}") for m, (c, _) in means.items()])
    level = F.when(F.grouping("country") == 1, "all").when(F.grouping("state_region") == 1, "country").otherwise("region")
    return locations.groupingSets([group, group[:2], group[:1]], *group).agg(
        level.alias("level"), F.count_distinct("city_id").alias("locations"), *[F.sum(c).alias(c) for c in ("hours", *labels)],
        *[F.try_divide(F.sum(m).cast("double"), F.sum(f"_{m}")).alias(m) for m in means],
    ).select("month", "level", "country", "state_region", "locations", "hours", *labels, *means)


def forecast_error_by_city(forecast: DataFrame) -> DataFrame:
    """Per location id: forecast rows, mean and largest absolute error."""
    rows = forecast.filter(F.col("forecast_aqi_baseline").isNotNull())
    return rows.groupBy("city_id", "city_name").agg(
        F.count(F.lit(1)).alias("forecasted_rows"),
        exact_mean(F.col("forecast_absolute_error"), ERROR_SCALE).alias("mean_absolute_error"),
        F.max("forecast_absolute_error").alias("max_absolute_error"),
    )


def anomaly_counts_by_city(anomalies: DataFrame) -> DataFrame:
    """Per location id: scored hours, flagged hours, largest z-score, most recent flagged hour."""
    return anomalies.groupBy("city_id", "city_name").agg(
        F.count("aqi_z_score").alias("scored_rows"),
        F.count_if(F.col("is_aqi_anomaly")).cast("bigint").alias("anomaly_rows"),
        F.max("aqi_z_score").alias("max_z_score"),
        F.max(F.when(F.col("is_aqi_anomaly"), F.col("observation_time"))).alias("last_anomaly_time"),
    )


def city_freshness(cities: DataFrame, weather: DataFrame, air_quality: DataFrame, as_of,
                   max_age_hours: float = 6.0) -> DataFrame:
    """Per location: last ingest of each hourly feed, its age at ``as_of`` and a stale flag."""
    t = wall_clock(as_of)
    w = weather.groupBy("city_id").agg(F.max("ingested_at").alias("last_weather_ingest"))
    a = air_quality.groupBy("city_id").agg(F.max("ingested_at").alias("last_air_quality_ingest"))
    joined = (cities.select("city_id", "city_name", "is_active")
              .join(w, "city_id", "left")
              .join(a, "city_id", "left"))
    w_age = _hours_between(t, F.col("last_weather_ingest"))
    a_age = _hours_between(t, F.col("last_air_quality_ingest"))
    limit = F.lit(float(max_age_hours))
    stale = w_age.isNull() | a_age.isNull() | (w_age > limit) | (a_age > limit)
    return joined.select(
        "city_id", "city_name", "is_active", "last_weather_ingest", "last_air_quality_ingest",
        w_age.alias("weather_age_hours"), a_age.alias("air_quality_age_hours"), stale.alias("is_stale"))


def _distinct_writes(log: DataFrame, *values: str) -> DataFrame:
    """Repeated writes once, with only the given ``values``, clustered by the hourly key.

    Writes of a key with equal ``ingested_at`` are copies, so the other
    columns needn't be read. Repartitioning on the key first lets the
    de-duplication and any later per-key aggregate or window reuse one shuffle.
    """
    return log.select(*HOURLY_KEY, "ingested_at", *values).repartition(*HOURLY_KEY).dropDuplicates()


def revision_counts(log: DataFrame, table_name: str, value_col: str) -> DataFrame:
    """Per location-hour-source: distinct writes, ingest span, distinct values of ``value_col``.

    A key has at most one write per poll, so the set of its values is small;
    ``size(collect_set)`` counts them in the same pass as the other aggregates.
    """
    return _distinct_writes(log, value_col).groupBy(*HOURLY_KEY).agg(
        F.count(F.lit(1)).alias("writes"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.size(F.collect_set(value_col)).cast("bigint").alias("distinct_values"),
    ).select(F.lit(table_name).alias("table_name"), "city_id", "observation_time", "source", "writes",
             "first_ingested_at", "last_ingested_at", "distinct_values")


def late_rows(log: DataFrame, table_name: str, max_delay_hours: int = 48) -> DataFrame:
    """Writes more than ``max_delay_hours`` after their hour, and whether each is the current value.

    The current write of a key is its greatest non-NULL ingest time (the
    last-write-wins rule). Whatever follows a late write is later still, so
    that time is found among the late writes alone, and only they are shuffled.
    """
    delay = _hours_between(F.col("ingested_at"), F.col("observation_time"))
    late = _distinct_writes(log.filter(delay > F.lit(float(max_delay_hours))))
    newest = F.max("ingested_at").over(Window.partitionBy(*HOURLY_KEY))
    return late.select(
        F.lit(table_name).alias("table_name"), "city_id", "observation_time", "source", "ingested_at",
        delay.alias("delay_hours"), (F.col("ingested_at") == newest).alias("is_current"))


def namesake_locations(cities: DataFrame) -> DataFrame:
    """Names held by two or more location ids, with the ids and their countries."""
    return cities.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("locations"),
        F.array_sort(F.collect_list("city_id")).alias("city_ids"),
        F.array_sort(F.collect_set("country")).alias("countries"),
    ).filter(F.col("locations") >= 2)


def alert_city_reassignments(alerts: DataFrame, cities: DataFrame) -> DataFrame:
    """Alerts written for several locations and the one the current alert table keeps.

    The kept location follows the alert upsert's rule (latest write, then the
    greater location name, then the greater id) and comes from the same
    aggregate that lists the ids.
    """
    names = cities.select("city_id", F.col("city_name").alias("_name"))
    named = alerts.join(names, "city_id", "left")
    winner = F.max(F.struct(
        F.col("ingested_at").isNotNull(), F.col("ingested_at"), F.col("_name").isNotNull(), F.col("_name"),
        F.col("city_id").alias("final_city_id")))
    per_alert = named.groupBy("alert_id").agg(
        F.count_distinct("city_id").alias("locations"),
        F.array_sort(F.collect_set("city_id")).alias("city_ids"),
        winner.alias("_w"),
    )
    return per_alert.filter(F.col("locations") >= 2).select(
        "alert_id", "locations", "city_ids", F.col("_w.final_city_id").alias("final_city_id"))


def source_conflicts(air_quality: DataFrame, weather: DataFrame, cities: DataFrame) -> DataFrame:
    """Location-hours where several sources multiply hourly-risk rows.

    Hourly risk has, per known location and hour, (air-quality rows) x
    max(weather rows, 1) rows, so the counts come from two grouped counts of
    the current tables instead of materialising the multiplied join.
    """
    hour = ["city_id", "observation_time"]
    aq = air_quality.filter(F.col("observation_time").isNotNull()).groupBy(*hour).agg(
        F.count(F.lit(1)).alias("air_quality_rows"))
    known = cities.select("city_id").distinct()
    aq = aq.join(known, "city_id", "left_semi")
    wx = weather.filter(F.col("observation_time").isNotNull()).groupBy(*hour).agg(
        F.count(F.lit(1)).alias("weather_rows"))
    joined = aq.join(wx, hour, "left").withColumn("weather_rows", F.coalesce("weather_rows", F.lit(0)).cast("bigint"))
    risk_rows = F.col("air_quality_rows") * F.greatest(F.col("weather_rows"), F.lit(1))
    return joined.select(*hour, "air_quality_rows", "weather_rows", risk_rows.cast("bigint").alias("risk_rows")
                         ).filter(F.col("risk_rows") >= 2)


def aqi_quantiles_approx(air_quality: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of AQI per location (rank error about 1/accuracy)."""
    rows = air_quality.filter(F.col("us_aqi").isNotNull())
    q = F.percentile_approx(F.col("us_aqi").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("city_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "city_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def distinct_hours_approx(log: DataFrame, table_name: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct hours per location in a write log (HyperLogLog++, relative error ``rsd``)."""
    return log.groupBy("city_id").agg(
        F.approx_count_distinct("observation_time", rsd).cast("bigint").alias("approx_hours")
    ).select(F.lit(table_name).alias("table_name"), "city_id", "approx_hours")


def aqi_forecast_horizon(risk: DataFrame, horizon: int = 24, model: RiskModel = RISK) -> DataFrame:
    """Extend each location's AQI series ``horizon`` hours by feeding the 6-reading mean back in.

    Only the last ``n`` readings of a location matter (n = the forecast
    window), so a group limit keeps them (applied before the shuffle as well),
    and the recursion runs as an ``aggregate`` over ``sequence(1, horizon)``
    inside generated code.
    """
    n = model.forecast_windows[0]
    base = risk.filter(F.col("us_aqi").isNotNull())
    order = [F.col("observation_time").desc(), F.col("us_aqi").desc_nulls_last(), F.col("pm2_5").desc_nulls_last(),
             F.col("pm10").desc_nulls_last(), F.col("ozone").desc_nulls_last(),
             F.col("environmental_risk_score").desc_nulls_last()]
    w = Window.partitionBy("city_id").orderBy(*order)
    tail = base.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
    per_city = tail.groupBy("city_id").agg(
        F.max("city_name").alias("city_name"),
        F.max("observation_time").alias("_last_time"),
        F.sort_array(F.collect_list(F.struct(F.col("_r"), F.col("us_aqi").cast("double").alias("v"))), False)
        .alias("_tail"),
    )
    seed = F.transform(F.col("_tail"), lambda s: s["v"])
    nn = F.lit(n)

    def step(acc, _):
        recent = F.slice(acc, -F.least(F.size(acc), nn), n)
        mean = F.aggregate(recent, F.lit(0.0), lambda a, x: a + x) / F.size(recent)
        return F.concat(acc, F.array(mean))

    grown = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), seed, step)
    forecasts = F.slice(grown, F.size(seed) + 1, horizon)
    out = per_city.select("city_id", "city_name", "_last_time", F.posexplode(forecasts).alias("_p", "forecast_aqi"))
    return out.select(
        "city_id", "city_name",
        (F.col("_p") + 1).cast("int").alias("step"),
        (F.col("_last_time") + F.make_interval(hours=F.col("_p") + 1)).cast("timestamp_ntz").alias("observation_time"),
        "forecast_aqi",
        bands.aqi_category(F.col("forecast_aqi"), model).alias("forecast_aqi_category"),
    )


def risk_by_hour_of_day(trends: DataFrame) -> DataFrame:
    """Per location and wall-clock hour 0-23: rows, AQI rows, mean AQI, mean and peak score, Severe rows.

    The daily cycle behind the trend charts; a partial aggregate, so a large
    location adds one row per input partition and hour to the shuffle.
    """
    return trends.groupBy("city_id", "observation_hour", "city_name").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count("us_aqi").alias("aqi_hours"),
        exact_mean(F.col("us_aqi"), 6).alias("mean_aqi"),
        exact_mean(F.col("environmental_risk_score"), SCORE_SCALE).alias("mean_risk_score"),
        F.max("environmental_risk_score").alias("max_risk_score"),
        F.count_if(F.col("risk_label") == F.lit("Severe")).cast("bigint").alias("severe_hours"),
    ).select("city_id", "city_name", "observation_hour", "hours", "aqi_hours", "mean_aqi", "mean_risk_score",
             "max_risk_score", "severe_hours")


def alert_revisions(log: DataFrame) -> DataFrame:
    """Each alert's history of severity and expiry: its first write and every write that changed either.

    Writes of one alert are ordered by ingest time (NULL first) and location;
    exact repeated rows count once. ``change`` is ``first``, ``severity``,
    ``expiry`` or ``severity+expiry``; ``revision`` numbers the kept writes
    from 1. A window per alert holds only that alert's writes.
    """
    rows = log.select("alert_id", "city_id", "ingested_at", "severity", "expires_at").dropDuplicates()
    order = Window.partitionBy("alert_id").orderBy(
        F.col("ingested_at").asc_nulls_first(), F.col("city_id").asc(), F.col("severity").asc_nulls_first(),
        F.col("expires_at").asc_nulls_first())
    with_prev = rows.withColumns({
        "_n": F.row_number().over(order),
        "_sev": F.lag("severity").over(order),
        "_exp": F.lag("expires_at").over(order),
    })
    sev = ~F.col("severity").eqNullSafe(F.col("_sev"))
    exp = ~F.col("expires_at").eqNullSafe(F.col("_exp"))
    change = (F.when(F.col("_n") == 1, F.lit("first")).when(sev & exp, F.lit("severity+expiry"))
              .when(sev, F.lit("severity")).when(exp, F.lit("expiry")))
    kept = with_prev.withColumn("change", change).filter(F.col("change").isNotNull())
    numbered = kept.withColumn("revision", F.row_number().over(
        Window.partitionBy("alert_id").orderBy("_n")).cast("int"))
    return numbered.select("alert_id", "revision", "city_id", "ingested_at", "severity", "expires_at", "change")


def stale_forecast_hours(air_quality: DataFrame, as_of) -> DataFrame:
    """Per location: past hours at ``as_of`` whose current value is still one written before the hour.

    The feeds write each hour ahead of time and revise it as it nears; a
    current row whose ``ingested_at`` precedes its ``observation_time`` was
    never replaced after the hour began. Rows with no ingest time are not
    counted as stale. A partial aggregate per location.
    """
    t = wall_clock(as_of)
    past = air_quality.filter(F.col("observation_time") <= t)
    stale = F.col("ingested_at") < F.col("observation_time")
    return past.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("past_hours"),
        F.count_if(stale).cast("bigint").alias("stale_hours"),
    ).withColumn("stale_share", F.col("stale_hours").cast("double") / F.col("past_hours").cast("double"))


def alerts_in_force(alerts: DataFrame, log: DataFrame, cities: DataFrame, as_of, model: AlertModel = ALERTS) -> DataFrame:
    """Actual alerts of known locations with the time they hold: from ``_start`` up to ``_end``, whose last moment is ``_last``."""
    actual = alerts.filter(F.col("status").isNull() | (F.col("status") == model.active_status))
    first = log.groupBy("alert_id").agg(F.min("ingested_at").alias("_first"))
    known = actual.join(cities.select("city_id"), "city_id", "left_semi").join(first, "alert_id", "left")
    return known.withColumns({
        "_start": F.coalesce("effective_at", "_first"), "_end": F.least("expires_at", wall_clock(as_of)),
    }).filter("_start < _end").withColumn("_last", F.expr("_end - INTERVAL '0.000001' SECOND"))


def alert_conditions(held: DataFrame, risk: DataFrame) -> DataFrame:
    """For each alert of ``alerts_in_force`` the air quality and risk at its location while it held.

    Alerts and readings meet on location and day, then exact times decide; a
    long alert at a location with many readings is thus spread over its days.
    """
    days = held.select("alert_id", "city_id", "_start", "_end", F.explode(F.sequence(F.to_date("_start"), F.to_date("_last"))).alias("_day"))
    hours = risk.groupBy("city_id", "observation_time").agg(
        F.max("us_aqi").alias("aqi"), F.max("environmental_risk_score").alias("score"), F.max(F.col("risk_label") == "Severe").alias("severe"),
    ).withColumn("_day", F.to_date("observation_time"))
    met = days.join(hours, ["city_id", "_day"]).where("observation_time >= _start AND observation_time < _end")
    found = met.groupBy("alert_id").agg(
        F.count(F.lit(1)).alias("hours_observed"), F.count_if("severe").alias("severe_hours"), F.max("aqi").alias("peak_aqi"), F.max("score").alias("peak_risk_score"))
    return held.join(found, "alert_id", "left").select(
        "alert_id", "city_id", "event", F.col("_start").alias("starts_at"), F.col("_end").alias("ends_at"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("hours_observed", "severe_hours")], "peak_aqi", "peak_risk_score")


def unhealthy_episodes(risk: DataFrame, healthy_upto: int = 150) -> DataFrame:
    """Unbroken runs of readings above ``healthy_upto`` per location; only a healthy reading ends one, a gap doesn't.

    Two unhealthy readings belong to one episode if equally many healthy ones
    lie before them. These are counted within each day and then over a
    location's days, so no task gets a whole location's readings.
    """
    day = F.to_date("observation_time").alias("_day")
    hours = risk.where("us_aqi IS NOT NULL").groupBy("city_id", "observation_time").agg(F.max("us_aqi").alias("aqi")).select("*", day)
    healthy = (F.col("aqi") <= healthy_upto).cast("bigint")
    counted = hours.withColumn("_here", F.sum(healthy).over(Window.partitionBy("city_id", "_day").orderBy("observation_time")))
    location = Window.partitionBy("city_id")
    days = counted.groupBy("city_id", "_day").agg(F.max("_here").alias("_n"), F.max("observation_time").alias("_last")).select(
        "city_id", "_day", F.max("_last").over(location).alias("_last"),
        F.coalesce(F.sum("_n").over(location.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    episode = counted.where(F.col("aqi") > healthy_upto).join(days, ["city_id", "_day"]).groupBy("city_id", (F.col("_before") + F.col("_here")).alias("_episode"))
    return episode.agg(
        F.min("observation_time").alias("started_at"), F.max("observation_time").alias("ended_at"), F.count(F.lit(1)).alias("readings"),
        F.max("aqi").alias("peak_aqi"), F.min(F.struct(-F.col("aqi"), "observation_time"))["observation_time"].alias("peak_at"),
        (F.max("observation_time") == F.max("_last")).alias("is_open"),
    ).drop("_episode")


def aqi_weather_correlation(risk: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Per location and weather measure the number of hours with both values and the correlation of AQI with it.

    The correlation comes from co-moments that partial aggregates merge. It is
    null if there are fewer than two pairs or one side never varies.
    """
    def pairs(measure):
        x, y = (F.when(F.col("us_aqi").isNotNull() & F.col(measure).isNotNull(), F.col(c)) for c in ("us_aqi", measure))
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        a, b = x.cast("double"), y.cast("double")
        found = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))))
        return F.struct(F.lit(measure).alias("measure"), F.count(x).alias("pairs"), F.when(varies, found).alias("correlation"))

    found = risk.groupBy("city_id").agg(*[pairs(m).alias(m) for m in measures])
    return found.select("city_id", F.inline(F.array(*measures))).where("pairs > 0")


def feed_forecast_accuracy(log: DataFrame) -> DataFrame:
    """Error of the AQI values written before their hour against the value that stands now, by whole hours ahead.

    Writes of one location-hour share a partition; copies are dropped there.
    """
    key = Window.partitionBy("city_id", "observation_time", "source")
    when = F.coalesce("ingested_at", F.lit("0001-01-01 00:00:00").cast("timestamp_ntz"))
    writes = log.select("city_id", "observation_time", "source", when.alias("_at"), "us_aqi").repartition("city_id", "observation_time").distinct()
    judged = writes.withColumns({"_actual": F.max_by("us_aqi", "_at").over(key), "_last": F.max("_at").over(key)})
    early = judged.where("_at < _last AND _at < observation_time AND us_aqi IS NOT NULL AND _actual IS NOT NULL AND _at > '0001-01-01'")
    error = F.col("us_aqi") - F.col("_actual")
    lead = F.floor(hours_between(F.col("observation_time"), F.col("_at"))).cast("int")
    return early.groupBy(lead.alias("lead_hours")).agg(
        F.count(F.lit(1)).alias("forecasts"), (F.sum(F.abs(error)).cast("double") / F.count(F.lit(1))).alias("mean_absolute_error"),
        (F.sum(error).cast("double") / F.count(F.lit(1))).alias("mean_error"))


def daily_alert_exposure(alerts: DataFrame, log: DataFrame, cities: DataFrame, as_of,
                         model: AlertModel = ALERTS) -> DataFrame:
    """Per location and day: clock hours touched by an active alert, and the highest severity in force.

    An alert holds from ``effective_at`` (else its first write in ``log``)
    until it expires, and at most until ``as_of``. Each alert gives one row
    per day, whose hours are the bits of a number. Overlapping alerts are
    joined by OR in a partial aggregate, so no row per hour is ever made.
    """
    held = alerts_in_force(alerts, log, cities, as_of, model).withColumn("_rank", bands.severity_rank(F.col("severity"), model))
    days = held.withColumn("alert_date", F.explode(F.sequence(F.to_date("_start"), F.to_date("_last"))))
    opens = F.when(F.col("alert_date") == F.to_date("_start"), F.hour("_start")).otherwise(0)
    closes = F.when(F.col("alert_date") == F.to_date("_last"), F.hour("_last")).otherwise(23)
    hours = days.select("city_id", "alert_date", "_rank", opens.alias("_opens"), closes.alias("_closes")).withColumn(
        "_hours", F.expr("shiftleft(1, _closes + 1) - shiftleft(1, _opens)"))
    return hours.groupBy("city_id", "alert_date").agg(
        F.bit_count(F.bit_or("_hours")).cast("int").alias("hours_covered"),
        bands.severity_label(F.max("_rank"), model).alias("highest_alert_severity"))
