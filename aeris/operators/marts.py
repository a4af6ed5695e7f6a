"""The reporting marts, each a pure function of DataFrames.

``hourly_risk`` is the hub: latest risk, anomalies, forecast, BI trends and
the data-quality profile all read it, so jobs that build several marts write
it once and read the written table back (see ``aeris.plans.refresh``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeris.config import ALERTS, FEEDS, RISK, AlertModel, RiskModel
from aeris.functions import bands, scoring
from aeris.functions.alerts import alert_presence, wall_clock
from aeris.functions.timefmt import wall_clock_micros
from aeris.operators.joins import attach_location, attach_weather
from aeris.operators.timeseries import DEFAULT_BLOCK_ROWS, latest_per_key, series_order, trailing_window, with_series_index
from aeris.session import materialize as materialize_once
from aeris.sources.schemas import AIR_QUALITY_MEASURES, WEATHER_MEASURES

LOC = ["city_id", "city_name", "state_region", "country"]
CITY_COLUMNS = LOC + ["latitude", "longitude", "timezone"]
# Columns that order rows of one location and hour when several share the
# newest time (a second source, or several weather rows).
LATEST_TIE_BREAK = [*AIR_QUALITY_MEASURES, *WEATHER_MEASURES, "latest_ingested_at"]
SERIES_BASE = LOC + ["observation_time", "us_aqi", "pm2_5", "pm10", "ozone", "environmental_risk_score", "risk_label"]


def ntz(value) -> Column:
    """A wall-clock timestamp literal."""
    return wall_clock(value)


# --------------------------------------------------------------------------- staging

def stage_cities(cities: DataFrame) -> DataFrame:
    """Every location, active or not, nine columns."""
    return cities.select(*CITY_COLUMNS, "is_active", "created_at")


def stage_weather(weather: DataFrame) -> DataFrame:
    """Current weather rows that have an observation time, 14 columns."""
    return weather.filter(F.col("observation_time").isNotNull()).select(
        "city_id", "observation_time", *WEATHER_MEASURES, "source", "ingested_at")


def stage_air_quality(air_quality: DataFrame) -> DataFrame:
    """Current air-quality rows that have an observation time, 12 columns."""
    return air_quality.filter(F.col("observation_time").isNotNull()).select(
        "city_id", "observation_time", *AIR_QUALITY_MEASURES, "source", "ingested_at")


# --------------------------------------------------------------------------- hub

def hourly_risk(air_quality: DataFrame, weather: DataFrame, cities: DataFrame, model: RiskModel = RISK) -> DataFrame:
    """One row per air-quality hour with location, weather, category, score and label.

    Inputs are the staged tables. Air quality drives the result: rows whose
    location is unknown are dropped, hours without weather keep NULL weather,
    and every weather row of the same location and hour (any source) matches.
    """
    a = air_quality.select("city_id", "observation_time", *AIR_QUALITY_MEASURES, F.col("ingested_at").alias("_a_ing"))
    w = weather.select("city_id", "observation_time", *WEATHER_MEASURES, F.col("ingested_at").alias("_w_ing"))
    c = cities.select(*CITY_COLUMNS)
    # weather first: both tables are already partitioned by location and hour
    joined = attach_location(attach_weather(a, w), c)
    score = scoring.risk_score(F.col("us_aqi"), F.col("pm2_5"), F.col("apparent_temperature"),
                               F.col("wind_speed_10m"), F.col("uv_index"), model)
    return joined.select(
        *CITY_COLUMNS,
        "observation_time",
        *AIR_QUALITY_MEASURES,
        *WEATHER_MEASURES,
        scoring.latest_ingest(F.col("_a_ing"), F.col("_w_ing")).alias("latest_ingested_at"),
        bands.aqi_category(F.col("us_aqi"), model).alias("aqi_category"),
        score.alias("environmental_risk_score"),
        F.col("apparent_temperature").alias("apparent_temperature_c"),
        scoring.to_fahrenheit(F.col("apparent_temperature")).alias("apparent_temperature_f"),
        bands.risk_label(score, model).alias("risk_label"),
    )


def latest_risk(risk: DataFrame) -> DataFrame:
    """Newest hour with an AQI per location, all hourly-risk columns plus ``rn`` = 1."""
    valid = risk.filter(F.col("us_aqi").isNotNull())
    latest = latest_per_key(valid, "city_id", "observation_time", tie_break=LATEST_TIE_BREAK)
    return latest.withColumn("rn", F.col("rn").cast("int"))


# --------------------------------------------------------------------------- series

def _threshold_fraction(text: str) -> tuple[int, int]:
    whole, _, frac = text.partition(".")
    den = 10 ** len(frac)
    return int(whole or "0") * den + int(frac or "0"), den


def aqi_series_stats(risk: DataFrame, model: RiskModel = RISK, block_rows: int = DEFAULT_BLOCK_ROWS,
                     materialize: bool = False) -> DataFrame:
    """Trailing statistics of each location's AQI series, shared by anomalies and forecast.

    Rows without AQI are removed before any window. Frames count rows, not
    hours. The spike flag compares z with the threshold exactly, on integer
    sums of the readings in millionths, so a z of exactly 2.5 is flagged
    whatever the floating-point rounding of the displayed statistics.
    The series index reads its input twice (rows and per-day counts); with
    ``materialize`` the filtered series is materialised first so an unwritten
    ``risk`` plan is computed once. Pass False when ``risk`` is a stored table.
    """
    n_long = model.anomaly_window
    n_short, n_mid = model.forecast_windows
    lookback = max(n_long, n_mid, n_short, 1)
    base = risk.filter(F.col("us_aqi").isNotNull()).select(*SERIES_BASE)
    if materialize:
        base = materialize_once(base)
    indexed = with_series_index(base, "city_id", "observation_time", series_order(base))
    units = (F.col("us_aqi") * F.lit(1_000_000)).cast("decimal(38,0)")
    indexed = indexed.withColumn("_u", units).withColumn("_u2", (F.col("_u") * F.col("_u")).cast("decimal(38,0)"))

    def count(n):
        return lambda w: F.least(F.col("_rows") - F.lit(1), F.lit(n))

    def total(sums, n):
        return lambda w: F.lag(sums, 1).over(w) - F.coalesce(F.lag(sums, n + 1).over(w), F.lit(0))

    cols = {
        "_n24": count(n_long),
        "_s24": total("_sums", n_long),
        "_sq24": lambda w: total("_squares", n_long)(w).cast("decimal(38,0)"),
        "_n6": count(n_short),
        "_s6": total("_sums", n_short),
        "_n12": count(n_mid),
        "_s12": total("_sums", n_mid),
        "previous_aqi": lambda w: F.lag("us_aqi", 1).over(w),
    }
    running = {"_rows": F.count("us_aqi"), "_sums": F.sum("us_aqi"), "_squares": F.sum("_u2")}
    stats = trailing_window(indexed, "city_id", "_idx", lookback, cols, block_rows, running)
    stats = stats.withColumn("_su24", (F.col("_s24") * F.lit(1_000_000)).cast("decimal(38,0)"))

    def mean(s, n):
        return F.when(F.col(n) > 0, F.col(s).cast("double") / F.col(n))

    p, q = _threshold_fraction(model.anomaly_threshold)
    n = F.col("_n24").cast("decimal(38,0)")
    dev = n * F.col("_u") - F.col("_su24")
    spread = n * F.col("_sq24") - F.col("_su24") * F.col("_su24")
    exact_flag = (
        (F.col("_n24") >= 2)
        & (spread > 0)
        & (dev > 0)
        & (dev * dev * (n - F.lit(1)) * F.lit(q * q) >= F.lit(p * p) * n * spread)
    )
    # Sample standard deviation from the exact sums: sqrt((n*Q - S^2) / (n*(n-1)))
    # in millionths squared, converted to double once; no rounding depends on
    # the order the frame's rows are visited.
    pairs = F.col("_n24").cast("double") * (F.col("_n24") - F.lit(1)).cast("double")
    std = F.when(F.col("_n24") >= 2, F.sqrt(spread.cast("double") / pairs / F.lit(1e12)))
    return stats.select(
        *SERIES_BASE,
        "_idx",
        mean("_s24", "_n24").alias("rolling_avg_aqi_24h"),
        std.alias("rolling_std_aqi_24h"),
        F.coalesce(exact_flag, F.lit(False)).alias("is_aqi_anomaly"),
        mean("_s6", "_n6").alias("rolling_avg_aqi_6h"),
        mean("_s12", "_n12").alias("rolling_avg_aqi_12h"),
        "previous_aqi",
    ).withColumn(
        "aqi_z_score", scoring.z_score(F.col("us_aqi"), F.col("rolling_avg_aqi_24h"), F.col("rolling_std_aqi_24h"))
    ).withColumn(
        "is_aqi_anomaly", F.col("is_aqi_anomaly") & F.col("aqi_z_score").isNotNull()
    )


def aqi_anomalies(stats: DataFrame) -> DataFrame:
    """Every hour with an AQI, scored against its previous 24 readings, with the spike flag."""
    return stats.select(*SERIES_BASE, "rolling_avg_aqi_24h", "rolling_std_aqi_24h", "aqi_z_score", "is_aqi_anomaly")


def aqi_forecast(stats: DataFrame, model: RiskModel = RISK) -> DataFrame:
    """One-step-ahead baseline forecast for every hour with an AQI, with error and category."""
    forecast = scoring.forecast_baseline(
        F.col("rolling_avg_aqi_6h"), F.col("rolling_avg_aqi_12h"), F.col("previous_aqi").cast("double"))
    return stats.select(
        *SERIES_BASE,
        "rolling_avg_aqi_6h",
        "rolling_avg_aqi_12h",
        "previous_aqi",
        forecast.alias("forecast_aqi_baseline"),
        scoring.absolute_error(F.col("us_aqi"), forecast).alias("forecast_absolute_error"),
        bands.aqi_category(forecast, model).alias("forecast_aqi_category"),
    )


# --------------------------------------------------------------------------- alerts

def active_alerts(alerts: DataFrame, as_of, model: AlertModel = ALERTS) -> DataFrame:
    """Alerts in force at ``as_of``: not expired, status NULL or exactly Actual.

    ``effective_at`` is not tested, so alerts not yet in effect count.
    """
    t = ntz(as_of)
    keep = (F.col("expires_at").isNull() | (F.col("expires_at") > t)) & (
        F.col("status").isNull() | (F.col("status") == F.lit(model.active_status)))
    return alerts.filter(keep).withColumn("severity_rank", bands.severity_rank(F.col("severity"), model).cast("int"))


def alert_summary(cities: DataFrame, active: DataFrame, as_of, model: AlertModel = ALERTS) -> DataFrame:
    """One row per location: active count, highest severity and the newest active alert.

    Count, highest rank and newest alert come from one aggregate per location
    (partial before the shuffle, so a location covered by many alerts costs
    one row per input partition). The newest alert is the least of
    (no effective time, -effective, has ingest time, -ingest, alert_id): the
    greatest effective time with NULLs last, then the greatest ingest time
    with NULLs first, then the smallest id.
    """
    def neg_micros(c):
        return -wall_clock_micros(F.col(c))

    newest = F.min(F.struct(
        F.col("effective_at").isNull().alias("k1"),
        neg_micros("effective_at").alias("k2"),
        F.col("ingested_at").isNotNull().alias("k3"),
        neg_micros("ingested_at").alias("k4"),
        F.col("alert_id").alias("k5"),
        "event", "headline", "severity", "urgency", "certainty", "expires_at",
    ))
    per_city = active.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("_count"),
        F.max("severity_rank").alias("_rank"),
        newest.alias("_n"),
    )
    count, present = alert_presence(F.col("_count"))
    locs = cities.select(*LOC)
    # One row per location on both sides; adaptive execution picks the join.
    joined = locs.join(per_city, "city_id", "left")
    return joined.select(
        *LOC,
        count.alias("active_alert_count"),
        bands.severity_label(F.col("_rank"), model).alias("highest_alert_severity"),
        F.col("_n.event").alias("latest_alert_event"),
        F.col("_n.headline").alias("latest_alert_headline"),
        F.col("_n.severity").alias("latest_alert_severity"),
        F.col("_n.urgency").alias("latest_alert_urgency"),
        F.col("_n.certainty").alias("latest_alert_certainty"),
        F.col("_n.expires_at").alias("latest_alert_expires_at"),
        present.alias("has_active_alert"),
        ntz(as_of).alias("modeled_at"),
    )


# --------------------------------------------------------------------------- BI and monitoring

def bi_risk_summary(latest: DataFrame) -> DataFrame:
    """One row per location's latest reading, 20 columns, time renamed."""
    return latest.select(
        *CITY_COLUMNS,
        F.col("observation_time").alias("latest_observation_time"),
        "us_aqi", "aqi_category", "pm2_5", "pm10", "ozone", "apparent_temperature_c", "apparent_temperature_f",
        "wind_speed_10m", "uv_index", "environmental_risk_score", "risk_label", "latest_ingested_at",
    )


def bi_hourly_trends(risk: DataFrame) -> DataFrame:
    """Every hourly-risk row with a time, with its wall-clock date and hour split out."""
    return risk.filter(F.col("observation_time").isNotNull()).select(
        *LOC,
        "observation_time",
        F.to_date("observation_time").alias("observation_date"),
        F.hour("observation_time").cast("int").alias("observation_hour"),
        "us_aqi", "aqi_category", "pm2_5", "pm10", "ozone", "carbon_monoxide", "nitrogen_dioxide",
        "sulphur_dioxide", "apparent_temperature_c", "apparent_temperature_f", "relative_humidity_2m",
        "precipitation", "wind_speed_10m", "wind_gusts_10m", "uv_index", "environmental_risk_score", "risk_label",
    )


def table_profile(df: DataFrame, table_name: str, time_col: str = "observation_time",
                  ingested_col: str = "ingested_at") -> DataFrame:
    """One row: count, earliest and latest time, latest ingest, NULL times. Empty input still gives a row."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(time_col).alias("earliest_observation_time"),
        F.max(time_col).alias("latest_observation_time"),
        F.max(ingested_col).alias("latest_ingested_at"),
        F.coalesce(F.sum(F.when(F.col(time_col).isNull(), 1).otherwise(0)), F.lit(0)).cast("bigint")
        .alias("missing_observation_time_count"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def data_quality_summary(weather: DataFrame, air_quality: DataFrame, risk: DataFrame) -> DataFrame:
    """Three monitoring rows: the current weather and air-quality tables and the hourly-risk mart."""
    return (
        table_profile(weather, FEEDS.weather_table)
        .unionByName(table_profile(air_quality, FEEDS.air_quality_table))
        .unionByName(table_profile(risk, FEEDS.hourly_risk_table, ingested_col="latest_ingested_at"))
    )
