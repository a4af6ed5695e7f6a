"""Expected-result SQL (DuckDB dialect) stating what the batch queries return.

Each constant is one self-contained query over the base tables registered as
views under their own names (``cities``, ``weather_hourly``,
``air_quality_hourly``, ``weather_alerts``, ``api_requests``,
``city_seed``). Queries over the hourly-risk mart read it as a further view,
``hourly_risk``. The test suite runs them and compares the results with the
Spark jobs. They are written independently of the Spark code, with total
tie-breaks wherever a query leaves the winner of a tie open.
"""

from __future__ import annotations

_W = ("temperature_2m, relative_humidity_2m, apparent_temperature, precipitation, rain, weather_code, "
      "cloud_cover, wind_speed_10m, wind_gusts_10m, surface_pressure")
_A = "us_aqi, pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone, uv_index"


def _desc(cols: str) -> str:
    return ", ".join(f"{c.strip()} DESC NULLS LAST" for c in cols.split(","))


# Current tables: the latest write per key; NULL ingest times count earliest.
CURRENT_WEATHER_CTE = f"""
current_weather AS (
    SELECT city_id, observation_time, {_W}, source, ingested_at FROM (
        SELECT *, row_number() OVER (
            PARTITION BY city_id, observation_time, source
            ORDER BY ingested_at IS NOT NULL DESC, ingested_at DESC, {_desc(_W)}) AS rn
        FROM weather_hourly) WHERE rn = 1)"""

CURRENT_AIR_QUALITY_CTE = f"""
current_air_quality AS (
    SELECT city_id, observation_time, {_A}, source, ingested_at FROM (
        SELECT *, row_number() OVER (
            PARTITION BY city_id, observation_time, source
            ORDER BY ingested_at IS NOT NULL DESC, ingested_at DESC, {_desc(_A)}) AS rn
        FROM air_quality_hourly) WHERE rn = 1)"""

_ALERT_COLS = ("alert_id, city_id, event, headline, severity, urgency, certainty, status, effective_at, "
               "expires_at, area_desc, instruction, source, ingested_at")
_ALERT_REST = "event, headline, severity, urgency, certainty, status, effective_at, expires_at, area_desc, instruction, source"

CURRENT_ALERTS_CTE = f"""
current_alerts AS (
    SELECT {_ALERT_COLS} FROM (
        SELECT l.*, row_number() OVER (
            PARTITION BY l.alert_id
            ORDER BY l.ingested_at IS NOT NULL DESC, l.ingested_at DESC,
                     c.city_name IS NOT NULL DESC, c.city_name DESC, l.city_id DESC,
                     {", ".join("l." + x.strip() + " DESC NULLS LAST" for x in _ALERT_REST.split(","))}) AS rn
        FROM weather_alerts l LEFT JOIN cities c ON c.city_id = l.city_id) WHERE rn = 1)"""

WEATHER_UPSERT_SQL = f"WITH {CURRENT_WEATHER_CTE} SELECT * FROM current_weather"
AIR_QUALITY_UPSERT_SQL = f"WITH {CURRENT_AIR_QUALITY_CTE} SELECT * FROM current_air_quality"
ALERTS_UPSERT_SQL = f"WITH {CURRENT_ALERTS_CTE} SELECT * FROM current_alerts"
STAGE_CITIES_SQL = ("SELECT city_id, city_name, state_region, country, latitude, longitude, timezone, "
                    "is_active, created_at FROM cities")
STAGE_WEATHER_SQL = f"WITH {CURRENT_WEATHER_CTE} SELECT * FROM current_weather WHERE observation_time IS NOT NULL"
STAGE_AIR_QUALITY_SQL = (f"WITH {CURRENT_AIR_QUALITY_CTE} SELECT * FROM current_air_quality "
                         "WHERE observation_time IS NOT NULL")

_LATEST_TIE = _desc(_A + ", " + _W + ", latest_ingested_at")
LATEST_RISK_CTE = f"""
latest_risk AS (
    SELECT * FROM (
        SELECT *, CAST(row_number() OVER (PARTITION BY city_id
                  ORDER BY observation_time DESC, {_LATEST_TIE}) AS INTEGER) AS rn
        FROM hourly_risk WHERE us_aqi IS NOT NULL) WHERE rn = 1)"""
LATEST_RISK_SQL = f"WITH {LATEST_RISK_CTE} SELECT * FROM latest_risk"

_SERIES = ("PARTITION BY city_id ORDER BY observation_time, us_aqi NULLS FIRST, pm2_5 NULLS FIRST, "
           "pm10 NULLS FIRST, ozone NULLS FIRST, environmental_risk_score NULLS FIRST")
_BASE = ("city_id, city_name, state_region, country, observation_time, us_aqi, pm2_5, pm10, ozone, "
         "environmental_risk_score, risk_label")

# Trailing statistics. The spike flag is decided exactly on integer sums of
# the readings in millionths: z >= 2.5 <=> n*x - S > 0 and
# 4 * (n*x - S)^2 * (n - 1) >= 25 * n * (n*Q - S^2).
SERIES_STATS_CTE = f"""
series_base AS (
    SELECT {_BASE}, CAST(us_aqi * 1000000 AS HUGEINT) AS u FROM hourly_risk WHERE us_aqi IS NOT NULL),
series_frames AS (
    SELECT *,
        count(us_aqi) OVER w24 AS n24, sum(us_aqi) OVER w24 AS s24,
        sum(u) OVER w24 AS su24, sum(u * u) OVER w24 AS sq24,
        count(us_aqi) OVER w6 AS n6, sum(us_aqi) OVER w6 AS s6,
        count(us_aqi) OVER w12 AS n12, sum(us_aqi) OVER w12 AS s12,
        lag(us_aqi, 1) OVER ({_SERIES}) AS previous_aqi
    FROM series_base
    WINDOW w24 AS ({_SERIES} ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
           w6 AS ({_SERIES} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
           w12 AS ({_SERIES} ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)),
series_spread AS (
    SELECT *, CASE WHEN n24 >= 2 THEN sqrt(CAST(CAST(n24 * sq24 - su24 * su24 AS VARCHAR) AS DOUBLE)
                                        / (CAST(n24 AS DOUBLE) * CAST(n24 - 1 AS DOUBLE)) / 1e12) END AS sd24
    FROM series_frames),
series_stats AS (
    SELECT {_BASE},
        CASE WHEN n24 > 0 THEN CAST(s24 AS DOUBLE) / n24 END AS rolling_avg_aqi_24h,
        sd24 AS rolling_std_aqi_24h,
        CASE WHEN sd24 IS NULL OR sd24 = 0 THEN NULL
             ELSE (CAST(us_aqi AS DOUBLE) - CAST(s24 AS DOUBLE) / n24) / sd24 END AS aqi_z_score,
        coalesce(n24 >= 2 AND sd24 IS NOT NULL AND sd24 <> 0 AND n24 * sq24 - su24 * su24 > 0
                 AND n24 * u - su24 > 0
                 AND 4 * (n24 * u - su24) * (n24 * u - su24) * (n24 - 1) >= 25 * n24 * (n24 * sq24 - su24 * su24),
                 false) AS is_aqi_anomaly,
        CASE WHEN n6 > 0 THEN CAST(s6 AS DOUBLE) / n6 END AS rolling_avg_aqi_6h,
        CASE WHEN n12 > 0 THEN CAST(s12 AS DOUBLE) / n12 END AS rolling_avg_aqi_12h,
        previous_aqi
    FROM series_spread)"""

_BANDS = """CASE WHEN {x} IS NULL THEN NULL WHEN {x} <= 50 THEN 'Good' WHEN {x} <= 100 THEN 'Moderate'
             WHEN {x} <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN {x} <= 200 THEN 'Unhealthy'
             WHEN {x} <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END"""

AQI_ANOMALIES_CTE = f"""
aqi_anomalies AS (
    SELECT {_BASE}, rolling_avg_aqi_24h, rolling_std_aqi_24h, aqi_z_score, is_aqi_anomaly FROM series_stats)"""
AQI_FORECAST_CTE = f"""
aqi_forecast AS (
    SELECT {_BASE}, rolling_avg_aqi_6h, rolling_avg_aqi_12h, previous_aqi,
        coalesce(rolling_avg_aqi_6h, rolling_avg_aqi_12h, CAST(previous_aqi AS DOUBLE)) AS forecast_aqi_baseline,
        abs(CAST(us_aqi AS DOUBLE) - coalesce(rolling_avg_aqi_6h, rolling_avg_aqi_12h, CAST(previous_aqi AS DOUBLE)))
            AS forecast_absolute_error,
        {_BANDS.format(x="coalesce(rolling_avg_aqi_6h, rolling_avg_aqi_12h, CAST(previous_aqi AS DOUBLE))")}
            AS forecast_aqi_category
    FROM series_stats)"""
AQI_ANOMALIES_SQL = f"WITH {SERIES_STATS_CTE}, {AQI_ANOMALIES_CTE} SELECT * FROM aqi_anomalies"
AQI_FORECAST_SQL = f"WITH {SERIES_STATS_CTE}, {AQI_FORECAST_CTE} SELECT * FROM aqi_forecast"

ALERTS_AS_OF = "TIMESTAMP '2026-06-20 00:00:00'"
ACTIVE_ALERTS_CTE = f"""
{CURRENT_ALERTS_CTE},
active_alerts AS (
    SELECT *, CASE severity WHEN 'Extreme' THEN 5 WHEN 'Severe' THEN 4 WHEN 'Moderate' THEN 3
                            WHEN 'Minor' THEN 2 WHEN 'Unknown' THEN 1 ELSE 0 END AS severity_rank
    FROM current_alerts
    WHERE (expires_at IS NULL OR expires_at > {ALERTS_AS_OF}) AND (status IS NULL OR status = 'Actual'))"""
ALERT_SUMMARY_CTE = f"""
{ACTIVE_ALERTS_CTE},
alert_counts AS (
    SELECT city_id, count(*) AS n, max(severity_rank) AS top FROM active_alerts GROUP BY city_id),
newest_alert AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY city_id
            ORDER BY effective_at DESC NULLS LAST, ingested_at DESC NULLS FIRST, alert_id) AS rn
        FROM active_alerts) WHERE rn = 1),
alert_summary AS (
    SELECT c.city_id, c.city_name, c.state_region, c.country,
        CAST(coalesce(ac.n, 0) AS BIGINT) AS active_alert_count,
        CASE ac.top WHEN 5 THEN 'Extreme' WHEN 4 THEN 'Severe' WHEN 3 THEN 'Moderate' WHEN 2 THEN 'Minor'
                    WHEN 1 THEN 'Unknown' ELSE 'None' END AS highest_alert_severity,
        na.event AS latest_alert_event, na.headline AS latest_alert_headline,
        na.severity AS latest_alert_severity, na.urgency AS latest_alert_urgency,
        na.certainty AS latest_alert_certainty, na.expires_at AS latest_alert_expires_at,
        coalesce(ac.n, 0) > 0 AS has_active_alert,
        {ALERTS_AS_OF} AS modeled_at
    FROM cities c
    LEFT JOIN alert_counts ac ON ac.city_id = c.city_id
    LEFT JOIN newest_alert na ON na.city_id = c.city_id)"""
ACTIVE_ALERTS_SQL = f"WITH {ACTIVE_ALERTS_CTE} SELECT * FROM active_alerts"
ALERT_SUMMARY_SQL = f"WITH {ALERT_SUMMARY_CTE} SELECT * FROM alert_summary"

BI_RISK_SUMMARY_SQL = f"""WITH {LATEST_RISK_CTE}
SELECT city_id, city_name, state_region, country, latitude, longitude, timezone,
       observation_time AS latest_observation_time, us_aqi, aqi_category, pm2_5, pm10, ozone,
       apparent_temperature_c, apparent_temperature_f, wind_speed_10m, uv_index, environmental_risk_score,
       risk_label, latest_ingested_at
FROM latest_risk"""

BI_HOURLY_TRENDS_CTE = """
bi_hourly_trends AS (
    SELECT city_id, city_name, state_region, country, observation_time,
           CAST(observation_time AS DATE) AS observation_date, CAST(hour(observation_time) AS INTEGER) AS observation_hour,
           us_aqi, aqi_category, pm2_5, pm10, ozone, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide,
           apparent_temperature_c, apparent_temperature_f, relative_humidity_2m, precipitation, wind_speed_10m,
           wind_gusts_10m, uv_index, environmental_risk_score, risk_label
    FROM hourly_risk WHERE observation_time IS NOT NULL)"""
BI_HOURLY_TRENDS_SQL = f"WITH {BI_HOURLY_TRENDS_CTE} SELECT * FROM bi_hourly_trends"


def _profile(table: str, name: str, ingest: str) -> str:
    return (f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
            f"min(observation_time) AS earliest_observation_time, max(observation_time) AS latest_observation_time, "
            f"max({ingest}) AS latest_ingested_at, "
            f"CAST(coalesce(sum(CASE WHEN observation_time IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) "
            f"AS missing_observation_time_count FROM {table}")


DATA_QUALITY_CTE = f"""
data_quality_summary AS (
    {_profile('current_weather', 'raw.open_meteo_weather_hourly', 'ingested_at')}
    UNION ALL {_profile('current_air_quality', 'raw.open_meteo_air_quality_hourly', 'ingested_at')}
    UNION ALL {_profile('hourly_risk', 'analytics.mart_city_hourly_risk', 'latest_ingested_at')})"""
DATA_QUALITY_SUMMARY_SQL = f"WITH {CURRENT_WEATHER_CTE}, {CURRENT_AIR_QUALITY_CTE}, {DATA_QUALITY_CTE} SELECT * FROM data_quality_summary"

_HR_LATEST = f"WITH {LATEST_RISK_CTE}"
_HR_SERIES = f"WITH {SERIES_STATS_CTE}"
_HISTORY = ("city_name, state_region, country, observation_time, us_aqi, pm2_5, pm10, ozone, apparent_temperature_c, "
            "apparent_temperature_f, wind_speed_10m, uv_index, environmental_risk_score, risk_label, aqi_category")
_FORECAST = ("city_name, state_region, country, observation_time, us_aqi, forecast_aqi_baseline, "
             "forecast_absolute_error, forecast_aqi_category, pm2_5, pm10, ozone, environmental_risk_score, risk_label")


def _mountain(x: str) -> str:
    return f"strftime(timezone('America/Denver', timezone('UTC', {x})), '%Y-%m-%d %H:%M') || ' MT'"


RISK_RANKING_SQL = f"""{_HR_LATEST}
SELECT city_id, city_name, state_region, country, observation_time, us_aqi, pm2_5, pm10, ozone,
       apparent_temperature_c, apparent_temperature_f, wind_speed_10m, uv_index, environmental_risk_score,
       risk_label, aqi_category, latest_ingested_at,
       CAST(row_number() OVER (ORDER BY environmental_risk_score DESC NULLS LAST, city_id) AS INTEGER) AS position
FROM latest_risk"""

RISK_ORDER_SQL = f"""{_HR_LATEST}
SELECT city_id, city_name, environmental_risk_score, risk_label,
       CAST(CASE risk_label WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3 WHEN 'Severe' THEN 4 END
            AS INTEGER) AS label_rank,
       CAST(row_number() OVER (ORDER BY environmental_risk_score DESC NULLS LAST, city_id) AS INTEGER) AS position
FROM latest_risk"""

HOURLY_HISTORY_SQL = f"SELECT {_HISTORY} FROM hourly_risk WHERE observation_time IS NOT NULL"
LOCATION_HISTORY_SQL = (f"SELECT {_HISTORY} FROM hourly_risk "
                        "WHERE observation_time IS NOT NULL AND city_name = 'Harrowmere'")
FORECAST_HISTORY_SQL = (f"{_HR_SERIES}, {AQI_FORECAST_CTE} SELECT {_FORECAST} FROM aqi_forecast "
                        "WHERE forecast_aqi_baseline IS NOT NULL")
SCORED_HISTORY_SQL = f"""{_HR_SERIES}, {AQI_ANOMALIES_CTE}
SELECT city_name, state_region, country, observation_time, us_aqi, pm2_5, pm10, ozone, environmental_risk_score,
       risk_label, rolling_avg_aqi_24h, rolling_std_aqi_24h, aqi_z_score, is_aqi_anomaly
FROM aqi_anomalies WHERE aqi_z_score IS NOT NULL"""
FLAGGED_ANOMALIES_SQL = f"""{_HR_SERIES}, {AQI_ANOMALIES_CTE}
SELECT city_name, state_region, country, observation_time, us_aqi, rolling_avg_aqi_24h, aqi_z_score,
       environmental_risk_score, risk_label, pm2_5, pm10, ozone
FROM aqi_anomalies WHERE is_aqi_anomaly"""

METRIC_SERIES_SQL = f"""{_HR_SERIES}, {AQI_FORECAST_CTE},
h AS (SELECT * FROM hourly_risk WHERE observation_time IS NOT NULL),
f AS (SELECT * FROM aqi_forecast WHERE forecast_aqi_baseline IS NOT NULL)
SELECT 'aqi' AS chart, city_name, observation_time, 'us_aqi' AS metric, CAST(us_aqi AS DOUBLE) AS value FROM h
UNION ALL SELECT 'pollutants', city_name, observation_time, 'pm2_5', CAST(pm2_5 AS DOUBLE) FROM h
UNION ALL SELECT 'pollutants', city_name, observation_time, 'pm10', CAST(pm10 AS DOUBLE) FROM h
UNION ALL SELECT 'pollutants', city_name, observation_time, 'ozone', CAST(ozone AS DOUBLE) FROM h
UNION ALL SELECT 'weather', city_name, observation_time, 'apparent_temperature_f', apparent_temperature_f FROM h
UNION ALL SELECT 'weather', city_name, observation_time, 'wind_speed_10m', CAST(wind_speed_10m AS DOUBLE) FROM h
UNION ALL SELECT 'weather', city_name, observation_time, 'uv_index', CAST(uv_index AS DOUBLE) FROM h
UNION ALL SELECT 'forecast', city_name, observation_time, 'us_aqi', CAST(us_aqi AS DOUBLE) FROM f
UNION ALL SELECT 'forecast', city_name, observation_time, 'forecast_aqi_baseline', forecast_aqi_baseline FROM f"""

LOCATION_OPTIONS_SQL = f"""{_HR_SERIES}, {AQI_FORECAST_CTE},
names AS (
    SELECT DISTINCT 'explorer' AS view, city_name FROM hourly_risk
    WHERE observation_time IS NOT NULL AND city_name IS NOT NULL
    UNION
    SELECT DISTINCT 'forecast', city_name FROM aqi_forecast
    WHERE forecast_aqi_baseline IS NOT NULL AND city_name IS NOT NULL)
SELECT view, city_name, CAST(row_number() OVER (PARTITION BY view ORDER BY city_name) AS INTEGER) AS position
FROM names"""

_TITLE = ("array_to_string(list_transform(string_split(replace(replace({x}, '_', ' '), '.', ' / '), ' '), "
          "lambda w: upper(w[1:1]) || lower(w[2:])), ' ')")
QUALITY_REPORT_SQL = f"""WITH {CURRENT_WEATHER_CTE}, {CURRENT_AIR_QUALITY_CTE}, {DATA_QUALITY_CTE}
SELECT CAST(row_number() OVER (ORDER BY table_name) AS INTEGER) AS position,
       {_TITLE.format(x='table_name')} AS table_name,
       row_count,
       {_mountain('earliest_observation_time')} AS earliest_observation_time,
       {_mountain('latest_observation_time')} AS latest_observation_time,
       {_mountain('latest_ingested_at')} AS latest_ingested_at,
       missing_observation_time_count
FROM data_quality_summary"""

_SEV_RANK = ("CASE {x} WHEN 'Extreme' THEN 5 WHEN 'Severe' THEN 4 WHEN 'Moderate' THEN 3 WHEN 'Minor' THEN 2 "
             "WHEN 'Unknown' THEN 1 ELSE 0 END")
_ALERT_ORDER = (f"active_alert_count DESC, {_SEV_RANK.format(x='highest_alert_severity')} DESC, "
                "city_name, city_id")
ALERT_RANKING_SQL = f"""WITH {ALERT_SUMMARY_CTE}
SELECT city_id, city_name, state_region, country, active_alert_count, highest_alert_severity, latest_alert_event,
       latest_alert_headline, latest_alert_urgency, latest_alert_certainty, latest_alert_expires_at, has_active_alert,
       CAST(row_number() OVER (ORDER BY {_ALERT_ORDER}) AS INTEGER) AS position
FROM alert_summary"""
ALERTED_LOCATIONS_SQL = f"""WITH {ALERT_SUMMARY_CTE}
SELECT city_id, city_name, state_region, active_alert_count, highest_alert_severity, latest_alert_event,
       latest_alert_headline, latest_alert_expires_at,
       CAST(row_number() OVER (ORDER BY {_ALERT_ORDER}) AS INTEGER) AS position
FROM alert_summary WHERE has_active_alert"""
LOCATION_ALERT_CONTEXT_SQL = f"""WITH {ALERT_SUMMARY_CTE},
ranked AS (SELECT *, row_number() OVER (ORDER BY {_ALERT_ORDER}) AS position FROM alert_summary)
SELECT city_id, city_name, active_alert_count, highest_alert_severity, has_active_alert,
       CASE WHEN has_active_alert THEN coalesce(latest_alert_event, 'None') || ': '
            || coalesce(latest_alert_headline, 'None') || ' (expires '
            || coalesce({_mountain('latest_alert_expires_at')}, 'Not provided') || ')' END AS banner
FROM ranked WHERE city_name = 'Harrowmere' ORDER BY position LIMIT 1"""

OVERVIEW_KPIS_SQL = f"""{_HR_LATEST}
SELECT CAST(count(DISTINCT city_name) AS BIGINT) AS cities_tracked, CAST(trunc(max(us_aqi)) AS INTEGER) AS highest_aqi,
       round_even(max(environmental_risk_score), 1) AS highest_risk_score,
       {_mountain('max(latest_ingested_at)')} AS latest_refresh
FROM latest_risk HAVING count(*) > 0"""
ALERT_KPIS_SQL = f"""WITH {ALERT_SUMMARY_CTE}
SELECT CAST(sum(active_alert_count) AS BIGINT) AS active_alerts,
       CAST(count(*) FILTER (WHERE has_active_alert) AS BIGINT) AS cities_with_alerts
FROM alert_summary HAVING count(*) > 0"""
ANOMALY_KPIS_SQL = f"""{_HR_SERIES}, {AQI_ANOMALIES_CTE}
SELECT CAST(count(aqi_z_score) AS BIGINT) AS scored_rows,
       CAST(count(*) FILTER (WHERE aqi_z_score IS NOT NULL AND is_aqi_anomaly) AS BIGINT) AS anomaly_rows
FROM aqi_anomalies"""
FORECAST_KPIS_SQL = f"""{_HR_SERIES}, {AQI_FORECAST_CTE}
SELECT CAST(count(*) AS BIGINT) AS forecasted_rows,
       round_even(CAST(sum(CAST(forecast_absolute_error AS DECIMAL(30,12))) AS DOUBLE) / count(forecast_absolute_error), 2)
           AS avg_absolute_error
FROM aqi_forecast WHERE forecast_aqi_baseline IS NOT NULL HAVING count(*) > 0"""

DAILY_CITY_RISK_SQL = f"""WITH {BI_HOURLY_TRENDS_CTE}
SELECT city_id, observation_date, max(city_name) AS city_name, CAST(count(*) AS BIGINT) AS hours,
       CAST(count(us_aqi) AS BIGINT) AS aqi_hours, max(us_aqi) AS max_aqi,
       CAST(sum(CAST(environmental_risk_score AS DECIMAL(30,8))) AS DOUBLE) / count(environmental_risk_score)
           AS mean_risk_score,
       max(environmental_risk_score) AS max_risk_score,
       CAST(count(*) FILTER (WHERE risk_label = 'Severe') AS BIGINT) AS severe_hours
FROM bi_hourly_trends GROUP BY city_id, observation_date"""
FORECAST_ERROR_BY_CITY_SQL = f"""{_HR_SERIES}, {AQI_FORECAST_CTE}
SELECT city_id, max(city_name) AS city_name, CAST(count(*) AS BIGINT) AS forecasted_rows,
       CAST(sum(CAST(forecast_absolute_error AS DECIMAL(30,12))) AS DOUBLE) / count(forecast_absolute_error)
           AS mean_absolute_error,
       max(forecast_absolute_error) AS max_absolute_error
FROM aqi_forecast WHERE forecast_aqi_baseline IS NOT NULL GROUP BY city_id"""
ANOMALY_COUNTS_BY_CITY_SQL = f"""{_HR_SERIES}, {AQI_ANOMALIES_CTE}
SELECT city_id, max(city_name) AS city_name, CAST(count(aqi_z_score) AS BIGINT) AS scored_rows,
       CAST(count(*) FILTER (WHERE is_aqi_anomaly) AS BIGINT) AS anomaly_rows, max(aqi_z_score) AS max_z_score,
       max(observation_time) FILTER (WHERE is_aqi_anomaly) AS last_anomaly_time
FROM aqi_anomalies GROUP BY city_id"""

_FRESH_AS_OF = "TIMESTAMP '2026-06-30 12:00:00'"
CITY_FRESHNESS_SQL = f"""WITH {CURRENT_WEATHER_CTE}, {CURRENT_AIR_QUALITY_CTE},
w AS (SELECT city_id, max(ingested_at) AS t FROM current_weather GROUP BY city_id),
a AS (SELECT city_id, max(ingested_at) AS t FROM current_air_quality GROUP BY city_id),
j AS (SELECT c.city_id, c.city_name, c.is_active, w.t AS last_weather_ingest, a.t AS last_air_quality_ingest,
             (epoch_us({_FRESH_AS_OF}) - epoch_us(w.t)) / 3600000000.0 AS weather_age_hours,
             (epoch_us({_FRESH_AS_OF}) - epoch_us(a.t)) / 3600000000.0 AS air_quality_age_hours
      FROM cities c LEFT JOIN w ON w.city_id = c.city_id LEFT JOIN a ON a.city_id = c.city_id)
SELECT city_id, city_name, is_active, last_weather_ingest, last_air_quality_ingest,
       CAST(weather_age_hours AS DOUBLE) AS weather_age_hours, CAST(air_quality_age_hours AS DOUBLE) AS air_quality_age_hours,
       (weather_age_hours IS NULL OR air_quality_age_hours IS NULL OR weather_age_hours > 6
        OR air_quality_age_hours > 6) AS is_stale
FROM j"""


def _revisions(table: str, value: str) -> str:
    return (f"SELECT '{table}' AS table_name, city_id, observation_time, source, CAST(count(*) AS BIGINT) AS writes, "
            f"min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at, "
            f"CAST(count(DISTINCT {value}) AS BIGINT) AS distinct_values "
            f"FROM (SELECT DISTINCT * FROM {table}) GROUP BY city_id, observation_time, source")


REVISION_COUNTS_SQL = (f"{_revisions('air_quality_hourly', 'us_aqi')} UNION ALL "
                       f"{_revisions('weather_hourly', 'temperature_2m')}")


def _late(table: str) -> str:
    return (f"SELECT DISTINCT '{table}' AS table_name, city_id, observation_time, source, ingested_at, "
            f"(epoch_us(ingested_at) - epoch_us(observation_time)) / 3600000000.0 AS delay_hours, "
            f"ingested_at = max(ingested_at) OVER (PARTITION BY city_id, observation_time, source) AS is_current "
            f"FROM (SELECT DISTINCT * FROM {table}) QUALIFY ingested_at IS NOT NULL "
            f"AND epoch_us(ingested_at) - epoch_us(observation_time) > 48 * 3600000000")


LATE_ROWS_SQL = f"{_late('air_quality_hourly')} UNION ALL {_late('weather_hourly')}"

NAMESAKE_LOCATIONS_SQL = """
SELECT city_name, CAST(count(*) AS BIGINT) AS locations, list_sort(list(city_id)) AS city_ids,
       list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)) AS countries
FROM cities GROUP BY city_name HAVING count(*) >= 2"""

ALERT_CITY_REASSIGNMENTS_SQL = f"""WITH {CURRENT_ALERTS_CTE},
spread AS (SELECT alert_id, count(DISTINCT city_id) AS locations, list_sort(list(DISTINCT city_id)) AS city_ids
           FROM weather_alerts GROUP BY alert_id HAVING count(DISTINCT city_id) >= 2)
SELECT s.alert_id, CAST(s.locations AS BIGINT) AS locations, s.city_ids, a.city_id AS final_city_id
FROM spread s JOIN current_alerts a ON a.alert_id = s.alert_id"""

SOURCE_CONFLICTS_SQL = f"""WITH {CURRENT_WEATHER_CTE}, {CURRENT_AIR_QUALITY_CTE},
r AS (SELECT city_id, observation_time, count(*) AS risk_rows FROM hourly_risk
      GROUP BY city_id, observation_time HAVING count(*) >= 2),
a AS (SELECT city_id, observation_time, count(*) AS n FROM current_air_quality GROUP BY city_id, observation_time),
w AS (SELECT city_id, observation_time, count(*) AS n FROM current_weather GROUP BY city_id, observation_time)
SELECT r.city_id, r.observation_time, CAST(a.n AS BIGINT) AS air_quality_rows,
       CAST(coalesce(w.n, 0) AS BIGINT) AS weather_rows, CAST(r.risk_rows AS BIGINT) AS risk_rows
FROM r JOIN a ON a.city_id = r.city_id AND a.observation_time = r.observation_time
LEFT JOIN w ON w.city_id = r.city_id AND w.observation_time = r.observation_time"""

_LOCATIONS = ("city_id, city_name, state_region, country, CAST(latitude AS DOUBLE) AS latitude, "
              "CAST(longitude AS DOUBLE) AS longitude, timezone")
ACTIVE_LOCATIONS_SQL = f"SELECT {_LOCATIONS} FROM cities WHERE is_active"
US_LOCATIONS_SQL = f"SELECT {_LOCATIONS} FROM cities WHERE is_active AND country = 'United States'"

_WEATHER_LIST = _W.replace(", ", "%2C")
_AQ_LIST = _A.replace(", ", "%2C")
_LAT = "CAST(CAST(latitude AS DOUBLE) AS VARCHAR)"
_LON = "CAST(CAST(longitude AS DOUBLE) AS VARCHAR)"
HOURLY_REQUESTS_SQL = f"""
SELECT city_id, 'open_meteo_weather' AS source, 'forecast' AS endpoint,
       'https://api.open-meteo.com/v1/forecast?latitude=' || {_LAT} || '&longitude=' || {_LON}
       || '&hourly={_WEATHER_LIST}&forecast_days=2&timezone=auto' AS request_url
FROM cities WHERE is_active
UNION ALL
SELECT city_id, 'open_meteo_air_quality', 'air-quality',
       'https://air-quality-api.open-meteo.com/v1/air-quality?latitude=' || {_LAT} || '&longitude=' || {_LON}
       || '&hourly={_AQ_LIST}&forecast_days=2&timezone=auto'
FROM cities WHERE is_active"""
ALERT_REQUESTS_SQL = f"""
SELECT city_id, 'noaa_nws_alerts' AS source, 'alerts/active' AS endpoint,
       'https://api.weather.gov/alerts/active?point=' || {_LAT} || '%2C' || {_LON} AS request_url,
       'aeris/0.1 (ops@example.com)' AS user_agent, 'application/geo+json' AS accept
FROM cities WHERE is_active AND country = 'United States'"""


def _nulls(table: str, cols: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c.strip()}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {c.strip()} IS NULL) AS BIGINT) AS null_count FROM {table}"
        for c in cols.split(","))


CHECK_NOT_NULL_SQL = " UNION ALL ".join([
    _nulls("cities", "city_id, city_name, country, latitude, longitude, timezone"),
    _nulls("weather_hourly", "city_id, observation_time, source"),
    _nulls("air_quality_hourly", "city_id, observation_time, source"),
    _nulls("weather_alerts", "alert_id"),
    _nulls("api_requests", "request_id, source, endpoint"),
])

CHECK_UNIQUE_SQL = f"""WITH {CURRENT_WEATHER_CTE}, {CURRENT_AIR_QUALITY_CTE}
SELECT 'cities_city_id' AS check_name, CAST(city_id AS VARCHAR) AS key_text, CAST(count(*) AS BIGINT) AS occurrences
FROM cities WHERE city_id IS NOT NULL GROUP BY city_id HAVING count(*) >= 2
UNION ALL
SELECT 'cities_natural_key', city_name || '|' || state_region || '|' || country, count(*)
FROM cities WHERE city_name IS NOT NULL AND state_region IS NOT NULL AND country IS NOT NULL
GROUP BY city_name, state_region, country HAVING count(*) >= 2
UNION ALL
SELECT 'weather_location_hour', CAST(city_id AS VARCHAR) || '|' || strftime(observation_time, '%Y-%m-%d %H:%M:%S'),
       count(*)
FROM current_weather WHERE city_id IS NOT NULL AND observation_time IS NOT NULL
GROUP BY city_id, observation_time HAVING count(*) >= 2
UNION ALL
SELECT 'air_quality_location_hour', CAST(city_id AS VARCHAR) || '|' || strftime(observation_time, '%Y-%m-%d %H:%M:%S'),
       count(*)
FROM current_air_quality WHERE city_id IS NOT NULL AND observation_time IS NOT NULL
GROUP BY city_id, observation_time HAVING count(*) >= 2"""

CHECK_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, city_id, CAST(count(*) AS BIGINT) AS rows FROM {t} "
    f"WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL) "
    f"GROUP BY city_id"
    for t in ("weather_hourly", "air_quality_hourly", "weather_alerts", "api_requests"))

RISK_BY_HOUR_OF_DAY_SQL = f"""WITH {BI_HOURLY_TRENDS_CTE}
SELECT city_id, max(city_name) AS city_name, observation_hour, CAST(count(*) AS BIGINT) AS hours,
       CAST(count(us_aqi) AS BIGINT) AS aqi_hours,
       CAST(sum(CAST(us_aqi AS DECIMAL(30,6))) AS DOUBLE) / count(us_aqi) AS mean_aqi,
       CAST(sum(CAST(environmental_risk_score AS DECIMAL(30,8))) AS DOUBLE) / count(environmental_risk_score)
           AS mean_risk_score,
       max(environmental_risk_score) AS max_risk_score,
       CAST(count(*) FILTER (WHERE risk_label = 'Severe') AS BIGINT) AS severe_hours
FROM bi_hourly_trends GROUP BY city_id, observation_hour"""

ALERT_REVISIONS_SQL = """
WITH w AS (SELECT DISTINCT alert_id, city_id, ingested_at, severity, expires_at FROM weather_alerts),
o AS (
    SELECT *, row_number() OVER p AS n, lag(severity) OVER p AS prev_severity, lag(expires_at) OVER p AS prev_expires
    FROM w WINDOW p AS (PARTITION BY alert_id ORDER BY ingested_at NULLS FIRST, city_id, severity NULLS FIRST,
                                                     expires_at NULLS FIRST)),
c AS (
    SELECT *, CASE WHEN n = 1 THEN 'first'
                   WHEN severity IS DISTINCT FROM prev_severity AND expires_at IS DISTINCT FROM prev_expires
                        THEN 'severity+expiry'
                   WHEN severity IS DISTINCT FROM prev_severity THEN 'severity'
                   WHEN expires_at IS DISTINCT FROM prev_expires THEN 'expiry' END AS change
    FROM o)
SELECT alert_id, CAST(row_number() OVER (PARTITION BY alert_id ORDER BY n) AS INTEGER) AS revision, city_id,
       ingested_at, severity, expires_at, change
FROM c WHERE change IS NOT NULL"""

STALE_FORECAST_HOURS_SQL = f"""WITH {CURRENT_AIR_QUALITY_CTE}
SELECT city_id, CAST(count(*) AS BIGINT) AS past_hours,
       CAST(count(*) FILTER (WHERE ingested_at < observation_time) AS BIGINT) AS stale_hours,
       CAST(count(*) FILTER (WHERE ingested_at < observation_time) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS stale_share
FROM current_air_quality WHERE observation_time <= {_FRESH_AS_OF} GROUP BY city_id"""

# One row per alert and clock hour it touches, then distinct hours per day.
DAILY_ALERT_EXPOSURE_SQL = f"""WITH {CURRENT_ALERTS_CTE},
first_write AS (SELECT alert_id, min(ingested_at) AS t FROM weather_alerts GROUP BY alert_id),
held AS (
    SELECT a.city_id, a.severity, coalesce(a.effective_at, f.t) AS begins,
           least(coalesce(a.expires_at, TIMESTAMP '2026-07-01'), TIMESTAMP '2026-07-01') AS ends
    FROM current_alerts a JOIN first_write f USING (alert_id)
    WHERE coalesce(a.status, 'Actual') = 'Actual' AND a.city_id IN (SELECT city_id FROM cities)),
touched AS (
    SELECT city_id, severity, unnest(generate_series(date_trunc('hour', begins), ends - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h
    FROM held WHERE begins < ends),
ranked AS (
    SELECT *, coalesce(list_position(['Unknown', 'Minor', 'Moderate', 'Severe', 'Extreme'], severity), 0) AS rank FROM touched)
SELECT city_id, CAST(h AS DATE) AS alert_date, CAST(count(DISTINCT h) AS INTEGER) AS hours_covered,
       coalesce(['Unknown', 'Minor', 'Moderate', 'Severe', 'Extreme'][max(rank)], 'None') AS highest_alert_severity
FROM ranked GROUP BY ALL"""
