"""DuckDB SQL equivalents of the queries in `skyledger.queries.daily`."""

from __future__ import annotations

from skyledger.queries.common_sql import (
    SCORES,
    expand_template,
    geohash,
    present,
    simplified_aqi,
    valid_time_rows,
    union,
    valid_pair,
)

_LEVELS = "['GOOD', 'LOW_ALERT', 'MODERATE_ALERT', 'HIGH_ALERT']"
_PLACE = """
    arg_min(north, north * pi() + east) AS latitude, arg_min(east, north * pi() + east) AS longitude,
    min(date_retrieved) AS date_retrieved"""


def _geohashed_rows(table: str) -> str:
    valid_rows_sql = f"""(SELECT *, strftime(hour_start, '%Y-%m-%d') AS date,
                       station_coordinates[1] AS north, station_coordinates[2] AS east
                FROM {valid_time_rows(table)} WHERE {valid_pair("station_coordinates")})"""
    return f"""(WITH placed AS MATERIALIZED {valid_rows_sql}
                SELECT * FROM placed JOIN (SELECT *, {geohash("north", "east")} AS geohash
                                           FROM (SELECT DISTINCT north, east FROM placed)) USING (north, east))"""


def _min_max_avg(column: str, prefix: str) -> str:
    return expand_template(f"@({present(column)}) AS {prefix}_@", ["min", "max", "avg"])


def daily_weather(table: str, also_by: str = "") -> str:
    """Aggregate hourly weather by date, city and geohash. `also_by` adds grouping keys and must start with a comma."""
    return f"""
        SELECT date, city, geohash, {_min_max_avg("temperature_2m", "temp")},
               coalesce(sum({present("precipitation")}), 0) AS total_precipitation,
               avg({present("windspeed_10m")}) AS avg_windspeed, {_PLACE}, temp_max - temp_min AS temp_range
        FROM {_geohashed_rows(table)} GROUP BY date, city, geohash {also_by}"""


def daily_air(table: str, also_by: str = "") -> str:
    """Aggregate hourly pollutants by the same grouping keys as `daily_weather`."""
    return f"""
        SELECT date, city, geohash, {_min_max_avg("pm10", "pm10")}, {_min_max_avg("pm2_5", "pm2_5")},
               {_min_max_avg("carbon_monoxide", "co")}, {_PLACE}, {simplified_aqi("pm2_5_avg")} AS aqi_simplified
        FROM {_geohashed_rows(table)} GROUP BY date, city, geohash {also_by}"""


def latest_cells(daily_sql: str, also_by: str = "") -> str:
    """Select the grid cell with the latest `date_retrieved` per date and city, breaking ties by highest geohash."""
    return f"""
        SELECT * FROM ({daily_sql})
        QUALIFY row_number() OVER (PARTITION BY date, city {also_by} ORDER BY date_retrieved DESC, geohash DESC) = 1"""


def hour_profile(table: str) -> str:
    """Aggregate hourly weather by hour of day and city."""
    return f"""
        SELECT hour(hour_start)::INT AS hour, city, {_min_max_avg("temperature_2m", "temp")},
               avg({present("precipitation")}) AS precipitation_avg,
               avg({present("windspeed_10m")}) AS windspeed_avg, count(DISTINCT hour_start::DATE) AS days_count
        FROM {valid_time_rows(table)} GROUP BY 1, 2"""


def scored_forecast(forecast: str, air_quality: str, also_by: str = "") -> str:
    """Build the gold table query from the hourly forecast and air quality tables."""
    return f"""
        SELECT date, city, w.geohash, temp_min, temp_max, temp_avg, temp_range, total_precipitation,
               avg_windspeed, pm10_avg, pm2_5_avg, co_avg, aqi_simplified, w.latitude, w.longitude,
               w.date_retrieved, {SCORES}
        FROM ({latest_cells(daily_weather(forecast, also_by), also_by)}) w
        JOIN ({latest_cells(daily_air(air_quality, also_by), also_by)}) a USING (date, city {also_by})"""


def _round_two_decimals(value: str) -> str:
    scaled_floor = f"floor({value} * 100)"
    return f"""CASE WHEN abs({value} * 100 - {scaled_floor} - 0.5e0) <= 1e-7 THEN 2 * ceil({scaled_floor} / 2)
                    ELSE floor({value} * 100 + 0.5e0) END / 100"""


def _summary_statistics(measure: str, statement: str) -> str:
    return f"""
        SELECT '{measure}' AS measure, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
               min(x) AS min_value, {expand_template("quantile_cont(x, 0.@) AS p@", ["25", "50", "75"])},
               max(x) AS max_value
        FROM (SELECT {measure}::DOUBLE AS x FROM ({statement}))"""


WEATHER_SUMMARY = daily_weather("historical")
WEATHER_FORECAST = daily_weather("forecast")
AIR_QUALITY_DAILY = daily_air("air_quality")
HOURLY_HISTORICAL_ANALYSIS = hour_profile("historical")
FORECAST_COMBINED = scored_forecast("forecast", "air_quality")

ALERT_DAYS = f"SELECT * FROM ({FORECAST_COMBINED}) WHERE health_alert IN ('HIGH_ALERT', 'MODERATE_ALERT')"

HIGH_ALERT_DAYS = (
    f"SELECT date, city, temp_avg, aqi_simplified, health_alert FROM ({ALERT_DAYS})"
)

HIGH_ALLERGY_DAYS = f"""
    SELECT date, city, allergy_risk, pm10_avg, pm2_5_avg, avg_windspeed
    FROM ({FORECAST_COMBINED}) WHERE allergy_risk <> 'LOW'"""

BEST_OUTDOOR_DAYS = f"""
    SELECT row_number() OVER (ORDER BY outdoor_score DESC, date, city)::INT AS position,
           date, city, outdoor_score, temp_avg, aqi_simplified, total_precipitation, health_alert
    FROM ({FORECAST_COMBINED}) WHERE outdoor_score IS NOT NULL QUALIFY position <= 5"""

CITY_COMPARISON = f"""
    SELECT city, {_round_two_decimals("avg(temp_avg)")} AS avg_temp, {_round_two_decimals("avg(aqi_simplified)")} AS avg_aqi,
           {_round_two_decimals("avg(outdoor_score)")} AS avg_outdoor_score,
           {_round_two_decimals("sum(total_precipitation)")} AS total_precipitation
    FROM ({FORECAST_COMBINED}) GROUP BY city"""

LABEL_DISTRIBUTION = f"""
    SELECT label_kind, label, count(*) AS day_count,
           row_number() OVER (PARTITION BY label_kind ORDER BY count(*) DESC, label)::INT AS position
    FROM (SELECT unnest(['health_alert', 'allergy_risk']) AS label_kind,
                 unnest([health_alert, allergy_risk]) AS label
          FROM ({FORECAST_COMBINED}))
    GROUP BY label_kind, label"""

DESCRIBE_MEASURES = union(
    [
        _summary_statistics("aqi_simplified", latest_cells(AIR_QUALITY_DAILY)),
        _summary_statistics("outdoor_score", FORECAST_COMBINED),
    ]
)

MORNING_PROFILE = f"""
    SELECT hour, city, temp_min, temp_max, temp_avg, days_count
    FROM ({HOURLY_HISTORICAL_ANALYSIS}) WHERE hour BETWEEN 6 AND 12"""

PREVIEW_ROWS = f"""
    SELECT date, city, temp_avg, aqi_simplified, health_alert, allergy_risk, outdoor_score
    FROM ({FORECAST_COMBINED}) ORDER BY date, city LIMIT 10"""

GEOHASH_AREA_ROLLUP = f"""
    SELECT date, left(geohash, cell_length) AS cell, cell_length, count(*) AS city_count,
           count(*) FILTER (health_alert IN ('HIGH_ALERT', 'MODERATE_ALERT')) AS alert_cities,
           avg(temp_avg) AS avg_temp, avg(aqi_simplified) AS avg_aqi, avg(outdoor_score) AS avg_outdoor_score,
           arg_max(health_alert, list_position({_LEVELS}, health_alert)) AS worst_alert
    FROM (SELECT *, unnest([2, 3, 4]) AS cell_length FROM ({FORECAST_COMBINED})) GROUP BY 1, 2, 3"""

BREAKPOINT_AQI_DAILY = f"""
    SELECT date, city, geohash, pm2_5_avg, aqi_simplified,
           (bottom + (2 * (top - bottom) * (tenths - low) + high - low) // (2 * (high - low)))::INT AS aqi, category
    FROM (SELECT *, floor(least(pm2_5_avg * 10, 5004) + 1e-8)::INT AS tenths
          FROM ({AIR_QUALITY_DAILY}) WHERE pm2_5_avg >= -1e-9)
    JOIN (VALUES (0, 120, 0, 50, 'GOOD'), (121, 354, 51, 100, 'MODERATE'),
                 (355, 554, 101, 150, 'UNHEALTHY_SENSITIVE'), (555, 1504, 151, 200, 'UNHEALTHY'),
                 (1505, 2504, 201, 300, 'VERY_UNHEALTHY'), (2505, 3504, 301, 400, 'HAZARDOUS'),
                 (3505, 5004, 401, 500, 'HAZARDOUS')) bands(low, high, bottom, top, category)
      ON tenths BETWEEN low AND high"""

ALERT_REVISIONS = f"""
    SELECT *, CASE WHEN list_position({_LEVELS}, health_alert) > list_position({_LEVELS}, previous_alert)
                   THEN 'raised' ELSE 'lowered' END AS direction
    FROM (SELECT date, city, date_retrieved, lag(date_retrieved) OVER earlier AS previous_retrieved,
                 lag(health_alert) OVER earlier AS previous_alert, health_alert
          FROM ({scored_forecast("forecast", "air_quality", ", date_retrieved")})
          WINDOW earlier AS (PARTITION BY date, city ORDER BY date_retrieved))
    WHERE health_alert <> previous_alert"""

ALERT_EPISODES = f"""
    SELECT city, min(date)::DATE AS start_date, max(date)::DATE AS end_date, count(*) AS day_count,
           count(*) FILTER (health_alert = 'HIGH_ALERT') AS high_days, max(aqi_simplified) AS peak_aqi,
           min(outdoor_score) AS lowest_score
    FROM (SELECT *, date::DATE - row_number() OVER (PARTITION BY city ORDER BY date)::INT AS run
          FROM ({ALERT_DAYS}))
    GROUP BY city, run"""
