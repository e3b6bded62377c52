"""DuckDB SQL equivalents of the queries in `skyledger.queries.hourly`."""

from __future__ import annotations

from collections.abc import Sequence

from skyledger.queries.common_sql import (
    AIR_COLUMNS,
    OUTDOOR_SCORE,
    SCORES,
    WEATHER_COLUMNS,
    expand_template,
    simplified_aqi,
    valid_time_rows,
    plausible_or_null,
)
from skyledger.queries.daily_sql import FORECAST_COMBINED

_SERIES = "WINDOW series AS (PARTITION BY city ORDER BY hour_start)"


def versions(table: str, measures: Sequence[str]) -> str:
    """Average the plausible values by city, hour and retrieval date, dropping groups where all measures are null."""
    return f"""
        SELECT * FROM (
            SELECT city, hour_start, date_retrieved, {", ".join(f"avg({plausible_or_null(m)}) AS {m}" for m in measures)}
            FROM {valid_time_rows(table)} GROUP BY city, hour_start, date_retrieved)
        WHERE coalesce({", ".join(measures)}) IS NOT NULL"""


def _latest_hours(table: str, measures: Sequence[str]) -> str:
    return f"""
        SELECT city, hour_start, {expand_template("arg_max(@, date_retrieved) FILTER (@ IS NOT NULL) AS @", measures)},
               count(*) AS snapshots
        FROM ({versions(table, measures)}) GROUP BY city, hour_start"""


def _temperature_changes(table: str) -> str:
    return f"""
        SELECT *, abs(temperature_2m - lag(temperature_2m) OVER (PARTITION BY city, hour_start
                                                                 ORDER BY date_retrieved)) AS jump
        FROM ({versions(table, ["temperature_2m"])})"""


def _rolling_mean(measure: str, hours: int, min_periods: int) -> str:
    window_spec = f"(PARTITION BY city ORDER BY hour_start RANGE INTERVAL {hours - 1} HOUR PRECEDING)"
    return f"CASE WHEN count({measure}) OVER {window_spec} >= {min_periods} THEN avg({measure}) OVER {window_spec} END"


LATEST_OBSERVATIONS = _latest_hours("historical", WEATHER_COLUMNS)

_KNOWN = f"(SELECT city, hour_start, temperature_2m FROM ({LATEST_OBSERVATIONS}) WHERE temperature_2m IS NOT NULL)"

OBSERVATION_GAPS = f"""
    SELECT *, date_diff('hour', gap_start, gap_end) + 1 AS hours_missing, gap_end::DATE AS end_date,
           (gap_end::DATE - gap_start::DATE)::INT AS lookback_window_days
    FROM (SELECT city, hour_start + INTERVAL 1 HOUR AS gap_start,
                 lead(hour_start) OVER series - INTERVAL 1 HOUR AS gap_end
          FROM {_KNOWN} {_SERIES})
    WHERE gap_start <= gap_end"""

FILL_OBSERVATION_GAPS = f"""
    WITH known AS {_KNOWN},
    bracketed AS (
        SELECT h.city, h.hour_start, a.temperature_2m AS earlier, b.temperature_2m AS later,
               date_diff('hour', a.hour_start, h.hour_start) AS gone,
               date_diff('hour', a.hour_start, b.hour_start) AS span
        FROM (SELECT city, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
              FROM known GROUP BY city) h
        ASOF JOIN known a ON a.city = h.city AND h.hour_start >= a.hour_start
        ASOF JOIN known b ON b.city = h.city AND h.hour_start <= b.hour_start)
    SELECT city, hour_start,
           CASE WHEN span = 0 THEN earlier WHEN span <= 7 THEN earlier + (later - earlier) * gone / span END
           AS temperature_2m,
           CASE WHEN span = 0 THEN 'observed' WHEN span <= 7 THEN 'interpolated' ELSE 'missing' END AS quality
    FROM bracketed"""

PLAN_ARCHIVE_BACKFILL = f"""
    SELECT city, max(day) AS end_date, (max(day) - min(day))::INT AS lookback_window_days,
           sum(hours)::BIGINT AS hours_missing
    FROM (SELECT *, (row_number() OVER (PARTITION BY city, run ORDER BY day) - 1) // 31 AS part
          FROM (SELECT *, day - row_number() OVER (PARTITION BY city ORDER BY day)::INT AS run
                FROM (SELECT city, hour_start::DATE AS day, count(*) AS hours
                      FROM ({FILL_OBSERVATION_GAPS}) WHERE quality <> 'observed' GROUP BY ALL)))
    GROUP BY city, run, part"""

STUCK_SENSOR_RUNS = f"""
    SELECT city, min(hour_start) AS run_start, max(hour_start) AS run_end, count(*) AS hour_count,
           arg_min(temperature_2m, hour_start) AS temperature_2m
    FROM (SELECT *, count(*) FILTER (linked IS NOT TRUE) OVER series AS run
          FROM (SELECT *, lag(hour_start) OVER series = hour_start - INTERVAL 1 HOUR
                          AND abs(temperature_2m - lag(temperature_2m) OVER series) <= 1e-6 AS linked
                FROM {_KNOWN} {_SERIES})
          {_SERIES})
    GROUP BY city, run HAVING hour_count >= 6"""

TEMPERATURE_ANOMALIES = f"""
    WITH known AS (SELECT *, hour(hour_start) AS hour FROM {_KNOWN})
    SELECT city, hour_start, temperature_2m, usual_temp, usual_std,
           (temperature_2m - usual_temp) / usual_std AS z_score
    FROM known
    JOIN (SELECT city, hour, avg(temperature_2m) AS usual_temp, stddev_samp(temperature_2m) AS usual_std
          FROM known GROUP BY city, hour HAVING count(*) >= 7 AND usual_std >= 1e-6) USING (city, hour)
    WHERE abs(round(z_score, 6)) > 2"""

RAIN_EVENTS = f"""
    SELECT city, min(hour_start) AS event_start, max(hour_start) AS event_end, count(*) AS wet_hours,
           sum(precipitation) AS total_precipitation, max(precipitation) AS peak_precipitation
    FROM (SELECT *, count(*) FILTER (pause > 6) OVER series AS run
          FROM (SELECT *, date_diff('hour', lag(hour_start) OVER series, hour_start) AS pause
                FROM ({LATEST_OBSERVATIONS}) WHERE precipitation > 0 {_SERIES})
          {_SERIES})
    GROUP BY city, run"""

CLIMATE_PERIOD_SUMMARY = f"""
    SELECT city, period, date_trunc(period, day)::DATE AS period_start, count(DISTINCT day) AS days_count,
           {expand_template("@(temperature_2m) AS temp_@", ["min", "max", "avg"])},
           coalesce(sum(precipitation), 0) AS total_precipitation,
           count(DISTINCT day) FILTER (day_rain >= 1 - 1e-9) AS wet_days,
           count(DISTINCT day) FILTER (temperature_2m < -1e-9) AS frost_days,
           count(DISTINCT day) FILTER (temperature_2m > 30 + 1e-9) AS hot_days
    FROM (SELECT *, unnest(['week', 'month', 'year']) AS period
          FROM (SELECT *, hour_start::DATE AS day,
                       sum(precipitation) OVER (PARTITION BY city, hour_start::DATE) AS day_rain
                FROM ({LATEST_OBSERVATIONS})))
    GROUP BY 1, 2, 3"""

ARCHIVE_REVISIONS = f"""
    SELECT city, (date_retrieved::DATE - hour_start::DATE)::INT AS age_days, count(*) AS comparisons,
           count(*) FILTER (jump > 1e-6) AS revised, avg(if(jump > 1e-6, jump, 0)) AS mean_abs_change,
           max(if(jump > 1e-6, jump, 0)) AS max_abs_change
    FROM ({_temperature_changes("historical")}) WHERE jump IS NOT NULL GROUP BY 1, 2"""

FORECAST_SPREAD = f"""
    SELECT city, hour_start, count(*) AS versions, arg_min(temperature_2m, date_retrieved) AS first_temp,
           arg_max(temperature_2m, date_retrieved) AS last_temp,
           if(max(temperature_2m) - min(temperature_2m) < 1e-6, 0, max(temperature_2m) - min(temperature_2m))
           AS spread,
           if(max(jump) < 1e-6, 0, max(jump)) AS largest_jump
    FROM ({_temperature_changes("forecast")}) GROUP BY city, hour_start HAVING versions >= 2"""

CURRENT_HOURLY_OUTLOOK = f"""
    SELECT city, hour_start, {", ".join(WEATHER_COLUMNS + AIR_COLUMNS)}
    FROM ({_latest_hours("forecast", WEATHER_COLUMNS)}) FULL JOIN ({_latest_hours("air_quality", AIR_COLUMNS)}) USING (city, hour_start)"""

CURRENT_DAILY_OUTLOOK = f"""
    SELECT *, {SCORES}
    FROM (SELECT city, hour_start::DATE AS date, avg(temperature_2m) AS temp_avg,
                 coalesce(sum(precipitation), 0) AS total_precipitation, avg(windspeed_10m) AS avg_windspeed,
                 avg(pm10) AS pm10_avg, avg(pm2_5) AS pm2_5_avg, {simplified_aqi("avg(pm2_5)")} AS aqi_simplified
          FROM ({CURRENT_HOURLY_OUTLOOK}) GROUP BY 1, 2
          HAVING {expand_template("count(@)", WEATHER_COLUMNS, " + ")} > 0 AND {expand_template("count(@)", AIR_COLUMNS, " + ")} > 0)"""

_COMPARED = "@.total_precipitation AS @_precipitation, @.outdoor_score AS @_score, @.health_alert AS @_alert"

POOLING_EFFECT = f"""
    SELECT pooled.city, pooled.date, {expand_template(_COMPARED, ["pooled", "newest"])},
           pooled_alert <> newest_alert AS alert_differs
    FROM ({FORECAST_COMBINED}) pooled
    JOIN ({CURRENT_DAILY_OUTLOOK}) newest ON newest.city = pooled.city AND newest.date = pooled.date::DATE"""

BEST_OUTDOOR_WINDOW = f"""
    SELECT city, date, window_start, {OUTDOOR_SCORE} AS outdoor_score, temp_avg, total_precipitation,
           aqi_simplified
    FROM (SELECT city, hour_start::DATE AS date, hour_start - to_hours(place) AS window_start,
                 avg(temperature_2m) AS temp_avg, sum(precipitation) AS total_precipitation,
                 avg(windspeed_10m) AS avg_windspeed, {simplified_aqi("avg(pm2_5)")} AS aqi_simplified
          FROM (SELECT *, unnest([0, 1, 2]) AS place FROM ({CURRENT_HOURLY_OUTLOOK})
                WHERE temperature_2m + precipitation + windspeed_10m + pm2_5 IS NOT NULL)
          GROUP BY 1, 2, 3 HAVING count(*) = 3)
    QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY outdoor_score DESC, window_start) = 1"""

WEATHER_POLLUTION_CORRELATION = f"""
    WITH outlook AS ({CURRENT_HOURLY_OUTLOOK}),
    weather AS (
        SELECT *, unnest([0, 3, 6]) AS lag_hours
        FROM (SELECT city, hour_start, unnest({list(WEATHER_COLUMNS)}) AS measure, unnest([{", ".join(WEATHER_COLUMNS)}]) AS x
              FROM outlook))
    SELECT w.city, measure, lag_hours, count(*) AS pair_count,
           CASE WHEN max(x) - min(x) >= 1e-6 AND max(pm2_5) - min(pm2_5) >= 1e-6 THEN corr(x, pm2_5) END
           AS correlation
    FROM weather w JOIN outlook o ON o.city = w.city AND o.hour_start = w.hour_start + to_hours(lag_hours)
    WHERE x IS NOT NULL AND pm2_5 IS NOT NULL GROUP BY 1, 2, 3 HAVING pair_count >= 24"""

ROLLING_AIR_QUALITY = f"""
    SELECT city, hour_start, {_rolling_mean("pm10", 24, 18)} AS pm10_24h, {_rolling_mean("pm2_5", 24, 18)} AS pm2_5_24h,
           {_rolling_mean("carbon_monoxide", 8, 6)} AS co_8h
    FROM ({_latest_hours("air_quality", AIR_COLUMNS)})"""

ISSUED_FORECASTS = f"""
    SELECT city, date_retrieved, hour_start, (hour_start::DATE - date_retrieved::DATE)::INT AS lead_days,
           temperature_2m AS forecast_temp, precipitation AS forecast_precipitation,
           windspeed_10m AS forecast_wind
    FROM ({versions("forecast", WEATHER_COLUMNS)}) WHERE hour_start >= date_retrieved::DATE"""

FORECAST_OBSERVATION_PAIRS = f"""
    SELECT issued.*, temperature_2m AS observed_temp, precipitation AS observed_precipitation,
           windspeed_10m AS observed_wind
    FROM ({ISSUED_FORECASTS}) issued JOIN ({LATEST_OBSERVATIONS}) USING (city, hour_start)"""

FORECAST_ERROR_BY_LEAD = f"""
    SELECT city, lead_days, measure, count(*) AS pair_count, avg(miss) AS bias, avg(abs(miss)) AS mae,
           sqrt(avg(miss * miss)) AS rmse
    FROM (SELECT *, if(abs(raw) < 1e-9, 0, raw) AS miss
          FROM (SELECT city, lead_days, unnest({list(WEATHER_COLUMNS)}) AS measure,
                       unnest([{expand_template("forecast_@ - observed_@", ["temp", "precipitation", "wind"])}]) AS raw
                FROM ({FORECAST_OBSERVATION_PAIRS})))
    WHERE miss IS NOT NULL GROUP BY 1, 2, 3"""

RAIN_FORECAST_SKILL = f"""
    SELECT lead_days, threshold_mm, count(*) FILTER (foreseen AND seen) AS hits,
           count(*) FILTER (seen AND NOT foreseen) AS misses,
           count(*) FILTER (foreseen AND NOT seen) AS false_alarms,
           count(*) FILTER (NOT (foreseen OR seen)) AS correct_negatives,
           hits / nullif(hits + misses, 0) AS detection_rate,
           false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio,
           hits / nullif(hits + misses + false_alarms, 0) AS threat_score
    FROM (SELECT *, forecast_precipitation >= threshold_mm - 1e-9 AS foreseen,
                 observed_precipitation >= threshold_mm - 1e-9 AS seen
          FROM (SELECT *, unnest([0.1e0, 1e0, 2.5e0]) AS threshold_mm FROM ({FORECAST_OBSERVATION_PAIRS})))
    WHERE foreseen IS NOT NULL AND seen IS NOT NULL GROUP BY 1, 2"""
