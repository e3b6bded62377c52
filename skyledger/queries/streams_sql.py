"""DuckDB SQL for the expected final results of the streaming queries in `skyledger.queries.streams`."""

from __future__ import annotations

from skyledger.queries.common_sql import WEATHER_COLUMNS, valid_time_rows, in_range
from skyledger.queries.daily_sql import FORECAST_COMBINED, WEATHER_SUMMARY
from skyledger.queries.hourly_sql import versions
from skyledger.queries.ingest_sql import EXPECTED_CALLS, LOADED_ANSWERS

STREAM_BRONZE_LOAD = LOADED_ANSWERS
STREAM_WEATHER_SUMMARY = WEATHER_SUMMARY
STREAM_FORECAST_COMBINED = FORECAST_COMBINED

STREAM_CURRENT_FORECAST = f"""
    SELECT * FROM ({versions("forecast", WEATHER_COLUMNS)})
    QUALIFY date_retrieved = max(date_retrieved) OVER (PARTITION BY city, hour_start)"""

STREAM_FEED_HEALTH = """
    SELECT feed, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(back) AS window_start,
           count(*) AS calls, count(*) FILTER (status IS NULL OR status >= 400) AS failures,
           count(*) FILTER (status = 429) AS throttled, failures / calls AS failure_rate
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back
          FROM (SELECT DISTINCT response_id, feed, fetched_at, status FROM responses))
    GROUP BY 1, 2"""

STREAM_OVERDUE_CALLS = f"""
    SELECT c.request_id, c.feed, c.city, requested_at + INTERVAL 10 MINUTE AS deadline,
           count(DISTINCT response_id) AS attempts
    FROM ({EXPECTED_CALLS}) c JOIN run_requests USING (request_id)
    LEFT JOIN responses r ON r.request_id = c.request_id AND r.feed = c.feed
                         AND fetched_at BETWEEN requested_at AND requested_at + INTERVAL 10 MINUTE
    GROUP BY 1, 2, 3, 4 HAVING count(*) FILTER (status < 400) = 0"""

STREAM_POLLUTION_EPISODES = f"""
    SELECT city, date_retrieved, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
           count(*) AS hour_count, max(peak) AS peak_pm2_5
    FROM (SELECT city, date_retrieved, hour_start, max(pm2_5) AS peak,
                 hour_start - to_hours(row_number() OVER (PARTITION BY city, date_retrieved ORDER BY hour_start))
                 AS run
          FROM {valid_time_rows("air_quality")} WHERE {in_range("pm2_5", 18.75, 9000)} GROUP BY 1, 2, 3)
    GROUP BY city, date_retrieved, run HAVING hour_count >= 3"""
