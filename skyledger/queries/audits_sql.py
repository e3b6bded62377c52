"""DuckDB reference SQL for the exact queries in `skyledger.queries.audits`."""

from __future__ import annotations

from skyledger.lake.tables import BRONZE
from skyledger.queries.common_sql import (
    HOUR_START,
    HOURLY_TABLES,
    RAW_TABLES,
    expand_template,
    geohash,
    present,
    union,
    valid_pair,
)
from skyledger.schemas import DOUBLE

COLUMN_PROFILE = union(
    f"""SELECT '{spec.name}' AS table_name, '{field.name}' AS column_name, {position} AS position,
               '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
               count({present(field.name) if field.dataType == DOUBLE else field.name}) AS present_count
        FROM {spec.name}"""
    for spec in BRONZE
    for position, field in enumerate(spec.schema, start=1)
)

SNAPSHOT_COMPLETENESS = union(
    f"""SELECT '{table}' AS table_name, date_retrieved, city, count(*) AS row_count,
               count(*) - count(hour_start) AS invalid_times, min(hour_start) AS first_hour,
               max(hour_start) AS last_hour,
               coalesce(date_diff('hour', first_hour, last_hour) + 1 - count(DISTINCT hour_start), 0)
               AS absent_hours,
               count(hour_start)
               - count(DISTINCT (hour_start, requested_coordinates)) FILTER (hour_start IS NOT NULL)
               AS surplus_rows,
               count(hour_start) FILTER (coalesce({", ".join(map(present, measures))}) IS NULL) AS empty_rows
        FROM (SELECT *, {HOUR_START} AS hour_start FROM {table}) GROUP BY date_retrieved, city"""
    for table, measures in HOURLY_TABLES.items()
)

UNFINISHED_SNAPSHOTS = f"""
    WITH runs AS (
        SELECT date_retrieved, city, list(DISTINCT feed) AS feeds
        FROM ({expand_template("SELECT DISTINCT date_retrieved, city, '@' AS feed FROM @", RAW_TABLES, " UNION ALL ")})
        GROUP BY date_retrieved, city)
    SELECT date_retrieved, city, len(feeds)::INT AS feeds_present,
           [feed FOR feed IN {list(RAW_TABLES)} IF NOT list_contains(feeds, feed)][1] AS resume_from,
           (SELECT max(done.date_retrieved) FROM runs done
            WHERE done.city = runs.city AND done.date_retrieved < runs.date_retrieved AND len(done.feeds) = 4)
           AS last_complete
    FROM runs WHERE len(feeds) < 4"""

FEED_FRESHNESS = union(
    f"""SELECT '{table}' AS table_name, city, len(days) AS snapshots,
               list_max([days[i + 1] - days[i] FOR i IN range(1, len(days))])::INT AS longest_interval_days,
               days[-1]::VARCHAR AS last_retrieved, (max(days[-1]) OVER () - days[-1])::INT AS days_behind
        FROM (SELECT city, list_sort(list(DISTINCT date_retrieved::DATE)) AS days FROM {table} GROUP BY city)"""
    for table in RAW_TABLES
)

GRID_POINT_HISTORY = f"""
    WITH days AS (
        SELECT city, asked[1] AS requested_latitude, asked[2] AS requested_longitude, day,
               max({geohash("answered[1]", "answered[2]")}) AS geohash
        FROM (SELECT DISTINCT city, requested_coordinates AS asked, station_coordinates AS answered,
                              date_retrieved::DATE AS day
              FROM forecast
              WHERE {valid_pair("station_coordinates")} AND {valid_pair("requested_coordinates")})
        GROUP BY ALL),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY city, requested_latitude, requested_longitude ORDER BY day)
                - row_number() OVER (PARTITION BY city, requested_latitude, requested_longitude, geohash
                                     ORDER BY day) AS run
        FROM days)
    SELECT city, requested_latitude, requested_longitude, min(day) AS valid_from,
           lead(min(day)) OVER (PARTITION BY city, requested_latitude, requested_longitude ORDER BY min(day))
           AS valid_to,
           geohash, count(*) AS retrieval_days
    FROM runs GROUP BY city, requested_latitude, requested_longitude, geohash, run"""
