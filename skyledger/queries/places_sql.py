"""DuckDB SQL for the exact results of `skyledger.queries.places`, computed by brute force on small extracts."""

from __future__ import annotations

from skyledger.queries.common_sql import (
    CATALOGUE,
    HEALTH_ALERT,
    expand_template,
    great_circle_metres,
    normalized,
)
from skyledger.queries.daily_sql import ALERT_DAYS
from skyledger.queries.hourly_sql import CURRENT_DAILY_OUTLOOK, LATEST_OBSERVATIONS

_WITHIN_100_KM = f"""
    SELECT a.city, b.city AS neighbour, {great_circle_metres("a", "b")} AS distance_m
    FROM {CATALOGUE} a JOIN {CATALOGUE} b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
    WHERE distance_m <= 100000"""

STATION_NAME_HISTORY = """
    WITH days AS (
        SELECT id, date_retrieved::DATE AS day, name, name_language FROM nearest_stations WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, date_retrieved ORDER BY generated_at DESC NULLS LAST,
                                   name DESC NULLS LAST, name_language DESC NULLS LAST) = 1),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY day)
                - row_number() OVER (PARTITION BY id, name, name_language ORDER BY day) AS run
        FROM days)
    SELECT id, min(day) AS valid_from, lead(min(day)) OVER (PARTITION BY id ORDER BY min(day)) AS valid_to,
           max(day) AS last_seen, name, name_language
    FROM runs GROUP BY id, name, name_language, run"""

STATION_COVERAGE = f"""
    WITH newest AS (
        SELECT {normalized("city")} AS listed_for, date_retrieved, id, distance FROM nearest_stations
        WHERE id IS NOT NULL AND distance >= 0 AND NOT isnan(distance)
        QUALIFY date_retrieved = max(date_retrieved) OVER (PARTITION BY listed_for))
    SELECT city, max(date_retrieved) AS date_retrieved, count(DISTINCT id) AS station_count,
           count(DISTINCT id) FILTER (distance <= 25000) AS within_25km,
           first(id ORDER BY distance, id) AS nearest_id, min(distance) AS nearest_distance
    FROM locations LEFT JOIN newest ON city = listed_for GROUP BY city"""

STATION_SHARING_GROUPS = """
    WITH RECURSIVE listings AS (SELECT DISTINCT city, id FROM nearest_stations),
    links AS (SELECT DISTINCT a.city, b.city AS other FROM listings a JOIN listings b USING (id)),
    reached(city, origin) AS (
        SELECT DISTINCT city, city FROM listings
        UNION SELECT other, origin FROM reached JOIN links USING (city) WHERE origin < other),
    members AS (SELECT city, min(origin) AS group_city FROM reached GROUP BY city)
    SELECT city, group_city, group_size, station_count
    FROM members
    JOIN (SELECT group_city, count(DISTINCT city) AS group_size, count(DISTINCT id) AS station_count
          FROM members JOIN listings USING (city) GROUP BY group_city) USING (group_city)"""

NEARBY_CITIES = f"""
    SELECT city, neighbour,
           row_number() OVER (PARTITION BY city ORDER BY round(distance_m), neighbour)::INT AS position, distance_m
    FROM ({_WITHIN_100_KM}) WHERE city <> neighbour QUALIFY position <= 50"""

INTERPOLATE_UNPOLLED_CITIES = f"""
    WITH outlook AS ({CURRENT_DAILY_OUTLOOK})
    SELECT *, {HEALTH_ALERT} AS health_alert
    FROM (SELECT n.city, date, count(*) AS source_count,
                 {expand_template("sum(weight * @) / sum(weight) AS @", ["temp_avg", "aqi_simplified"])}
          FROM (SELECT *, 1 / pow(greatest(distance_m, 1000), 2) AS weight FROM ({NEARBY_CITIES})) n
          JOIN outlook ON outlook.city = neighbour
          WHERE temp_avg IS NOT NULL AND aqi_simplified IS NOT NULL GROUP BY 1, 2)
    ANTI JOIN outlook USING (city, date)"""

NEIGHBOUR_TEMPERATURE_CHECK = f"""
    WITH days AS (
        SELECT city, hour_start::DATE AS date, avg(temperature_2m) AS temp_avg FROM ({LATEST_OBSERVATIONS})
        GROUP BY 1, 2 HAVING count(temperature_2m) >= 18)
    SELECT own.city, own.date, own.temp_avg, count(*) AS neighbours, median(other.temp_avg) AS neighbour_median,
           round(abs(own.temp_avg - neighbour_median), 6) > 3 AS suspect
    FROM days own JOIN ({_WITHIN_100_KM}) USING (city)
    JOIN days other ON other.city = neighbour AND other.date = own.date
    WHERE own.city <> neighbour GROUP BY 1, 2, 3 HAVING neighbours >= 2"""

ALERT_REGIONS = f"""
    WITH RECURSIVE days AS (SELECT date, city FROM ({ALERT_DAYS}) SEMI JOIN {CATALOGUE} USING (city)),
    links AS MATERIALIZED (
        SELECT a.date || a.city AS node, b.date || b.city AS other
        FROM days a JOIN ({_WITHIN_100_KM}) USING (city) JOIN days b ON b.city = neighbour
        WHERE abs(a.date::DATE - b.date::DATE) <= 1),
    reached(node, origin) AS (
        SELECT date || city, date || city FROM days
        UNION SELECT other, origin FROM reached JOIN links USING (node) WHERE origin < other)
    SELECT date, city, origin[:10] AS origin_date, origin[11:] AS origin_city,
           max(date) OVER region AS last_date, count(DISTINCT city) OVER region AS city_count,
           count(*) OVER region AS city_days
    FROM days JOIN (SELECT node, min(origin) AS origin FROM reached GROUP BY node) ON node = date || city
    WINDOW region AS (PARTITION BY origin)"""
