"""DuckDB SQL equivalents of the queries in `skyledger.queries.ingest`."""

from __future__ import annotations

from collections.abc import Sequence

from skyledger.queries.common_sql import (
    HOURLY_TABLES,
    RAW_TABLES,
    expand_template,
    normalized,
    union,
    valid_point,
)

_HOURLY_FEEDS = {**HOURLY_TABLES, "pollen": ("grass_pollen", "birch_pollen")}
_NUMBER = "'DOUBLE', 'BIGINT', 'UBIGINT'"

_ANSWERS = """(
    SELECT *, strftime(fetched_at, '%Y-%m-%d') AS date_retrieved,
           (CASE WHEN json_valid(body) THEN body END)::JSON AS doc
    FROM (SELECT DISTINCT * FROM responses))"""


def flat_coordinates(hourly: str, measures: Sequence[str]) -> str:
    """Build a query that flattens each bronze coordinate pair into latitude and longitude columns."""
    coordinate_columns = expand_template(
        "@_coordinates[1] AS @_latitude, @_coordinates[2] AS @_longitude",
        ["station", "requested"],
    )
    return f"SELECT time, {', '.join(measures)}, {coordinate_columns}, date_retrieved, city FROM ({hourly})"


def _has_type_mismatch(path: str, allowed_types: str) -> str:
    actual_types = f"json_type(doc, '$.{path}')"
    actual_types = actual_types if "*" in path else f"[{actual_types}]"
    return f"len([t FOR t IN {actual_types} IF t NOT IN ({allowed_types}, 'NULL')]) > 0"


def _verdict(
    field_types: dict[str, str], required: list[str], array_paths: list[str]
) -> str:
    lengths = expand_template("json_array_length(doc, '$.@')", array_paths)
    return f"""
        CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT'
               OR {" OR ".join(_has_type_mismatch(*field) for field in field_types.items())} THEN 'malformed'
             WHEN {expand_template("coalesce(json_type(doc, '$.@'), 'NULL') = 'NULL'", required + array_paths, " OR ")}
             THEN 'incomplete'
             WHEN least({lengths}) <> greatest({lengths}) THEN 'ragged'
             WHEN least({lengths}) = 0 THEN 'empty' ELSE 'ok' END"""


def _hourly_verdict(measures: Sequence[str]) -> str:
    array_paths = [f"hourly.{name}" for name in ("time", *measures)]
    field_types = {
        "latitude": _NUMBER,
        "longitude": _NUMBER,
        "hourly": "'OBJECT'",
        **dict.fromkeys(array_paths, "'ARRAY'"),
    }
    field_types |= {
        "hourly.time[*]": "'VARCHAR'",
        **{f"hourly.{name}[*]": _NUMBER for name in measures},
    }
    return _verdict(field_types, ["latitude", "longitude"], array_paths)


_STATIONS_VERDICT = _verdict(
    {
        "meta": "'OBJECT'",
        "meta.generated": "'VARCHAR'",
        "data": "'ARRAY'",
        "data[*]": "'OBJECT'",
        "data[*].id": "'VARCHAR'",
        "data[*].name": "'OBJECT'",
        "data[*].name.*": "'VARCHAR'",
        "data[*].distance": _NUMBER,
    },
    ["meta.generated"],
    ["data"],
)
_VERDICTS = {feed: _hourly_verdict(names) for feed, names in _HOURLY_FEEDS.items()}
_VERDICTS["nearest_stations"] = _STATIONS_VERDICT


def _latest_responses(feed: str, condition: str = "true") -> str:
    return f"""(
        SELECT * FROM {_ANSWERS}
        WHERE feed = '{feed}' AND status < 400 AND {_VERDICTS[feed]} = 'ok' AND {condition}
        QUALIFY row_number() OVER (PARTITION BY city, latitude, longitude, date_retrieved
                                   ORDER BY fetched_at DESC, response_id DESC) = 1)"""


def bronze_rows(feed: str, condition: str = "true") -> str:
    """Build a query that parses a feed's latest valid responses matching `condition` into bronze rows."""
    if feed in _HOURLY_FEEDS:
        return f"""
            SELECT unnest(json_extract_string(doc, '$.hourly.time[*]')) AS time,
                   {expand_template("unnest(json_extract(doc, '$.hourly.@')::DOUBLE[]) AS @", _HOURLY_FEEDS[feed])},
                   json_extract(doc, ['$.latitude', '$.longitude'])::DOUBLE[] AS station_coordinates,
                   [latitude, longitude] AS requested_coordinates, date_retrieved, city
            FROM {_latest_responses(feed, condition)}"""
    return f"""
        SELECT json_extract_string(station, '$.id') AS id, json_extract_string(station, '$.name.*')[1] AS name,
               json_extract_string(station, '$.distance')::DOUBLE AS distance, generated_at,
               json_keys(station, '$.name')[1] AS name_language,
               '(' || latitude || ', ' || longitude || ')' AS query_coordinates, date_retrieved, city
        FROM (SELECT latitude, longitude, date_retrieved, city, unnest(json_extract(doc, '$.data[*]')) AS station,
                     json_extract_string(doc, '$.meta.generated') AS generated_at
              FROM {_latest_responses(feed, condition)})"""


LOADED_ANSWERS = union(
    f"""SELECT feed, city, latitude AS requested_latitude, longitude AS requested_longitude, date_retrieved,
               response_id,
               json_array_length(doc, '$.{"hourly.time" if feed in _HOURLY_FEEDS else "data"}')::BIGINT AS row_count
        FROM {_latest_responses(feed)}"""
    for feed in RAW_TABLES
)

RESOLVE_RUN_REQUESTS = f"""
    SELECT *, CASE WHEN coalesce(lookup_name, '') = '' THEN 'no_city'
                   WHEN latitude IS NULL THEN 'unknown_city'
                   WHEN NOT {valid_point()} THEN 'bad_point'
                   WHEN start_date > end_date THEN 'bad_range' ELSE 'accepted' END AS verdict
    FROM (SELECT request_id, r.city, lookup_name,
                 {expand_template("CASE WHEN has_point THEN r.@ ELSE l.@ END AS @", ["latitude", "longitude"])},
                 last_day - coalesce(lookback_window_days, 7) AS start_date, last_day AS end_date
          FROM (SELECT *, {normalized("city")} AS lookup_name, coalesce(end_date, requested_at::DATE) AS last_day,
                       latitude IS NOT NULL AND longitude IS NOT NULL AS has_point
                FROM run_requests) r
          LEFT JOIN locations l ON l.city = lookup_name)"""

EXPECTED_CALLS = f"""
    SELECT *, unnest({list(RAW_TABLES)}) AS feed FROM ({RESOLVE_RUN_REQUESTS}) WHERE verdict = 'accepted'"""

FETCH_PLANNED_CALLS = f"""
    SELECT request_id, feed, latitude, longitude,
           CASE WHEN feed IN ('forecast', 'historical') THEN 'temperature_2m,precipitation,windspeed_10m'
                WHEN feed = 'air_quality' THEN 'pm10,pm2_5,carbon_monoxide' END AS hourly,
           {expand_template("CASE WHEN feed = 'historical' THEN @ END AS @", ["start_date", "end_date"])},
           CASE WHEN feed = 'nearest_stations' THEN 50 END AS station_limit,
           CASE WHEN feed = 'nearest_stations' THEN 100000 END AS radius_m,
           coalesce(attempts, 0) AS attempts, status, length(body) AS body_chars,
           CASE WHEN attempts IS NULL THEN 'unanswered' WHEN status < 400 THEN 'fetched' ELSE 'failed' END
           AS outcome
    FROM ({EXPECTED_CALLS})
    LEFT JOIN (SELECT request_id, feed, status, body, count(*) OVER (PARTITION BY request_id, feed) AS attempts
               FROM (SELECT DISTINCT * FROM responses)
               QUALIFY row_number() OVER (PARTITION BY request_id, feed
                                          ORDER BY fetched_at DESC, response_id DESC) = 1)
    USING (request_id, feed)"""

VALIDATE_RESPONSES = f"""
    SELECT response_id, feed,
           CASE WHEN status IS NULL OR status >= 400 THEN 'http_error'
                {" ".join(f"WHEN feed = '{feed}' THEN {verdict}" for feed, verdict in _VERDICTS.items())}
                ELSE 'unknown_feed' END AS verdict
    FROM {_ANSWERS}"""

DAILY_CALL_OUTCOMES = f"""
    SELECT requested_at::DATE AS date, feed, count(*) AS requested,
           count(*) FILTER (NOT admitted) AS rejected,
           count(*) FILTER (admitted AND verdicts IS NULL) AS unanswered,
           count(*) FILTER (admitted AND verdicts = ['http_error']) AS failed,
           count(*) FILTER (admitted AND verdicts <> ['http_error'] AND 'ok' NOT IN verdicts) AS unloadable,
           count(*) FILTER (admitted AND 'ok' IN verdicts) AS delivered
    FROM (SELECT request_id, requested_at, verdict = 'accepted' AS admitted, unnest({list(RAW_TABLES)}) AS feed
          FROM ({RESOLVE_RUN_REQUESTS}) JOIN run_requests USING (request_id))
    LEFT JOIN (SELECT request_id, feed, list(DISTINCT verdict) AS verdicts
               FROM ({VALIDATE_RESPONSES}) JOIN responses USING (response_id, feed) GROUP BY ALL)
    USING (request_id, feed)
    GROUP BY 1, 2"""

LOAD_FORECAST = flat_coordinates(bronze_rows("forecast"), _HOURLY_FEEDS["forecast"])
LOAD_HISTORICAL = flat_coordinates(
    bronze_rows("historical"), _HOURLY_FEEDS["historical"]
)
LOAD_AIR_QUALITY = flat_coordinates(
    bronze_rows("air_quality"), _HOURLY_FEEDS["air_quality"]
)
LOAD_CUSTOM_FEED = flat_coordinates(bronze_rows("pollen"), _HOURLY_FEEDS["pollen"])
LOAD_NEAREST_STATIONS = bronze_rows("nearest_stations")

RESUME_STOPPED_LOAD = f"""
    SELECT feed, date_retrieved, count(DISTINCT city) AS snapshots, count(*) AS responses_used,
           sum(row_count)::BIGINT AS row_count
    FROM ({LOADED_ANSWERS}) GROUP BY feed, date_retrieved"""

_EXPECTED_KEYS = ", ".join(
    f"('{feed}', {['time', *names]})" for feed, names in _HOURLY_FEEDS.items()
)

PAYLOAD_SCHEMA_DRIFT = f"""
    WITH keyed AS (
        SELECT feed, fetched_at, expected, list_distinct(json_keys(doc, '$.hourly')) AS found
        FROM {_ANSWERS} JOIN (VALUES {_EXPECTED_KEYS}) declared(feed, expected) USING (feed)
        WHERE status < 400 AND json_type(doc, '$.hourly') = 'OBJECT')
    SELECT feed, variable, CASE WHEN list_contains(found, variable) THEN 'unexpected' ELSE 'absent' END AS change,
           count(*) AS response_count, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM (SELECT *, unnest(list_distinct(found || expected)) AS variable FROM keyed)
    WHERE list_contains(found, variable) <> list_contains(expected, variable)
    GROUP BY 1, 2, 3"""

FEED_OUTAGES = """
    WITH calls AS (
        SELECT DISTINCT response_id, request_id, feed, time_bucket(INTERVAL 5 MINUTE, fetched_at) AS slot,
                        coalesce(status >= 400, true) AS failed
        FROM responses),
    bad AS (
        SELECT feed, slot, slot - row_number() OVER (PARTITION BY feed ORDER BY slot) * INTERVAL 5 MINUTE AS run
        FROM calls GROUP BY feed, slot HAVING avg(failed::INT) >= 0.5)
    SELECT feed, min(slot) AS outage_start, max(slot) + INTERVAL 5 MINUTE AS outage_end, count(*) AS calls,
           count(*) FILTER (failed) AS failures, count(DISTINCT request_id) FILTER (failed) AS requests_hit
    FROM calls JOIN bad USING (feed, slot) GROUP BY feed, run HAVING failures >= 3"""

FETCH_AND_LAND_ANSWERS = f"""
    SELECT request_id, feed, attempt::INT AS attempt, city, latitude, longitude,
           CASE WHEN feed = 'nearest_stations' THEN 2 ELSE 1 END AS run_number, status, sha256(body) AS body_sha256
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS attempt FROM ({EXPECTED_CALLS}))
    LEFT JOIN (SELECT request_id, feed, status, body,
                      row_number() OVER (PARTITION BY request_id, feed ORDER BY fetched_at, response_id) AS attempt
               FROM (SELECT DISTINCT * FROM responses))
    USING (request_id, feed, attempt)
    QUALIFY attempt <= coalesce(min(CASE WHEN status < 400 THEN attempt END) OVER (PARTITION BY request_id, feed), 4)"""


def _recovery_outcomes(feed: str, expected_name: str, alias: str) -> str:
    aliased_measures = [
        alias if name == expected_name else name for name in HOURLY_TABLES[feed]
    ]
    return f"""
        WITH judged AS (
            SELECT *, coalesce(json_type(doc, '$.hourly.{expected_name}'), 'NULL') = 'NULL' AS lacks_it,
                   CASE WHEN status < 400 THEN {_VERDICTS[feed]} ELSE 'http_error' END AS before,
                   CASE WHEN status < 400 AND lacks_it THEN {_hourly_verdict(aliased_measures)} ELSE before END AS verdict,
                   json_extract(doc, '$.hourly.' || if(lacks_it, '{alias}', '{expected_name}')) AS series
            FROM {_ANSWERS} WHERE feed = '{feed}'),
        settled AS (
            SELECT *, CASE WHEN verdict <> 'ok' THEN 'quarantined'
                           WHEN row_number() OVER (slot ORDER BY fetched_at DESC, response_id DESC) > 1
                           THEN 'superseded'
                           WHEN bool_or(before = 'ok') OVER slot THEN 'replaced' ELSE 'added' END AS effect
            FROM judged WINDOW slot AS (PARTITION BY city, latitude, longitude, date_retrieved, verdict))
        SELECT response_id, feed, verdict, effect, len(stored) AS row_count, coalesce(list_sum(stored), 0) AS value_sum
        FROM (SELECT *, (CASE WHEN effect IN ('replaced', 'added') THEN series ELSE '[]' END)::DOUBLE[] AS stored
              FROM settled WHERE before <> 'ok')"""


RECOVER_QUARANTINED_ANSWERS = union(
    [
        _recovery_outcomes("forecast", "windspeed_10m", "wind_speed_10m"),
        _recovery_outcomes("historical", "windspeed_10m", "wind_speed_10m"),
        _recovery_outcomes("air_quality", "pm2_5", "pm25"),
    ]
)
