"""DuckDB SQL equivalents of the queries in `skyledger.queries.stored`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import StructField

from skyledger.lake import TableSpec, tables
from skyledger.queries import daily_sql
from skyledger.queries.common_sql import (
    AIR_COLUMNS,
    HOUR_START,
    HOURLY_TABLES,
    RAW_TABLES,
    WEATHER_COLUMNS,
    expand_template,
    normalized,
    present,
    union,
    plausible_or_null,
    valid_pair,
)
from skyledger.queries.daily_sql import (
    daily_air,
    daily_weather,
    hour_profile,
    latest_cells,
    scored_forecast,
)
from skyledger.queries.ingest_sql import (
    RESOLVE_RUN_REQUESTS,
    bronze_rows,
    flat_coordinates,
)
from skyledger.schemas import DOUBLE

_SNAPSHOT = "date_retrieved, city"
_IS_ACCEPTED = f"request_id IN (SELECT request_id FROM ({RESOLVE_RUN_REQUESTS}) WHERE verdict = 'accepted')"

_SILVER = {
    "weather_summary": latest_cells(daily_sql.WEATHER_SUMMARY),
    "weather_forecast": latest_cells(daily_sql.WEATHER_FORECAST),
    "air_quality_daily": latest_cells(daily_sql.AIR_QUALITY_DAILY),
    "hourly_historical_analysis": daily_sql.HOURLY_HISTORICAL_ANALYSIS,
}


def _upserted(stored: str, batch: str, key: str) -> str:
    return f"""
        WITH batch AS MATERIALIZED ({batch})
        SELECT * FROM batch UNION ALL SELECT * FROM ({stored}) ANTI JOIN batch USING ({key})"""


def _after_load(table: str) -> str:
    return (
        f"({_upserted(f'FROM {table}', bronze_rows(table, _IS_ACCEPTED), _SNAPSHOT)})"
    )


def _snapshot_origins(table: str, measure: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, {_SNAPSHOT}, count(*) AS row_count,
               coalesce(sum({present(measure)}), 0) AS value_sum,
               CASE WHEN loaded IS NULL THEN 'kept' WHEN existed THEN 'replaced' ELSE 'added' END AS origin
        FROM {_after_load(table)}
        LEFT JOIN (SELECT DISTINCT {_SNAPSHOT}, true AS existed FROM {table}) USING ({_SNAPSHOT})
        LEFT JOIN (SELECT DISTINCT {_SNAPSHOT}, true AS loaded FROM ({bronze_rows(table, _IS_ACCEPTED)}))
        USING ({_SNAPSHOT})
        GROUP BY ALL"""


def _table_size(layer: str, table: str, query: str) -> str:
    return f"""
        SELECT '{layer}' AS layer, '{table}' AS table_name, count(*) AS row_count,
               count(DISTINCT city) AS city_count,
               (SELECT count(*) FROM (DESCRIBE {query}))::INT AS column_count
        FROM ({query})"""


def _invalid_rows(table: str, measures: Sequence[str]) -> str:
    out_of_range = " OR ".join(
        f"{present(name)} IS DISTINCT FROM {plausible_or_null(name)}"
        for name in measures
    )
    return f"""
        SELECT '{table}' AS table_name, city, date_retrieved, time,
               CASE WHEN {HOUR_START} IS NULL THEN 'bad_time'
                    WHEN NOT {valid_pair("station_coordinates")} THEN 'bad_point'
                    WHEN {out_of_range} THEN 'out_of_range' END AS reason
        FROM {table} WHERE reason IS NOT NULL"""


_RELOADED = _upserted("FROM historical", "FROM historical_reload", _SNAPSHOT)

RUN_BRONZE_LOAD = union(
    _snapshot_origins(
        table, HOURLY_TABLES[table][0] if table in HOURLY_TABLES else "distance"
    )
    for table in RAW_TABLES
)

RUN_SILVER_REFRESH = union(
    f"""SELECT '{table}' AS table_name, city, count(*) AS row_count,
               avg({"aqi_simplified" if table == "air_quality_daily" else "temp_avg"}) AS mean_value
        FROM ({query}) GROUP BY city""" for table, query in _SILVER.items()
)

_BEFORE_NEWEST = (
    "(FROM {} WHERE date_retrieved < (SELECT max(date_retrieved) FROM forecast))"
)

RUN_GOLD_REFRESH = f"""
    SELECT gold.*, previous.city IS NULL AS is_new
    FROM ({daily_sql.FORECAST_COMBINED}) gold
    LEFT JOIN ({scored_forecast(_BEFORE_NEWEST.format("forecast"), _BEFORE_NEWEST.format("air_quality"))}) previous
    USING (date, city)"""

RUN_ALL_LAYERS = scored_forecast(_after_load("forecast"), _after_load("air_quality"))

RERUN_RECONCILIATION = union(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) AS rows_after, 'IDENTICAL' AS status,
               true AS all_identical
        FROM ({query})"""
    for table, query in {
        "bronze_historical": _after_load("historical"),
        "silver_weather_summary": latest_cells(
            daily_weather(_after_load("historical"))
        ),
        "silver_air_quality": latest_cells(daily_air(_after_load("air_quality"))),
        "gold_forecast_combined": RUN_ALL_LAYERS,
    }.items()
)

TABLE_STATS = union(
    [
        *(
            _table_size("bronze", table, f"SELECT * FROM {table}")
            for table in RAW_TABLES
        ),
        *(_table_size("silver", table, query) for table, query in _SILVER.items()),
        _table_size("gold", "forecast_combined", daily_sql.FORECAST_COMBINED),
    ]
)

UPSERT_WEATHER_SUMMARY = _upserted(
    _SILVER["weather_summary"],
    latest_cells(daily_weather("historical_reload")),
    "date, city",
)

OVERWRITE_SNAPSHOTS = flat_coordinates(_RELOADED, WEATHER_COLUMNS)

DELETE_INSERT_CITIES = flat_coordinates(
    _upserted("FROM historical", "FROM historical_reload", "city"), WEATHER_COLUMNS
)

READ_SELECTED_CITIES = flat_coordinates(
    "FROM air_quality SEMI JOIN run_requests USING (city)", AIR_COLUMNS
)

REFRESH_CHANGED_CITIES = _upserted(
    f"SELECT *, false AS refreshed FROM ({daily_sql.HOURLY_HISTORICAL_ANALYSIS})",
    f"""SELECT *, true AS refreshed
        FROM ({hour_profile(f"({_RELOADED})")}) SEMI JOIN historical_reload USING (city)""",
    "hour, city",
)

REFRESH_CHANGED_DAYS = _upserted(
    _SILVER["weather_summary"],
    latest_cells(daily_weather(_after_load("historical"))),
    "date, city",
)

_COMPARED = ["temp_avg", "total_precipitation"]

SUMMARY_VERSION_DIFF = f"""
    SELECT date, city, geohash,
           CASE WHEN old.city IS NULL THEN 'added' WHEN new.city IS NULL THEN 'removed' ELSE 'changed' END AS change,
           {expand_template("old.@ AS old_@, new.@ AS new_@", _COMPARED)}
    FROM ({daily_sql.WEATHER_SUMMARY}) old
    FULL JOIN ({daily_weather(f"({_RELOADED})")}) new USING (date, city, geohash)
    WHERE {expand_template("(old.@ IS NULL) <> (new.@ IS NULL) OR abs(old.@ - new.@) > 1e-6", _COMPARED, " OR ")}"""

CUSTOM_TRANSFORM_DEGREE_DAYS = f"""
    SELECT *, {expand_template("sum(@_degrees) OVER year_so_far AS @_to_date", ["heating", "cooling"])}
    FROM (SELECT date, city, CASE WHEN 18 - temp_avg >= 1e-9 THEN 18 - temp_avg ELSE 0 END AS heating_degrees,
                 CASE WHEN temp_avg - 18 >= 1e-9 THEN temp_avg - 18 ELSE 0 END AS cooling_degrees
          FROM ({_SILVER["weather_summary"]}) WHERE temp_avg IS NOT NULL)
    WINDOW year_so_far AS (PARTITION BY city, year(date::DATE) ORDER BY date)"""

MERGE_CITY_SPELLINGS = f"""
    SELECT *, count(*) OVER (PARTITION BY canonical_city) AS spellings,
           canonical_city IN (SELECT city FROM locations) AS in_catalogue
    FROM (SELECT city, {normalized("city")} AS canonical_city, count(*) AS row_count
          FROM ({expand_template("SELECT city FROM @", RAW_TABLES, " UNION ALL ")}) GROUP BY city)"""

ARCHIVE_OLD_SNAPSHOTS = """
    SELECT date_retrieved, city,
           CASE WHEN date_retrieved::DATE > max(date_retrieved::DATE) OVER () - 14
                  OR date_retrieved = max(date_retrieved) OVER (PARTITION BY city)
                THEN 'live' ELSE 'archive' END AS tier,
           count(*) AS row_count
    FROM forecast GROUP BY date_retrieved, city"""

QUARANTINE_BAD_HOURS = union(
    _invalid_rows(table, measures) for table, measures in HOURLY_TABLES.items()
)


def _repair_findings(spec: TableSpec, stored: str, expected: str) -> str:
    def build_mismatch_condition(field: StructField) -> str:
        is_distinct = f"s.{field.name} IS DISTINCT FROM d.{field.name}"
        exceeds_tolerance = f"abs(s.{field.name} - d.{field.name}) > 1e-6"
        return (
            f"coalesce({exceeds_tolerance}, {is_distinct})"
            if field.dataType == DOUBLE
            else is_distinct
        )

    mismatch_conditions = (
        build_mismatch_condition(field)
        for field in spec.schema
        if field.name not in ("latitude", "longitude")
    )
    return f"""
        SELECT '{spec.name}' AS table_name, city, {"date" if "date" in spec.key else "printf('%02d', hour)"} AS period,
               CASE WHEN s.city IS NULL THEN 'missing' WHEN d.city IS NULL THEN 'orphaned'
                    WHEN {" OR ".join(mismatch_conditions)} THEN 'stale' END AS finding
        FROM ({stored}) s FULL JOIN ({expected}) d USING ({", ".join(spec.key)}) WHERE finding IS NOT NULL"""


def _with_normalized_city(query: str) -> str:
    return f"(SELECT * REPLACE ({normalized('city')} AS city) FROM ({query}))"


_DUE = {
    "weather_summary": latest_cells(daily_weather(_with_normalized_city(_RELOADED))),
    "weather_forecast": latest_cells(
        daily_weather(_with_normalized_city("FROM forecast"))
    ),
    "air_quality_daily": latest_cells(
        daily_air(_with_normalized_city("FROM air_quality"))
    ),
    "hourly_historical_analysis": hour_profile(_with_normalized_city(_RELOADED)),
    "forecast_combined": scored_forecast(
        _with_normalized_city("FROM forecast"),
        _with_normalized_city("FROM air_quality"),
    ),
}

REPAIR_DERIVED_LAYERS = union(
    _repair_findings(
        spec, _SILVER.get(spec.name, daily_sql.FORECAST_COMBINED), _DUE[spec.name]
    )
    for spec in (*tables.SILVER, tables.FORECAST_COMBINED)
)
