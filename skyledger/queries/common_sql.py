"""DuckDB SQL fragments shared across queries."""

from __future__ import annotations

from collections.abc import Iterable

WEATHER_COLUMNS = ("temperature_2m", "precipitation", "windspeed_10m")
AIR_COLUMNS = ("pm10", "pm2_5", "carbon_monoxide")
HOURLY_TABLES = {
    "forecast": WEATHER_COLUMNS,
    "historical": WEATHER_COLUMNS,
    "air_quality": AIR_COLUMNS,
}
RAW_TABLES = (*HOURLY_TABLES, "nearest_stations")

HOUR_START = """
    CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]')
         THEN date_trunc('hour', try_strptime(time, '%Y-%m-%dT%H:%M')) END"""


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for each `@`, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def union(statements: Iterable[str]) -> str:
    """Combine the statements with UNION ALL."""
    return " UNION ALL ".join(f"({statement})" for statement in statements)


def valid_time_rows(table: str) -> str:
    """Build a subquery that keeps rows with a valid `time` and adds `hour_start`."""
    return f"(SELECT * FROM (SELECT *, {HOUR_START} AS hour_start FROM {table}) WHERE hour_start IS NOT NULL)"


def present(column: str) -> str:
    """Build an expression that converts NaN to null."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def in_range(column: str, low: float, high: float) -> str:
    """Build a range predicate that rejects NaN even when DuckDB evaluates the range from Parquet statistics."""
    return f"({column} BETWEEN {low} AND {high} AND NOT isnan({column}))"


def plausible_or_null(column: str) -> str:
    """Build an expression that replaces physically implausible values with null."""
    low, high = (-90, 60) if column == "temperature_2m" else (0, 9000)
    return f"CASE WHEN {in_range(column, low, high)} THEN {column} END"


def valid_point(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """Build a predicate that checks latitude and longitude bounds and never evaluates to null."""
    return f"coalesce({in_range(latitude, -90, 90)} AND {in_range(longitude, -180, 180)}, false)"


def valid_pair(coordinates: str) -> str:
    """Build the `valid_point` predicate for a `[latitude, longitude]` array."""
    return valid_point(f"{coordinates}[1]", f"{coordinates}[2]")


def normalized(name: str) -> str:
    """Build an expression that lowercases a name and trims leading and trailing whitespace."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"lower(regexp_replace({name}, '^{whitespace}|{whitespace}$', '', 'g'))"


def geohash(latitude: str, longitude: str) -> str:
    """Build a 7-character geohash expression by interleaving longitude and latitude bits, five per character."""
    lon_bits = (
        f"(least(floor({longitude} / (360e0 / 262144)), 131071)::BIGINT + 131072)"
    )
    lat_bits = f"(least(floor({latitude} / (180e0 / 131072)), 65535)::BIGINT + 65536)"
    bit = f"(CASE WHEN i & 1 = 0 THEN {lon_bits} >> (17 - i // 2) ELSE {lat_bits} >> (16 - i // 2) END & 1)"
    digit = (
        f"list_sum([{bit} << (5 * c + 4 - i) FOR i IN range(5 * c, 5 * c + 5)])::INT"
    )
    return f"array_to_string(['0123456789bcdefghjkmnpqrstuvwxyz'[{digit} + 1] FOR c IN range(7)], '')"


def great_circle_metres(left: str, right: str) -> str:
    """Build an expression for the haversine distance in metres between the coordinates of two table aliases."""
    return f"""2 * 6371000e0 * asin(sqrt(least(1, pow(sin(radians({right}.latitude - {left}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
        * pow(sin(radians({right}.longitude - {left}.longitude) / 2), 2))))"""


def simplified_aqi(pm2_5: str) -> str:
    """Build the simplified AQI expression: mean PM2.5 as a percentage of its limit, capped at 100."""
    return f"CASE WHEN {pm2_5} IS NOT NULL THEN least({pm2_5} / 25 * 100, 100) END"


CATALOGUE = f"(SELECT * FROM locations WHERE {valid_point()})"

HEALTH_ALERT = """
    CASE WHEN aqi_simplified >= 75 - 1e-9 THEN 'HIGH_ALERT'
         WHEN aqi_simplified >= 50 - 1e-9 AND (temp_avg > 30 + 1e-9 OR temp_avg < 10 - 1e-9)
         THEN 'MODERATE_ALERT'
         WHEN aqi_simplified >= 50 - 1e-9 OR temp_avg > 35 + 1e-9 OR temp_avg < 5 - 1e-9 THEN 'LOW_ALERT'
         ELSE 'GOOD' END"""

ALLERGY_RISK = """
    CASE WHEN pm10_avg > 50 + 1e-9 AND avg_windspeed > 20 + 1e-9 THEN 'HIGH'
         WHEN pm2_5_avg > 15 + 1e-9 OR (pm10_avg > 30 + 1e-9 AND avg_windspeed > 10 + 1e-9) THEN 'MODERATE'
         ELSE 'LOW' END"""

OUTDOOR_SCORE = """
    CASE WHEN aqi_simplified IS NOT NULL THEN greatest(0, least(100, floor(1e-9 + 100 - aqi_simplified / 2
        - CASE WHEN temp_avg > 30 + 1e-9 THEN 2 * (temp_avg - 30) ELSE 0 END
        - CASE WHEN temp_avg < 15 - 1e-9 THEN 1.5e0 * (15 - temp_avg) ELSE 0 END
        - CASE WHEN total_precipitation > 1e-9 THEN least(20, 10 * total_precipitation) ELSE 0 END
        - CASE WHEN avg_windspeed > 30 + 1e-9 THEN avg_windspeed - 30 ELSE 0 END)))::BIGINT END"""

SCORES = f"{HEALTH_ALERT} AS health_alert, {ALLERGY_RISK} AS allergy_risk, {OUTDOOR_SCORE} AS outdoor_score"
