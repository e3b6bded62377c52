"""Builders for small test datasets as dictionaries, DataFrames and Parquet files."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.schemas import AIR_MEASURES, WEATHER_MEASURES
from skyledger.sources.datasets import DATASET_SCHEMAS

NAN = float("nan")
BASE_TIME = datetime(2025, 12, 1)
REQUESTED_POINT = (-34.611778, -58.417309)
GRID_POINT = (-34.625, -58.375)


def make_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema: StructType | str):
    """Create a DataFrame from tuples or dictionaries. Missing dictionary keys become nulls."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, struct_type), struct_type)


def write_parquet(path: Path, rows, schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_extracts(folder: Path, **datasets) -> str:
    """Write every dataset to `folder` and return its path. Omitted datasets are written with no rows."""
    for name, schema in DATASET_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", datasets.get(name, []), schema)
    return str(folder)


def format_hour(hour: int, start: datetime = BASE_TIME) -> str:
    return (start + timedelta(hours=hour)).strftime("%Y-%m-%dT%H:%M")


def make_hourly_row(
    time: int | str | None,
    city="a",
    retrieved="2025-12-01",
    point=GRID_POINT,
    **measures,
) -> dict:
    """Build a bronze row. An integer `time` is an offset in hours from `BASE_TIME`."""
    return {
        "time": format_hour(time) if isinstance(time, int) else time,
        "station_coordinates": list(point),
        "requested_coordinates": list(REQUESTED_POINT),
        "date_retrieved": retrieved,
        "city": city,
        **measures,
    }


def make_response_body(
    feed: str, values=(1.0, 2.0), start: datetime = BASE_TIME
) -> str:
    """Build a valid JSON response body with one row per value."""
    if feed == "nearest_stations":
        names = {"es": "Puerto Norte", "en": "North Port"}
        data = [
            {"id": f"0{index}", "name": names, "distance": value}
            for index, value in enumerate(values)
        ]
        return json.dumps({"meta": {"generated": str(start)}, "data": data})
    measures = {
        "air_quality": AIR_MEASURES,
        "pollen": ("grass_pollen", "birch_pollen"),
    }.get(feed, WEATHER_MEASURES)
    hourly = {
        "time": [format_hour(hour, start) for hour in range(len(values))],
        **dict.fromkeys(measures, values),
    }
    return json.dumps(
        {"latitude": GRID_POINT[0], "longitude": GRID_POINT[1], "hourly": hourly}
    )


def make_response(
    response_id: int, feed="forecast", values=(1.0, 2.0), minute=0, **overrides
) -> dict:
    """Build a successful response fetched `minute` minutes after `BASE_TIME`."""
    return {
        "response_id": response_id,
        "request_id": 1,
        "feed": feed,
        "city": "a",
        "latitude": REQUESTED_POINT[0],
        "longitude": REQUESTED_POINT[1],
        "fetched_at": BASE_TIME + timedelta(minutes=minute),
        "status": 200,
        "body": make_response_body(feed, values),
        **overrides,
    }
