"""Inputs for the built-in queries: a directory with one `<name>.parquet` file or subdirectory per dataset.

The directory may also be a lake root, in which case missing extracts fall back to the lake's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.files import HadoopFileSystem
from skyledger.lake import Lake
from skyledger.lake.tables import BRONZE, LANDED_RESPONSES

_TABLE_SPECS_BY_NAME = {spec.name: spec for spec in (*BRONZE, LANDED_RESPONSES)}

DATASET_SCHEMAS = {
    "locations": schemas.LOCATIONS,
    "run_requests": schemas.RUN_REQUESTS,
    "historical_reload": schemas.HOURLY_WEATHER,
    "responses": schemas.RESPONSES,
    **{spec.name: spec.schema for spec in BRONZE},
}


def get_extract_path(data_dir: str, name: str) -> str:
    """Return the expected path of a dataset's extract."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_extract(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether `data_dir` contains an extract of the dataset."""
    path = get_extract_path(data_dir, name)
    return HadoopFileSystem(spark, path).exists(path)


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    if name in _TABLE_SPECS_BY_NAME and not has_extract(spark, data_dir, name):
        return (
            Lake(spark, data_dir)
            .table(_TABLE_SPECS_BY_NAME[name])
            .read()
            .select(*DATASET_SCHEMAS[name].names)
        )
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        get_extract_path(data_dir, name)
    )
