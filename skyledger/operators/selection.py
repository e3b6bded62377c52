"""City filters and column projections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import unpack_point
from skyledger.literals import create_small_df
from skyledger.operators.joins import semi_join
from skyledger.schemas import COORDINATE_PAIR, TEXT, columns

Cities = str | Sequence[str] | DataFrame | None


def is_all_cities(cities: Cities) -> bool:
    """Return whether `cities` is `None` or `""`, meaning no filter. An empty list instead selects no cities."""
    return cities is None or (isinstance(cities, str) and not cities)


def build_city_table(
    spark: SparkSession, cities: str | Sequence[str] | DataFrame
) -> DataFrame:
    """Return the given cities as a DataFrame with a single `city` column."""
    if isinstance(cities, DataFrame):
        return cities.select("city")
    return create_small_df(
        spark, zip([cities] if isinstance(cities, str) else cities), columns(city=TEXT)
    )


def select_cities(df: DataFrame, cities: Cities) -> DataFrame:
    """Filter by a city name, a list of names or a DataFrame with a `city` column. `None` or `""` keeps all rows.

    Names must match exactly. A list is pushed down to the Parquet scan; a DataFrame may be of any size.
    """
    if is_all_cities(cities):
        return df
    if isinstance(cities, DataFrame):
        return semi_join(df, cities.select("city"))
    return df.filter(
        F.col("city").isin([cities] if isinstance(cities, str) else list(cities))
    )


def with_flat_coordinates(df: DataFrame) -> DataFrame:
    """Flatten each bronze coordinate pair into latitude and longitude columns, for tools that cannot read arrays."""
    flat_columns = []
    for name in df.columns:
        if df.schema[name].dataType == COORDINATE_PAIR:
            prefix = name.removesuffix("_coordinates")
            latitude, longitude = unpack_point(F.col(name))
            flat_columns += [
                latitude.alias(f"{prefix}_latitude"),
                longitude.alias(f"{prefix}_longitude"),
            ]
        else:
            flat_columns.append(F.col(name))
    return df.select(*flat_columns)
