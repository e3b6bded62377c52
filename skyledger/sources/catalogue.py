"""The built-in city catalogue. Jobs that need a catalogue accept any table with the same three columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.literals import create_small_df

# Argentine cities with their latitude and longitude.
CITY_COORDINATES = (
    ("buenos_aires", -34.611778, -58.417309),
    ("cordoba", -31.413500, -64.181056),
    ("rosario", -32.944242, -60.639321),
    ("mendoza", -32.889458, -68.827171),
    ("san_miguel_de_tucuman", -26.808285, -65.209747),
    ("salta", -24.782127, -65.411596),
    ("santa_fe", -31.624176, -60.699889),
    ("san_juan", -31.537450, -68.536850),
    ("resistencia", -27.451233, -58.983890),
    ("corrientes", -27.469770, -58.834413),
    ("posadas", -27.367030, -55.896240),
    ("bahia_blanca", -38.718430, -62.265610),
    ("mar_del_plata", -38.002297, -57.557543),
    ("neuquen", -38.951650, -68.059053),
)

# Cities to fetch when a run does not specify any.
DEFAULT_CITIES = ("buenos_aires", "rosario", "cordoba")


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return `CITY_COORDINATES` as a DataFrame with the `schemas.LOCATIONS` schema."""
    return create_small_df(spark, CITY_COORDINATES, schemas.LOCATIONS)
