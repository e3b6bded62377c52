"""Change tracking: the keys affected by a write, recorded for downstream jobs to reprocess."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import format_date, parse_day
from skyledger.lake.layout import TableSpec
from skyledger.schemas import TEXT, columns

STALE_LAYER = "stale"

_SCHEMA = columns(city=TEXT, date=TEXT, date_retrieved=TEXT)


def stale_keys_table(consumer: str) -> TableSpec:
    """Return the table spec for a consumer's unprocessed keys, stored inside the source table's directory."""
    return TableSpec(STALE_LAYER, consumer, _SCHEMA)


def extract_stale_keys(df: DataFrame) -> DataFrame:
    """Return the distinct (city, date, date_retrieved) keys of daily or hourly rows, with null for missing columns."""
    if "date" not in df.columns and "time" in df.columns:
        df = df.withColumn("date", format_date(parse_day(F.col("time"))))
    key_cols = (
        F.col(name) if name in df.columns else F.lit(None) for name in _SCHEMA.names
    )
    return (
        df.select(*(col.cast(TEXT) for col in key_cols)).toDF(*_SCHEMA.names).distinct()
    )
