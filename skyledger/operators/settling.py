"""Deduplicate overlapping snapshots to the latest value per city, hour and measure.

A *version* is one snapshot's value for one hour: the mean of its usable values across all points polled for
the city. Each measure is resolved independently to its latest non-null version, so a newer null never
overwrites an older value.

Most snapshots have a single row per hour, so grouping by hour would give no map-side reduction before a shuffle.
Rows are instead pivoted into *blocks*: wide rows that hold six consecutive hours in the columns
`<measure>_0` to `<measure>_5`. Only the final result is unpivoted back to one row per hour.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import usable
from skyledger.functions.times import from_hour_number, hour_number, parse_time
from skyledger.operators.grouping import prevent_inlining
from skyledger.schemas import WEATHER_MEASURES

HOUR_KEY = ("city", "hour_start")
BLOCK_KEY = ("city", "block")

# With all six measures, longer blocks would exceed Spark's 100-column limit for whole-stage code generation.
_HOURS_PER_BLOCK = 6
_OFFSETS = range(_HOURS_PER_BLOCK)


def get_latest_hours(
    hourly: DataFrame, measures: Sequence[str] = WEATHER_MEASURES, by_city: bool = False
) -> DataFrame:
    """Return a bronze table's latest hourly values via `resolve_latest_versions`, reading only the given `measures`."""
    return resolve_latest_versions(
        build_version_blocks(hourly, measures), measures, by_city
    )


def resolve_latest_versions(
    versions: DataFrame, measures: Sequence[str], by_city: bool = False
) -> DataFrame:
    """Reduce `build_version_blocks` output to one row per city and hour, with the latest values and `snapshots` count.

    `by_city` repartitions by city, which saves a shuffle in downstream per-city windows and aggregations.
    """
    blocks = get_latest_blocks(
        versions.repartition("city") if by_city else versions, measures
    )
    hourly = explode_blocks(blocks, {name: name for name in (*measures, "snapshots")})
    return hourly.dropna("all", subset=list(measures))


def build_version_history(hourly: DataFrame, measure: str) -> DataFrame:
    """Return each version of a measure by city, hour and `retrieved` date, with its `previous` value, if any."""
    preceding_window = (
        Window.partitionBy(*BLOCK_KEY)
        .orderBy("retrieved")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = build_version_blocks(hourly, [measure]).withColumns(
        {
            f"previous_{offset}": F.last(f"{measure}_{offset}", ignorenulls=True).over(
                preceding_window
            )
            for offset in _OFFSETS
        }
    )
    return explode_blocks(
        blocks, {measure: measure, "previous": "previous"}, "retrieved"
    ).dropna(subset=measure)


def filter_usable_hours(hourly: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Keep rows with a valid timestamp and at least one usable measure.

    Returns `city`, the `hour` number, the `retrieved` date and the measures, with unusable values set to null.
    """
    return (
        hourly.filter(F.coalesce(*map(usable, measures)).isNotNull())
        .withColumn("moment", prevent_inlining(parse_time(F.col("time"))))
        .filter(F.col("moment").isNotNull())
        .select(
            "city",
            hour_number(F.col("moment")).alias("hour"),
            F.col("date_retrieved").cast("date").alias("retrieved"),
            *(usable(name).alias(name) for name in measures),
        )
    )


def build_version_blocks(hourly: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Pivot to one row per city, block and `retrieved` date, averaging over points and duplicate rows."""
    offset = F.pmod("hour", _HOURS_PER_BLOCK)
    return (
        filter_usable_hours(hourly, measures)
        .withColumns({"block": F.col("hour") - offset, "hour": offset})
        .groupBy(*BLOCK_KEY, "retrieved")
        .agg(
            *_per_hour_aggregates(
                measures, "avg({name}) FILTER (WHERE hour = {offset})"
            )
        )
    )


def get_latest_blocks(versions: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per city and block, with each hour's latest non-null measures and `snapshots` count."""
    coalesce_args = ", ".join(name + "_{offset}" for name in measures)
    return versions.groupBy(*BLOCK_KEY).agg(
        *_per_hour_aggregates(
            measures,
            "max_by({name}_{offset}, retrieved) FILTER (WHERE {name}_{offset} IS NOT NULL)",
        ),
        *_per_hour_aggregates(["snapshots"], f"count(coalesce({coalesce_args}))"),
    )


def explode_blocks(
    blocks: DataFrame, column_mapping: Mapping[str, str], *passthrough_columns: str
) -> DataFrame:
    """Unpivot blocks to one row per hour, including empty hours.

    `column_mapping` maps output column names to the column prefixes in `blocks`.
    """
    stack_args = (
        f"block + {offset}, "
        + ", ".join(f"{prefix}_{offset}" for prefix in column_mapping.values())
        for offset in _OFFSETS
    )
    stacked = F.expr(f"stack({_HOURS_PER_BLOCK}, {', '.join(stack_args)})").alias(
        "hour", *column_mapping
    )
    return blocks.select("city", *passthrough_columns, stacked).select(
        "city",
        from_hour_number(F.col("hour")).alias("hour_start"),
        *passthrough_columns,
        *column_mapping,
    )


def _per_hour_aggregates(names: Sequence[str], aggregate_template: str) -> list[Column]:
    """Expand an SQL aggregate template for every `{name}` and every `{offset}` within a block."""
    aliased_template = aggregate_template + " AS {name}_{offset}"
    return [
        F.expr(aliased_template.format(name=name, offset=offset))
        for name in names
        for offset in _OFFSETS
    ]
