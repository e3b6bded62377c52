"""Approximate statistics over all hourly data using mergeable sketches, scanning once and shuffling only sketches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import usable
from skyledger.functions.times import parse_day
from skyledger.schemas import get_measure_columns

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Quantiles have a relative rank error of at most 1 / _ACCURACY.
_ACCURACY = 1000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# Number of evenly spaced quantiles used to compare distributions.
_CURVE_POINTS = 200


def compute_city_quantiles(hourly: DataFrame) -> DataFrame:
    """Compute the exact count and maximum and the approximate `QUANTILES` of usable values per city and measure."""

    def build_aggregates(value: Column) -> list[Column]:
        estimates = F.percentile_approx(value, list(QUANTILES.values()), _ACCURACY)
        return [
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
            F.max(value).alias("max_value"),
        ]

    return _aggregate_per_measure(hourly, "city", build_aggregates)


def distinct_coverage(hourly: DataFrame) -> DataFrame:
    """Count rows and estimate distinct cities and city-hours per retrieval date, per month and overall (`all`)."""
    hashed_keys = {
        "cities": F.xxhash64("city"),
        "city_hours": F.xxhash64("city", "time"),
    }
    daily_sketches = (
        hourly.filter(parse_day(F.col("time")).isNotNull())
        .groupBy("date_retrieved")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(value, _REGISTER_BITS).alias(name)
                for name, value in hashed_keys.items()
            ),
        )
    )
    periods = F.array(
        "date_retrieved", F.substring("date_retrieved", 1, 7), F.lit("all")
    )
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in hashed_keys
            ),
        )
    )


def distribution_drift(hourly: DataFrame) -> DataFrame:
    """Compute each measure's distribution drift since the previous retrieval date.

    `drift` is the Kolmogorov-Smirnov distance between the two days' quantile curves, which is within
    0.007 of the exact distance between the underlying values.
    """
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / _CURVE_POINTS}D' for i in range(_CURVE_POINTS))})"
    )
    curves = _aggregate_per_measure(
        hourly,
        "date_retrieved",
        lambda value: [
            F.percentile_approx(value, probabilities, _ACCURACY).alias("curve")
        ],
    )
    measure_window = Window.partitionBy("measure").orderBy("date_retrieved")
    curve_pairs = curves.select(
        "measure",
        "date_retrieved",
        F.lag("date_retrieved").over(measure_window).alias("previous_retrieved"),
        "value_count",
        F.lag("value_count").over(measure_window).alias("previous_count"),
        F.concat("curve", F.lag("curve").over(measure_window)).alias("curves"),
    )
    # A running sum over the sorted quantiles (+1 current day, -1 previous day) gives the unnormalised CDF difference.
    sign = F.when(F.col("pos") < _CURVE_POINTS, 1).otherwise(-1)
    cdf_diff = F.sum(sign).over(
        Window.partitionBy("measure", "date_retrieved").orderBy("col")
    )
    group_columns = curve_pairs.drop("curves").columns
    return (
        curve_pairs.select(*group_columns, F.posexplode("curves"))
        .withColumn("lead", cdf_diff)
        .groupBy(*group_columns)
        .agg((F.max(F.abs("lead")) / _CURVE_POINTS).alias("drift"))
    )


def _aggregate_per_measure(
    hourly: DataFrame, key: str, build_aggregates: Callable[[Column], Sequence[Column]]
) -> DataFrame:
    """Return one row per key and measure with usable values. Measures are unpivoted only after aggregation."""
    summaries = (
        F.struct(
            F.lit(name).alias("measure"),
            F.count(usable(name)).alias("value_count"),
            *build_aggregates(usable(name)),
        )
        for name in get_measure_columns(hourly.schema)
    )
    return (
        hourly.groupBy(key)
        .agg(F.array(*summaries).alias("summaries"))
        .select(key, F.inline("summaries"))
        .filter(F.col("value_count") > 0)
    )
