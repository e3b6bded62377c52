"""Data profiling for any table: size, completeness and summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from skyledger.functions.measures import present
from skyledger.operators.grouping import with_global_offset

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def compute_table_size(rows: DataFrame) -> DataFrame:
    """Return one row with the row count, distinct city count (null without a `city` column) and column count."""
    has_city = "city" in rows.columns
    return rows.agg(
        F.count("*").alias("row_count"),
        (F.count_distinct("city") if has_city else F.lit(None).cast("long")).alias(
            "city_count"
        ),
        F.lit(len(rows.columns)).alias("column_count"),
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Report each column's position, data type and count of non-null, non-NaN values in a single scan."""
    profiles = []
    for position, field in enumerate(rows.schema, start=1):
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        profiles.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count(present(field.name) if is_float else F.col(field.name)).alias(
                    "present_count"
                ),
            )
        )
    return rows.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def describe(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles for each column in `measures`.

    Spark's exact `percentile` collects every distinct value in a single task. To avoid that, distinct values
    are ranked across the cluster and each quartile is interpolated between two of them.
    """
    numeric_rows = rows.select(
        *(present(name).cast("double").alias(name) for name in measures)
    )
    unpivoted = numeric_rows.unpivot([], list(measures), "measure", "value")
    value_counts = (
        unpivoted.groupBy("measure", "value")
        .agg(F.count("value").alias("copies"))
        .filter("copies > 0")
    )
    ranked = with_global_offset(value_counts, ["measure", "value"], weight="copies")
    value = F.col("value")
    frequency = F.col("copies")
    count = F.col("value_count")
    totals = ranked.groupBy("measure").agg(
        F.min("rows_before").alias("first_rank"),
        F.sum(frequency).alias("value_count"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
    )

    def value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("rows_before") - F.col("first_rank") <= rank, value))

    def quantile(fraction: float) -> Column:
        rank = (count - 1) * fraction
        lower = value_at(F.floor(rank))
        upper = value_at(F.ceil(rank))
        return lower + (upper - lower) * (rank - F.floor(rank))

    # The totals have only one row per measure, so they are safe to broadcast.
    statistics = (
        ranked.join(F.broadcast(totals), "measure")
        .groupBy("measure", "value_count", "mean")
        .agg(
            F.sqrt(
                F.try_divide(F.sum((value - F.col("mean")) ** 2 * frequency), count - 1)
            ).alias("std"),
            F.min(value).alias("min_value"),
            *(quantile(fraction).alias(name) for name, fraction in QUARTILES.items()),
            F.max(value).alias("max_value"),
        )
    )
    measure_names = unpivoted.sparkSession.tvf.explode(F.lit(list(measures))).toDF(
        "measure"
    )
    return measure_names.join(statistics, "measure", "left").fillna(0, ["value_count"])


def reconcile_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare `row_count` per `table_name` between two DataFrames and report whether all counts match."""
    counts = (
        before.withColumnRenamed("row_count", "rows_before")
        .join(after.withColumnRenamed("row_count", "rows_after"), "table_name", "full")
        .fillna(0, ["rows_before", "rows_after"])
    )
    is_identical = F.col("rows_before") == F.col("rows_after")
    return counts.select(
        "table_name",
        "rows_before",
        "rows_after",
        F.when(is_identical, "IDENTICAL").otherwise("CHANGED").alias("status"),
        F.bool_and(is_identical).over(Window.partitionBy()).alias("all_identical"),
    )
