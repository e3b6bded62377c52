"""Correct temperature forecasts for per-city bias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.lake import Lake, TableSpec
from skyledger.literals import create_small_df
from skyledger.schemas import DOUBLE, TEXT, columns
from skyledger.scratch import materialize

# The row with a null city stores the global bias, used as the fallback for cities unseen in training.
MODEL = TableSpec(
    "models", "temperature_bias", columns(city=TEXT, bias=DOUBLE), key=["city"]
)


def fit(lake: Lake, pairs: DataFrame) -> None:
    """Estimate each city's mean error from forecast-observation pairs, with shrinkage toward the global mean.

    Errors within a snapshot are correlated, so a city's effective sample size is its snapshot count. The amount
    of shrinkage depends on the between-city variance relative to the within-city variance across snapshots.
    """
    error = F.col("error")
    pair_count = F.col("pair_count")
    mean_error = F.sum(error * pair_count) / F.sum(pair_count)
    city_errors = materialize(
        pairs.dropna(subset=["forecast_temp", "observed_temp"])
        .groupBy("city", "date_retrieved")
        .agg(
            F.avg(F.col("forecast_temp") - F.col("observed_temp")).alias("error"),
            F.count("*").alias("pair_count"),
        )
        .groupBy("city")
        .agg(
            mean_error.alias("error"),
            F.sum(pair_count).alias("pair_count"),
            F.count("*").alias("snapshots"),
            F.var_samp(error).alias("noise"),
        ),
        "city-errors",
    )
    global_bias, within_var, raw_between_var = (
        value or 0.0
        for value in city_errors.agg(
            mean_error,
            F.avg("noise"),
            F.var_samp(error) - F.avg("noise") * F.avg(1 / F.col("snapshots")),
        ).first()
    )
    between_var = max(raw_between_var, 0.0)
    city_weight = (
        between_var / (between_var + within_var / F.col("snapshots"))
        if within_var
        else F.lit(1.0)
    )
    city_biases = city_errors.select(
        "city", (global_bias + city_weight * (error - global_bias)).alias("bias")
    )
    fallback = create_small_df(lake.spark, [(None, global_bias)], MODEL.schema)
    lake.table(MODEL).overwrite(city_biases.unionByName(fallback))


def correct_bias(lake: Lake, forecasts: DataFrame) -> DataFrame:
    """Add `corrected_temp`. Requires the `city` and `forecast_temp` columns."""
    model = lake.table(MODEL).read()
    global_bias = model.filter(F.col("city").isNull()).first().bias
    corrected = F.col("forecast_temp") - F.coalesce("bias", F.lit(global_bias))
    return forecasts.join(model, "city", "left").select(
        *forecasts.columns, corrected.alias("corrected_temp")
    )
