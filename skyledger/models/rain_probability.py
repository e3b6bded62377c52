"""Calibrate forecast precipitation amounts into hourly rain probabilities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.lake import Lake, TableSpec
from skyledger.schemas import DOUBLE, INT, columns

# Band 0 is a dry forecast; the precipitation amount roughly doubles with each subsequent band.
NUM_BANDS = 8
# Longer lead times are capped at the last lead day.
NUM_LEAD_DAYS = 16
# Prior strength: the sample size in hours at which a group's own rain rate and its prior have equal weight.
PRIOR_HOURS = 50

MODEL = TableSpec(
    "models",
    "rain_probability",
    columns(band=INT, lead=INT, probability=DOUBLE),
    ["band", "lead"],
)


def fit(lake: Lake, pairs: DataFrame) -> None:
    """Estimate the fraction of wet hours per precipitation band and lead day from forecast-observation pairs.

    Sparse groups are smoothed toward their band's rate, and sparse bands toward the rate for all wet or all dry
    forecasts.
    """
    counts = (
        _bucketize_forecasts(
            pairs.dropna(subset=["forecast_precipitation", "observed_precipitation"])
        )
        .groupBy("band", "lead")
        .agg(
            F.count("*").alias("hours"),
            F.count_if(F.col("observed_precipitation") > 0).alias("wet"),
        )
    )
    groups = lake.spark.range(NUM_BANDS).select(
        F.col("id").cast(INT).alias("band"),
        F.explode(F.sequence(F.lit(0), F.lit(NUM_LEAD_DAYS - 1))).alias("lead"),
    )

    def smooth_rate(prior: Column, wet_hours: Column, total_hours: Column) -> Column:
        return (wet_hours + prior * PRIOR_HOURS) / (total_hours + PRIOR_HOURS)

    wet_dry_window = Window.partitionBy(F.col("band") > 0)
    band_window = Window.partitionBy("band")
    base_rate = F.coalesce(
        F.try_divide(
            F.sum("wet").over(wet_dry_window), F.sum("hours").over(wet_dry_window)
        ),
        F.lit(0.5),
    )
    band_rate = smooth_rate(
        base_rate, F.sum("wet").over(band_window), F.sum("hours").over(band_window)
    )
    group_rate = smooth_rate(band_rate, F.col("wet"), F.col("hours"))
    group_counts = groups.join(counts, ["band", "lead"], "left").fillna(0)
    lake.table(MODEL).overwrite(
        group_counts.select("band", "lead", group_rate.alias("probability"))
    )


def predict(lake: Lake, forecasts: DataFrame) -> DataFrame:
    """Add the rain `probability`. Requires the `forecast_precipitation` and `lead_days` columns."""
    # Safe to broadcast: the model has exactly NUM_BANDS * NUM_LEAD_DAYS rows.
    model = F.broadcast(lake.table(MODEL).read())
    return (
        _bucketize_forecasts(forecasts)
        .join(model, ["band", "lead"], "left")
        .select(*forecasts.columns, "probability")
    )


def _bucketize_forecasts(forecasts: DataFrame) -> DataFrame:
    amount = F.col("forecast_precipitation")
    wet_band = F.least(F.floor(F.log2(amount * 5 + 1)) + 1, F.lit(NUM_BANDS - 1))
    band = F.when(amount > 0, wet_band).when(amount == 0, 0).cast(INT)
    return forecasts.withColumns(
        {"band": band, "lead": F.least("lead_days", F.lit(NUM_LEAD_DAYS - 1))}
    )
