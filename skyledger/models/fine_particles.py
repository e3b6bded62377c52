"""Estimate PM2.5 from other pollutants for hours and cities where it is missing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.lake import Lake, TableSpec
from skyledger.literals import create_small_df
from skyledger.schemas import DOUBLE, columns

PREDICTORS = ("pm10", "carbon_monoxide")

MODEL = TableSpec(
    "models",
    "fine_particles",
    columns(intercept=DOUBLE, **dict.fromkeys(PREDICTORS, DOUBLE)),
)


def fit(lake: Lake, hourly: DataFrame) -> None:
    """Fit a least-squares linear regression from means and covariances computed in a single pass.

    Constant or collinear predictors get the minimum-norm solution. With no training rows, the model predicts 0.
    """
    variables = [*PREDICTORS, "pm2_5"]
    means, covariances = (
        hourly.dropna(subset=variables)
        .agg(
            F.array(*map(F.avg, variables)),
            F.array(
                *(F.array(*(F.covar_pop(a, b) for b in variables)) for a in PREDICTORS)
            ),
        )
        .first()
    )
    means, covariances = (
        np.nan_to_num(np.array(moment, dtype=float)) for moment in (means, covariances)
    )
    coefficients, *_ = np.linalg.lstsq(
        covariances[:, :-1], covariances[:, -1], rcond=1e-12
    )
    intercept = means[-1] - coefficients @ means[:-1]
    lake.table(MODEL).overwrite(
        create_small_df(lake.spark, [(intercept, *coefficients)], MODEL.schema)
    )


def estimate_pm2_5(lake: Lake, hourly: DataFrame) -> DataFrame:
    """Add `estimated_pm2_5`, with negative estimates clipped to 0. It is null if any predictor is missing."""
    model = lake.table(MODEL).read().first()
    prediction = sum(
        (F.col(name) * model[name] for name in PREDICTORS), F.lit(model.intercept)
    )
    return hourly.withColumn(
        "estimated_pm2_5", F.when(prediction < 0, 0.0).otherwise(prediction)
    )
