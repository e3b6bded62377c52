"""Rank snapshots by how far they deviate from their table's baseline.

Snapshot features are independent of snapshot size. The model stores each feature's median and spread, both of
which are robust to outliers in the training data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import is_valid_point, unpack_point
from skyledger.functions.measures import is_out_of_range, present, usable
from skyledger.functions.times import hour_number
from skyledger.lake import Lake, TableSpec
from skyledger.operators.grouping import union_all, with_global_offset
from skyledger.operators.quality import audit_snapshots
from skyledger.schemas import DOUBLE, SNAPSHOT_KEY, TEXT, columns, get_measure_columns

MODEL = TableSpec(
    "models",
    "usual_snapshots",
    columns(table_name=TEXT, feature=TEXT, usual_value=DOUBLE, spread=DOUBLE),
    key=["table_name", "feature"],
)

# Snapshots scoring at or above this threshold are flagged for review.
REVIEW_THRESHOLD = 6.0

# Distance between the 5th and 95th percentiles of a normal distribution, in standard deviations.
_CENTRAL_WIDTH = 3.29
# Lower bound on the spread of near-constant features, such as a rate that is almost always 0.
_MIN_SPREAD = 0.01


def snapshot_features(hourly: DataFrame) -> DataFrame:
    """Return one row per snapshot and `feature`, with its `value` and the snapshot's `row_count`."""
    feature_dfs = (_value_features(hourly), _coverage_features(hourly))
    features = union_all(
        df.unpivot([*SNAPSHOT_KEY, "row_count"], None, "feature", "value")
        for df in feature_dfs
    )
    return features.dropna(subset="value")


def fit(lake: Lake, features: DataFrame) -> None:
    """Fit the median and spread of each feature per `table_name`."""
    percentiles = F.percentile_approx("value", [0.05, 0.5, 0.95])
    spread = F.greatest(
        (percentiles[2] - percentiles[0]) / _CENTRAL_WIDTH, F.lit(_MIN_SPREAD)
    )
    baseline = features.groupBy(*MODEL.key).agg(
        percentiles[1].alias("usual_value"), spread.alias("spread")
    )
    lake.table(MODEL).overwrite(baseline)


def rank_by_anomaly_score(lake: Lake, features: DataFrame) -> DataFrame:
    """Rank snapshots by descending anomaly score and report each one's most anomalous feature.

    `anomaly_score` is that feature's robust z-score: its absolute deviation from the median divided by the spread.
    """
    key_cols = ["table_name", *SNAPSHOT_KEY]
    feature_score = F.struct(
        (F.abs(F.col("value") - F.col("usual_value")) / F.col("spread")).alias(
            "anomaly_score"
        ),
        "feature",
        "value",
        "usual_value",
    )
    # Safe to broadcast: the model has one row per table and feature.
    scored = (
        features.join(F.broadcast(lake.table(MODEL).read()), list(MODEL.key))
        .groupBy(*key_cols, "row_count")
        .agg(F.max(feature_score).alias("finding"))
        .select(*key_cols, "row_count", "finding.*")
    )
    return with_global_offset(scored, [F.desc("anomaly_score"), *key_cols]).select(
        (F.col("rows_before") + 1).alias("position"),
        *scored.columns,
        (F.col("anomaly_score") >= REVIEW_THRESHOLD).alias("needs_review"),
    )


def _value_features(hourly: DataFrame) -> DataFrame:
    """Compute per-snapshot value statistics that detect wrong units, stuck sensors and empty series."""

    def fraction_where(condition: Column) -> Column:
        return F.avg(condition.cast("double"))

    features = {
        "invalid_point_share": fraction_where(
            ~is_valid_point(*unpack_point(F.col("station_coordinates")))
        )
    }
    for name in get_measure_columns(hourly.schema):
        # Log-transform skewed measures; otherwise every rainy week would look like an outlier.
        level = usable(name) if name == "temperature_2m" else F.log1p(usable(name))
        features[f"{name}_level"] = F.avg(level)
        features[f"{name}_variation"] = F.stddev_pop(level)
        features[f"{name}_missing_share"] = fraction_where(present(name).isNull())
        features[f"{name}_out_of_range_share"] = fraction_where(is_out_of_range(name))
    return hourly.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("row_count"),
        *(value.alias(name) for name, value in features.items()),
    )


def _coverage_features(hourly: DataFrame) -> DataFrame:
    """Compute time coverage features that detect duplicated or truncated snapshots."""
    span_hours = hour_number(F.col("last_hour")) - hour_number(F.col("first_hour")) + 1
    return audit_snapshots(hourly).select(
        *SNAPSHOT_KEY,
        "row_count",
        (F.col("invalid_times") / F.col("row_count")).alias("invalid_time_share"),
        (F.col("surplus_rows") / F.col("row_count")).alias("repeated_row_share"),
        (F.col("absent_hours") / span_hours).alias("absent_hour_share"),
        F.abs(span_hours / 24 - F.rint(span_hours / 24)).alias("broken_day_share"),
    )
