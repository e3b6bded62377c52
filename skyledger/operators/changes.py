"""Detect and audit the changes a write made to a table."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import present, sum_or_zero
from skyledger.functions.thresholds import READING_TOLERANCE
from skyledger.operators.grouping import union_all
from skyledger.schemas import DOUBLE, SNAPSHOT_KEY


def diff_versions(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the keys that were `added`, `removed` or `changed` in `measures`, with their old and new values."""

    def prefix_measures(df: DataFrame, prefix: str) -> DataFrame:
        value_cols = (F.col(name).alias(f"{prefix}_{name}") for name in measures)
        return df.select(*keys, *value_cols, F.lit(True).alias(f"in_{prefix}"))

    def differs(name: str) -> Column:
        old_value = F.col(f"old_{name}")
        new_value = F.col(f"new_{name}")
        return (old_value.isNull() != new_value.isNull()) | (
            F.abs(new_value - old_value) > READING_TOLERANCE
        )

    change_type = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(reduce(operator.or_, map(differs, measures)), "changed")
    )
    value_cols = (f"{prefix}_{name}" for name in measures for prefix in ("old", "new"))
    joined = prefix_measures(old_df, "old").join(
        prefix_measures(new_df, "new"), list(keys), "full"
    )
    return joined.select(*keys, change_type.alias("change"), *value_cols).filter(
        F.col("change").isNotNull()
    )


def audit_rows(
    stored_df: DataFrame,
    expected_df: DataFrame,
    keys: Sequence[str],
    ignored_cols: Sequence[str] = (),
) -> DataFrame:
    """Return mismatched keys with their `finding` (`missing`, `orphaned` or `stale`) and the expected row in `due`."""

    def differs(name: str) -> Column:
        actual = F.col("stored")[name]
        expected = F.col("due")[name]
        is_mismatch = ~actual.eqNullSafe(expected)
        is_measure = stored_df.schema[name].dataType == DOUBLE
        return (
            F.coalesce(F.abs(actual - expected) > READING_TOLERANCE, is_mismatch)
            if is_measure
            else is_mismatch
        )

    def pack_structs(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.struct(*keys).alias("key"), F.struct(*stored_df.columns).alias(name)
        )

    finding = (
        F.when(F.isnull("stored"), "missing")
        .when(F.isnull("due"), "orphaned")
        .when(
            reduce(
                operator.or_,
                (
                    differs(name)
                    for name in stored_df.columns
                    if name not in ignored_cols
                ),
            ),
            "stale",
        )
    )
    joined = pack_structs(stored_df, "stored").join(
        pack_structs(expected_df, "due"), "key", "full"
    )
    return joined.select("key.*", finding.alias("finding"), "due").filter(
        F.isnotnull("finding")
    )


def with_membership_flag(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column `flag_col` indicating whether each row's key exists in `lookup_df`."""
    lookup_keys = lookup_df.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return df.join(lookup_keys, list(keys), "left").select(
        *df.columns, F.col(flag_col).isNotNull().alias(flag_col)
    )


def classify_snapshot_changes(
    stored_df: DataFrame, previous_df: DataFrame, loaded_df: DataFrame, measure: str
) -> DataFrame:
    """Classify each stored snapshot as `kept`, `replaced` or `added` by a load, with its row count and `measure` sum."""
    sources = {
        "stored": stored_df.select(*SNAPSHOT_KEY, measure),
        "before": previous_df.select(*SNAPSHOT_KEY),
        "loaded": loaded_df.select(*SNAPSHOT_KEY),
    }
    combined = union_all(
        df.withColumn(source, F.lit(True)) for source, df in sources.items()
    )
    origin = (
        F.when(F.count("loaded") == 0, "kept")
        .when(F.count("before") > 0, "replaced")
        .otherwise("added")
    )
    snapshots = combined.groupBy(*SNAPSHOT_KEY).agg(
        F.count("stored").alias("row_count"),
        sum_or_zero(present(measure)).alias("value_sum"),
        origin.alias("origin"),
    )
    return snapshots.filter(F.col("row_count") > 0)
