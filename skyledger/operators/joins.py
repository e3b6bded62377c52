"""Joins for data with skewed keys.

Adaptive query execution (AQE) broadcasts the lookup side if it is small enough at runtime, and otherwise splits
skewed partitions across tasks. However, AQE cannot split a join that shares a shuffle with an upstream or
downstream aggregation on the same key. These joins use dedicated shuffles so that skew handling still applies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of keys in a single build-side hash table.
KEYS_PER_TASK = 500_000


def hint_hash_join(keys_df: DataFrame) -> DataFrame:
    """Count `keys_df`, which should be cached or stored, and hint it as the build side of a hash join.

    Above the broadcast threshold, Spark would use a sort-merge join and sort the other side, which may have hundreds
    of rows per key. Hash tables cannot spill, so sort-merge remains the fallback when there are too many keys even
    after splitting them across all shuffle partitions.
    """
    num_keys = keys_df.count()
    if num_keys <= KEYS_PER_TASK:
        return F.broadcast(keys_df)
    num_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        keys_df.hint("shuffle_hash")
        if num_keys <= KEYS_PER_TASK * num_partitions
        else keys_df
    )


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup `table` with at most one row per key, appending the lookup's other columns."""
    joined = rows.join(_mask_partitioning(table, keys[-1]), list(keys), how)
    lookup_cols = (name for name in joined.columns if name not in rows.columns)
    return _mask_partitioning(joined, keys[-1]).select(*rows.columns, *lookup_cols)


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match a row of `keys_df` on all of its columns. Null keys never match."""
    return join_lookup(rows, keys_df.distinct(), keys_df.columns, "left_semi")


def anti_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys_df` (the complement of `semi_join`)."""
    return join_lookup(rows, keys_df.distinct(), keys_df.columns, "left_anti")


def _mask_partitioning(rows: DataFrame, key: str) -> DataFrame:
    """Wrap `key` in a no-op expression so that Spark no longer treats the rows as partitioned by it."""
    return rows.withColumn(key, F.greatest(key, key))
