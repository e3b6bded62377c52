"""Shared operator helpers: top-N per key, run IDs, validity periods and global offsets."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.scratch import materialize


def prevent_inlining(expr: Column) -> Column:
    """Wrap `expr` so that a downstream filter reuses its result instead of re-evaluating it."""
    return F.explode(F.array(expr))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending a column `label_col` that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with their row number in `position`.

    Spark also applies the limit map-side, so a hot key shuffles only a few rows to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", row_number).filter(F.col("position") <= n)


def keep_greatest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest values in `order`. Nulls rank lowest."""
    return top_n_per_key(
        rows, keys, [F.desc_nulls_last(name) for name in order], 1
    ).drop("position")


def with_run_id(
    rows: DataFrame, window: WindowSpec, continues_run: Column
) -> DataFrame:
    """Add a sequential `run` ID within each window partition. A row starts a new run unless `continues_run` is true."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("run", F.when(continues_run, 0).otherwise(1)).withColumn(
        "run", F.sum("run").over(cumulative_window)
    )


def build_validity_periods(
    daily: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse one row per key and `retrieved` day into SCD Type 2 periods in which `tracked_cols` are unchanged.

    Each period has `valid_from`, `last_seen`, a `retrieval_days` count, and `valid_to`, which is the
    start of the next period or null for the current one.
    """
    window = Window.partitionBy(*keys).orderBy("retrieved")
    state = F.struct(*tracked_cols)
    periods = (
        with_run_id(daily, window, F.lag(state).over(window) == state)
        .groupBy(*keys, "run", *tracked_cols)
        .agg(
            F.min("retrieved").alias("valid_from"),
            F.max("retrieved").alias("last_seen"),
            F.count("*").alias("retrieval_days"),
        )
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy(*keys).orderBy("run")
    )
    return periods.withColumn("valid_to", next_valid_from).drop("run")


def with_global_offset(
    rows: DataFrame, order: Sequence[Column | str], weight: str | None = None
) -> DataFrame:
    """Add `rows_before`: the count, or total `weight`, of all preceding rows under a total ordering.

    An unpartitioned window would run in a single task. Instead, rows are range-partitioned (one range per shuffle
    partition) and each partition's running total is offset by the totals of the preceding partitions.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    partitioned = materialize(
        rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    totals = dict(partitioned.groupBy("_range").agg(F.sum(row_weight)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    global_offset = (
        F.get(F.lit(list(offsets)), F.col("_range"))
        + F.sum(row_weight).over(cumulative_window)
        - row_weight
    )
    return partitioned.withColumn("rows_before", global_offset).drop("_range")
