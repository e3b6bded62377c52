"""Temporary lakes for queries that write tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from skyledger.lake import Lake, TableSpec
from skyledger.operators.grouping import union_with_label
from skyledger.scratch import new_scratch_path
from skyledger.sources.datasets import get_extract_path, has_extract, read_dataset


def create_scratch_lake(
    spark: SparkSession, data_dir: str | None = None, bronze: Iterable[TableSpec] = ()
) -> Lake:
    """Create a temporary lake and seed each `bronze` table from the dataset of the same name."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    for spec in bronze:
        if has_extract(spark, data_dir, spec.name):
            lake.table(spec).attach(get_extract_path(data_dir, spec.name))
        else:
            lake.table(spec).overwrite(read_dataset(spark, data_dir, spec.name))
    return lake


def apply_to_extracts(
    spark: SparkSession,
    data_dir: str,
    specs: Iterable[TableSpec],
    operator: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `operator` to each extract and union the results, labelled by `table_name`."""
    return union_with_label(
        {
            spec.name: operator(read_dataset(spark, data_dir, spec.name))
            for spec in specs
        },
        "table_name",
    )
