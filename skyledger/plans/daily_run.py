"""Run the bronze, silver and gold stages, and reconcile row counts to check that reruns are idempotent."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.lake import Lake, TableSpec, WriteResult, tables
from skyledger.operators.grouping import union_with_label, union_all
from skyledger.operators.profiling import reconcile_counts, compute_table_size
from skyledger.plans.bronze import load_bronze
from skyledger.plans.derived import refresh_gold, refresh_silver
from skyledger.scratch import materialize
from skyledger.sources.calls import Transport

RECONCILED_TABLES = {
    "bronze_historical": tables.HISTORICAL,
    "silver_weather_summary": tables.WEATHER_SUMMARY,
    "silver_air_quality": tables.AIR_QUALITY_DAILY,
    "gold_forecast_combined": tables.FORECAST_COMBINED,
}


def run_stages(
    lake: Lake,
    requests: DataFrame,
    catalogue: DataFrame,
    answers: DataFrame | Transport,
) -> DataFrame:
    """Load bronze, refresh silver and gold, and return the gold table. A failed stage stops the run."""
    load_bronze(lake, requests, catalogue, answers)
    refresh_silver(lake)
    return refresh_gold(lake).table.read()


def reconcile_rerun(lake: Lake, rerun: Callable[[], object]) -> DataFrame:
    """Compare the row counts of `RECONCILED_TABLES` before and after calling `rerun` to repeat the last run."""
    counts_before = materialize(_row_counts(lake), "counts")
    rerun()
    return reconcile_counts(counts_before, _row_counts(lake))


def compute_table_sizes(
    lake: Lake, specs: Sequence[TableSpec] = tables.CORE
) -> DataFrame:
    """Return row, city and column counts per table. A table that was never written is treated as empty."""
    return union_all(
        _labelled_table_size(spec, lake.table(spec).read_or_empty()) for spec in specs
    )


def compute_batch_sizes(writes: Iterable[WriteResult]) -> DataFrame:
    """Return row, city and column counts for the written rows only, so reporting costs no more than writing."""
    return union_all(
        _labelled_table_size(write.table.spec, write.rows_written()) for write in writes
    )


def _labelled_table_size(spec: TableSpec, df: DataFrame) -> DataFrame:
    return compute_table_size(df).select(
        F.lit(spec.layer).alias("layer"), F.lit(spec.name).alias("table_name"), "*"
    )


def _row_counts(lake: Lake) -> DataFrame:
    counts = {
        name: lake.table(spec).read_or_empty().agg(F.count("*").alias("row_count"))
        for name, spec in RECONCILED_TABLES.items()
    }
    return union_with_label(counts, "table_name")
