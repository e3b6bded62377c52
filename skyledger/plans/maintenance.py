"""Bronze maintenance jobs: reloads, repartitioning, validation, repairs and archiving."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.text import normalize_city
from skyledger.lake import Lake, TableSpec, WriteResult, tables
from skyledger.operators.joins import hint_hash_join, anti_join
from skyledger.operators.quality import (
    summarize_city_spellings,
    filter_valid_hours,
    faulty_hours,
)
from skyledger.parallel import run_concurrently
from skyledger.plans.derived import Derivation
from skyledger.schemas import SNAPSHOT_KEY
from skyledger.scratch import materialize

RETENTION_DAYS = 14


def reload_snapshots(
    lake: Lake, spec: TableSpec, batch: DataFrame, dependents: Sequence[Derivation]
) -> list[WriteResult]:
    """Overwrite the batch's snapshots, then refresh the dependent tables for the batch's cities only.

    The cities come from the batch rather than the changed rows, so a rerun completes a run that was
    interrupted between the two steps.
    """
    written_rows = (
        lake.table(spec)
        .replace(batch, SNAPSHOT_KEY, row_count=batch.count())
        .rows_written()
    )
    cities = hint_hash_join(
        materialize(written_rows.select("city").distinct(), "cities")
    )
    return run_concurrently(
        lake.spark,
        [partial(derivation.refresh, lake, cities) for derivation in dependents],
    )


def regroup(lake: Lake, city_groups: int) -> None:
    """Repartition the lake's tables into `city_groups` city buckets, and use that count for future tables.

    A city's bucket is derived from its exact name. Each table switches atomically and tracks its own layout, so an
    interrupted run leaves every table usable, and a rerun rewrites only the remaining ones.
    """
    lake.set_city_groups(city_groups)
    run_concurrently(
        lake.spark,
        [partial(table.regroup, city_groups) for table in lake.known_tables()],
    )


def split_invalid_hours(lake: Lake) -> None:
    """Write valid hourly bronze rows to `clean/<name>` and invalid ones, with a reason, to `quarantine/<name>`."""
    writes = []
    for spec in tables.HOURLY_BRONZE:
        hourly = lake.table(spec).read()
        writes.append(
            partial(
                lake.table(tables.CLEAN_HOURS[spec.name]).overwrite,
                filter_valid_hours(hourly),
            )
        )
        writes.append(
            partial(
                lake.table(tables.FAULTY_HOURS[spec.name]).overwrite,
                faulty_hours(hourly),
            )
        )
    run_concurrently(lake.spark, writes)


def merge_spellings(lake: Lake, catalogue: DataFrame) -> DataFrame:
    """Normalise city names in all bronze tables, and return a report of the spellings found."""
    report = summarize_city_spellings(
        [lake.table(spec).read() for spec in tables.BRONZE], catalogue
    )
    normalize_cities(lake, tables.BRONZE)
    return report


def normalize_cities(lake: Lake, specs: Sequence[TableSpec]) -> None:
    """Update the given tables to use normalised city names."""
    assignments = {"city": normalize_city(F.col("city"))}
    run_concurrently(
        lake.spark, [partial(lake.table(spec).update, assignments) for spec in specs]
    )


def archive_snapshots(
    lake: Lake, spec: TableSpec = tables.FORECAST, live_days: int = RETENTION_DAYS
) -> None:
    """Move expired snapshots to `archive/<name>`, which is partitioned by month instead of by day.

    Snapshots from the table's last `live_days` days are retained, as is each city's latest. The archive is
    written first and idempotently, so an interruption loses no data and a rerun creates no duplicates. Each
    affected month is rewritten and compacted into as few files as its size allows.
    """
    live = lake.table(spec)
    archive = lake.table(tables.ARCHIVES[spec.name])
    snapshots = live.read().select(*SNAPSHOT_KEY).distinct()
    latest_date = snapshots.agg(F.max("date_retrieved")).scalar()
    expired = materialize(
        snapshots.withColumn(
            "city_newest", F.max("date_retrieved").over(Window.partitionBy("city"))
        )
        .filter(F.col("date_retrieved") < F.col("city_newest"))
        .filter(F.datediff(latest_date, "date_retrieved") >= live_days)
        .select(*SNAPSHOT_KEY),
        "old-snapshots",
    )
    archive.overwrite_partitions(
        anti_join(archive.read_partitions_of(expired), expired).unionByName(
            live.read_matching(expired)
        )
    )
    live.delete(expired)
