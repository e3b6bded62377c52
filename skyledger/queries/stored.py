"""Jobs that write to the lake: the three pipeline stages, the write modes and bronze maintenance."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.lake import Lake, TableSpec, WriteResult, by_bucket, tables
from skyledger.operators import changes, observations, rollups
from skyledger.operators.grouping import union_with_label
from skyledger.operators.joins import anti_join
from skyledger.operators.scored_forecast import score_hourly_feeds
from skyledger.operators.selection import with_flat_coordinates
from skyledger.parallel import run_concurrently
from skyledger.plans import daily_run, derived, incremental, maintenance, repair
from skyledger.plans.bronze import load_bronze
from skyledger.queries.workspace import create_scratch_lake
from skyledger.schemas import DOUBLE, SNAPSHOT_KEY, TEXT, columns, get_measure_columns
from skyledger.sources import feeds
from skyledger.sources.datasets import read_dataset

# A user-defined derived table: declaring a Derivation is all that is required.
DEGREE_DAYS = derived.Derivation(
    source_layer="silver",
    inputs=["weather_summary"],
    transform=observations.degree_days,
    target=tables.daily_table(
        "gold",
        "degree_days",
        columns(
            date=TEXT,
            city=TEXT,
            heating_degrees=DOUBLE,
            cooling_degrees=DOUBLE,
            heating_to_date=DOUBLE,
            cooling_to_date=DOUBLE,
        ),
    ),
)


def run_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extraction job and return each stored snapshot's row count, first-measure sum and origin."""
    writes = load_bronze(
        create_scratch_lake(spark, data_dir, tables.BRONZE),
        *_read_run_inputs(spark, data_dir),
    )
    return union_with_label(
        {name: _snapshot_origins(write) for name, write in writes.items()}, "table_name"
    )


def run_silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transformation job and return the row count and mean temperature or AQI per silver table and city.

    Silver keeps one grid cell per date and city. Rows with an invalid timestamp or coordinates are quarantined.
    """
    lake = create_scratch_lake(spark, data_dir, tables.HOURLY_BRONZE)
    derived.refresh_silver(lake)
    values_by_table = {
        spec.name: lake.table(spec)
        .read()
        .select(
            "city",
            F.col("temp_avg" if "temp_avg" in spec.columns else "aqi_simplified").alias(
                "value"
            ),
        )
        for spec in tables.SILVER
    }
    return (
        union_with_label(values_by_table, "table_name")
        .groupBy("table_name", "city")
        .agg(F.count("*").alias("row_count"), F.avg("value").alias("mean_value"))
    )


def run_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed gold with data from before the latest retrieval date, run the scoring job, and flag new keys."""
    lake = create_scratch_lake(spark, data_dir, [tables.FORECAST, tables.AIR_QUALITY])
    forecast = lake.read("bronze", "forecast")
    air_quality = lake.read("bronze", "air_quality")
    (latest_date,) = (
        forecast.select("date_retrieved")
        .distinct()
        .agg(F.max("date_retrieved"))
        .first()
    )
    is_earlier = F.col("date_retrieved") < F.lit(latest_date)
    previous_gold = score_hourly_feeds(
        forecast.filter(is_earlier), air_quality.filter(is_earlier)
    )
    run_concurrently(
        spark,
        [
            partial(lake.table(tables.FORECAST_COMBINED).overwrite, previous_gold),
            partial(derived.WEATHER_FORECAST.refresh, lake),
            partial(derived.AIR_QUALITY_DAILY.refresh, lake),
        ],
    )
    write = derived.refresh_gold(lake)
    gold = changes.with_membership_flag(
        write.table.read(), write.rows_before(), rollups.DAY_KEY, "existed"
    )
    return gold.withColumn("is_new", ~F.col("existed")).drop("existed")


def run_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages and return the gold table."""
    return daily_run.run_stages(
        create_scratch_lake(spark, data_dir, tables.BRONZE),
        *_read_run_inputs(spark, data_dir),
    )


def rerun_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages twice on one lake, and compare the row counts of four tables after each run.

    This checks idempotency: equal counts show that a run can be retried after a failure without duplicating rows.
    """
    lake = create_scratch_lake(spark, data_dir, tables.BRONZE)
    run_pipeline = partial(
        daily_run.run_stages, lake, *_read_run_inputs(spark, data_dir)
    )
    run_pipeline()
    return daily_run.reconcile_rerun(lake, run_pipeline)


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, city and column counts for the nine stored tables."""
    return daily_run.compute_table_sizes(
        _build_refreshed_lake(spark, data_dir, tables.BRONZE)
    )


def partition_lake_by_city(
    spark: SparkSession, data_dir: str, city_groups: int = 8
) -> DataFrame:
    """Partition the nine tables by city bucket, apply the reload batch, and count the rows written."""
    lake = _build_refreshed_lake(spark, data_dir, tables.BRONZE)
    maintenance.regroup(lake, city_groups)
    batch = read_dataset(spark, data_dir, "historical_reload")
    write = lake.table(tables.HISTORICAL).replace(
        batch, SNAPSHOT_KEY, row_count=batch.count()
    )
    stored = union_with_label(
        {spec.name: lake.table(spec).read().select("city") for spec in tables.CORE},
        "table_name",
    )
    written = union_with_label(
        {tables.HISTORICAL.name: write.rows_in_new_files().select("city")}, "table_name"
    )
    combined = stored.withColumn("is_new", F.lit(False)).unionByName(
        written.withColumn("is_new", F.lit(True))
    )
    counts = combined.groupBy("table_name", "city").agg(
        F.count_if(~F.col("is_new")).alias("row_count"),
        F.count_if("is_new").alias("rows_written"),
    )
    city_bucket = by_bucket("city", city_groups).label().cast("int").alias("city_group")
    return counts.select("table_name", "city", city_bucket, "row_count", "rows_written")


def repair_derived_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair silver and gold after a bronze reload and city name normalisation, and report the inconsistent rows."""
    lake = _build_refreshed_lake(spark, data_dir, tables.HOURLY_BRONZE)
    batch = read_dataset(spark, data_dir, "historical_reload")
    lake.table(tables.HISTORICAL).replace(batch, SNAPSHOT_KEY, row_count=batch.count())
    maintenance.normalize_cities(lake, tables.HOURLY_BRONZE)
    return repair.repair_layers(lake)


def upsert_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily summary of the reloaded snapshots into the stored summary and return the table."""
    table = create_scratch_lake(spark).table(tables.WEATHER_SUMMARY)
    for name in ("historical", "historical_reload"):
        table.upsert(
            derived.weather_by_day(read_dataset(spark, data_dir, name)),
            on=rollups.DAY_KEY,
        )
    return table.read()


def overwrite_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite stored snapshots with their reloaded versions and return the historical table.

    Each snapshot is replaced in full, so stored hours missing from the new version are deleted.
    """
    return _apply_reload(spark, data_dir, SNAPSHOT_KEY)


def delete_insert_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace all stored rows for the cities in the reload batch and return the historical table."""
    return _apply_reload(spark, data_dir, ("city",))


def read_selected_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the air quality table, then read it by layer and name, filtered to the cities in the run requests."""
    lake = create_scratch_lake(spark)
    lake.table(tables.AIR_QUALITY).overwrite(
        read_dataset(spark, data_dir, "air_quality")
    )
    cities = read_dataset(spark, data_dir, "run_requests")
    return with_flat_coordinates(lake.read("bronze", "air_quality", cities))


def refresh_changed_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour-of-day profiles after a reload, flagging the recomputed rows."""
    lake = create_scratch_lake(spark, data_dir, [tables.HISTORICAL])
    derived.HOUR_PROFILES.refresh(lake)
    batch = read_dataset(spark, data_dir, "historical_reload")
    (write,) = maintenance.reload_snapshots(
        lake, tables.HISTORICAL, batch, [derived.HOUR_PROFILES]
    )
    return changes.with_membership_flag(
        write.table.read(), write.rows_written(), write.table.spec.key, "refreshed"
    )


def refresh_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new historical responses, recompute only the affected days, and return the stored daily summary."""
    lake = create_scratch_lake(spark, data_dir, [tables.HISTORICAL])
    incremental.catch_up(lake, derived.WEATHER_SUMMARY)
    load_bronze(lake, *_read_run_inputs(spark, data_dir), [feeds.HISTORICAL])
    return incremental.catch_up(lake, derived.WEATHER_SUMMARY).table.read()


def summary_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff two stored versions of the daily summary to find the rows a reload would add, remove or change."""
    historical, batch = (
        read_dataset(spark, data_dir, name)
        for name in ("historical", "historical_reload")
    )
    unchanged = anti_join(historical, batch.select(*SNAPSHOT_KEY))
    table = create_scratch_lake(spark).table(tables.SUMMARY_CELLS)
    for hourly in (historical, unchanged.unionByName(batch)):
        write = table.overwrite(rollups.daily_weather(hourly))
    compare_columns = ["temp_avg", "total_precipitation"]
    return changes.diff_versions(
        write.rows_before(), table.read(), table.spec.key, compare_columns
    )


def custom_transform_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a user-defined gold table of heating and cooling degree days from silver."""
    lake = create_scratch_lake(spark, data_dir, [tables.HISTORICAL])
    derived.WEATHER_SUMMARY.refresh(lake)
    return DEGREE_DAYS.refresh(lake).table.read()


def merge_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the city name in every bronze row and list the spellings that were merged.

    Names are stored as entered, so differences in case or whitespace would otherwise split a city across keys.
    """
    lake = create_scratch_lake(spark, data_dir, tables.BRONZE)
    return maintenance.merge_spellings(lake, read_dataset(spark, data_dir, "locations"))


def archive_old_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old forecast snapshots and list every snapshot with its storage tier and row count.

    This keeps bronze small. The last 14 days and each city's latest snapshot are retained.
    """
    lake = create_scratch_lake(spark, data_dir, [tables.FORECAST])
    maintenance.archive_snapshots(lake, tables.FORECAST)
    tiers = {
        "live": lake.read("bronze", "forecast"),
        "archive": lake.read("archive", "forecast"),
    }
    return (
        union_with_label(tiers, "tier")
        .groupBy(*SNAPSHOT_KEY, "tier")
        .agg(F.count("*").alias("row_count"))
    )


def quarantine_bad_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the hourly tables into valid and invalid rows, and return the invalid rows with their rejection reason."""
    lake = create_scratch_lake(spark, data_dir, tables.HOURLY_BRONZE)
    maintenance.split_invalid_hours(lake)
    output_columns = ["city", "date_retrieved", "time", "reason"]
    return union_with_label(
        {
            name: lake.read("quarantine", name).select(*output_columns)
            for name in tables.FAULTY_HOURS
        },
        "table_name",
    )


def _build_refreshed_lake(
    spark: SparkSession, data_dir: str, bronze: Sequence[TableSpec]
) -> Lake:
    lake = create_scratch_lake(spark, data_dir, bronze)
    run_concurrently(
        spark, [partial(derivation.refresh, lake) for derivation in derived.SILVER]
    )
    derived.refresh_gold(lake)
    return lake


def _read_run_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_dataset(spark, data_dir, name)
        for name in ("run_requests", "locations", "responses")
    ]


def _snapshot_origins(write: WriteResult) -> DataFrame:
    measure = get_measure_columns(write.table.spec.schema)[0]
    return changes.classify_snapshot_changes(
        write.table.read(), write.partitions_before(), write.rows_written(), measure
    )


def _apply_reload(spark: SparkSession, data_dir: str, on: tuple[str, ...]) -> DataFrame:
    table = create_scratch_lake(spark, data_dir, [tables.HISTORICAL]).table(
        tables.HISTORICAL
    )
    batch = read_dataset(spark, data_dir, "historical_reload")
    table.replace(batch, on, row_count=batch.count())
    return with_flat_coordinates(table.read())
