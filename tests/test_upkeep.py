"""Tests for city groups, archive file layout, lake repair and quarantine recovery, including interrupted runs."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger.lake import Lake, tables
from skyledger.lake.lake import CITY_GROUPS_SETTING
from skyledger.plans import derived, maintenance
from skyledger.plans.bronze import load_responses
from skyledger.plans.recovery import reprocess_quarantined_responses
from skyledger.plans.repair import repair_layers
from skyledger.queries import stored
from skyledger.schemas import HOURLY_WEATHER, RESPONSES, SNAPSHOT_KEY
from skyledger.sources.feeds import FORECAST
from tests.support.compare import run_sql, collect_sorted
from tests.support.failures import power_cut_after
from tests.support.rows import (
    make_response_body,
    make_df,
    make_hourly_row,
    make_response,
)

CITIES = "abcdefghijkl"


def make_hourly_df(spark, cities: str, value: float = 1.0, schema=HOURLY_WEATHER):
    return make_df(
        spark,
        [
            make_hourly_row(0, city, temperature_2m=value, pm2_5=value)
            for city in cities
        ],
        schema,
    )


def find_files_without_city(table, city: str) -> set[str]:
    cities_by_file_df = (
        table.read().groupBy("_metadata.file_path").agg(F.collect_set("city"))
    )
    return {
        file_path
        for file_path, cities in cities_by_file_df.collect()
        if city not in cities
    }


WRITE_CASES = {
    "snapshot": (
        tables.HISTORICAL,
        lambda table, batch_df: table.replace(batch_df, SNAPSHOT_KEY),
    ),
    "city": (
        tables.HISTORICAL,
        lambda table, batch_df: table.replace(batch_df, ["city"]),
    ),
    "delete": (
        tables.HISTORICAL,
        lambda table, batch_df: table.delete(batch_df.select("city"), batch_df),
    ),
    "upsert": (
        tables.WEATHER_SUMMARY,
        lambda table, batch_df: table.upsert(derived.weather_by_day(batch_df)),
    ),
}


@pytest.mark.parametrize("mode", WRITE_CASES)
def test_single_city_write_does_not_read_or_rewrite_other_groups(spark, tmp_path, mode):
    spec, write_batch = WRITE_CASES[mode]
    table = Lake(spark, tmp_path, city_groups=4).table(spec)
    write_batch(table, make_hourly_df(spark, CITIES))
    other_group_files = find_files_without_city(table, "a")
    original_contents = {
        path: path.read_bytes()
        for path in (Path(uri.removeprefix("file:")) for uri in other_group_files)
    }
    # Temporarily corrupt the other groups' files so that the write fails if it reads them.
    for path in original_contents:
        path.write_bytes(b"not Parquet")
    write_batch(table, make_hourly_df(spark, "a", 9.0))
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert len(other_group_files) == 3 and other_group_files <= find_files_without_city(
        table, "a"
    )
    assert table.read().count() == len(CITIES)


def test_regroup_recovers_from_crash_and_persists_for_later_jobs(spark, lake):
    lake.table(tables.HISTORICAL).append(make_hourly_df(spark, CITIES))
    derived.WEATHER_SUMMARY.refresh(lake)
    specs = tables.HISTORICAL, tables.WEATHER_SUMMARY
    original_rows = [collect_sorted(lake.table(spec).read()) for spec in specs]
    with power_cut_after(1):
        maintenance.regroup(lake, 4)
    assert [
        collect_sorted(Lake(spark, lake.root).table(spec).read()) for spec in specs
    ] == original_rows
    maintenance.regroup(lake, 4)

    reopened_lake = Lake(spark, lake.root)
    assert [
        collect_sorted(reopened_lake.table(spec).read()) for spec in specs
    ] == original_rows
    derived.HOUR_PROFILES.refresh(reopened_lake)
    for spec in (*specs, tables.HOURLY_HISTORICAL_ANALYSIS):
        assert [
            len(reopened_lake.read(spec.layer, spec.name, cities).inputFiles())
            for cities in (None, "a")
        ] == [4, 1]


def test_session_config_sets_city_group_count_for_new_lakes(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(CITY_GROUPS_SETTING, "16")
    assert [Lake(session, tmp_path).city_groups, Lake(spark, tmp_path).city_groups] == [
        16,
        1,
    ]


def test_sample_reload_writes_only_affected_partitions(spark, sample_dir):
    result = stored.partition_lake_by_city(spark, sample_dir).toArrow()
    query = """
        WITH found AS (FROM result WHERE table_name = 'historical'),
        merged AS (SELECT city, date_retrieved, true AS in_batch FROM historical_reload UNION ALL
                   SELECT city, date_retrieved, false
                   FROM historical ANTI JOIN historical_reload USING (city, date_retrieved)),
        placed AS (SELECT city, in_batch, bool_or(in_batch) OVER (PARTITION BY date_retrieved, city_group) AS touched
                   FROM merged LEFT JOIN found USING (city))
        SELECT bool_and(coalesce(row_count = total AND rows_written BETWEEN fewest AND most, false))
        FROM found FULL JOIN (SELECT city, count(*) AS total, count_if(in_batch) AS fewest, count_if(touched) AS most
                              FROM placed GROUP BY city) USING (city)"""
    assert run_sql(query, sample_dir, result=result)[0].to_pylist() == [True]
    rows = result.to_pylist()
    assert {row["table_name"] for row in rows} == {spec.name for spec in tables.CORE}
    assert {row["table_name"] for row in rows if row["rows_written"]} == {"historical"}
    assert {row["city_group"] for row in rows} == set(range(8))


def test_archive_keeps_one_file_per_small_monthly_partition(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "64")
    lake = Lake(session, tmp_path)
    days = [f"2025-{month}-{day:02d}" for month in (11, 12) for day in range(1, 29, 3)]
    lake.table(tables.FORECAST).append(
        make_df(session, [make_hourly_row(0, "a", day) for day in days], HOURLY_WEATHER)
    )
    for retention_days, expected_count in [(14, 15), (2, 19)]:
        maintenance.archive_snapshots(lake, live_days=retention_days)
        archive_df = lake.read("archive", "forecast")
        assert (archive_df.count(), len(archive_df.inputFiles())) == (expected_count, 2)


def test_repair_detects_and_fixes_stale_orphaned_and_missing_rows(spark, lake):
    for spec in tables.HOURLY_BRONZE:
        lake.table(spec).append(
            make_hourly_df(
                spark, "abc" if spec is tables.FORECAST else "abcd", schema=spec.schema
            )
        )
    derived.refresh_silver(lake)
    derived.refresh_gold(lake)
    lake.table(tables.FORECAST).overwrite(
        make_hourly_df(spark, "ad").union(make_hourly_df(spark, "b", 20.0))
    )

    findings = [
        ("b", "2025-12-01", "stale"),
        ("c", "2025-12-01", "orphaned"),
        ("d", "2025-12-01", "missing"),
    ]
    expected = [
        (table_name, *finding)
        for table_name in ("forecast_combined", "weather_forecast")
        for finding in findings
    ]
    assert collect_sorted(repair_layers(lake, dry_run=True)) == expected
    with power_cut_after(1):
        repair_layers(lake)
    assert [repair_layers(lake).count() for _ in range(2)] == [3, 0]
    assert collect_sorted(
        lake.read("gold", "forecast_combined"), "city", "temp_avg"
    ) == [("a", 1.0), ("b", 20.0), ("d", 1.0)]


def test_recovered_responses_are_deduplicated_against_loaded_responses(spark, lake):
    def make_drifted_response(
        response_id: int, latitude: float, minute: int = 0, **hourly_overrides
    ) -> dict:
        payload = json.loads(
            make_response_body("forecast", [float(response_id)]).replace(
                "windspeed_10m", "wind"
            )
        )
        payload["hourly"] |= hourly_overrides
        return make_response(
            response_id, minute=minute, latitude=latitude, body=json.dumps(payload)
        )

    loaded = [
        make_response(i, values=[float(i)], minute=5, latitude=float(i)) for i in (1, 2)
    ]
    quarantined = [
        make_drifted_response(3, 1.0, 9),
        make_drifted_response(4, 2.0),
        make_drifted_response(5, 3.0, windspeed_10m=None),
    ]
    quarantined += [
        make_drifted_response(6, 4.0, wind=["calm"]),
        make_drifted_response(7, 5.0, windspeed_10m=[], wind=["calm"]),
    ]
    responses_df = make_df(spark, [*loaded, *quarantined, *quarantined], RESPONSES)
    load_responses(lake, responses_df, [FORECAST])

    def run_recovery() -> list[tuple]:
        outcomes_df = reprocess_quarantined_responses(
            lake, responses_df, {"wind": "windspeed_10m"}, [FORECAST]
        )
        return collect_sorted(outcomes_df, "response_id", "verdict", "effect")

    with power_cut_after(1):
        run_recovery()
    still_quarantined = [(6, "malformed", "quarantined"), (7, "ragged", "quarantined")]
    assert run_recovery() == [
        (3, "ok", "replaced"),
        (4, "ok", "superseded"),
        (5, "ok", "added"),
        *still_quarantined,
    ]
    assert run_recovery() == still_quarantined
    assert collect_sorted(lake.read("bronze", "forecast"), "windspeed_10m") == [
        (2.0,),
        (3.0,),
        (5.0,),
    ]
