"""Tests that the amount of data per task stays bounded as tables grow."""

from __future__ import annotations

import dataclasses
import re

import pyarrow.parquet as pq
import pytest

from skyledger.lake import Lake, folders, tables
from skyledger.operators import joins
from skyledger.plans import bronze, derived, incremental, maintenance, recovery
from skyledger.queries.stored import overwrite_snapshots
from skyledger.schemas import HOURLY_AIR, HOURLY_WEATHER, RESPONSES
from skyledger.sources import feeds, payloads
from skyledger.streaming import episodes
from tests.support.compare import collect_sorted
from tests.support.rows import (
    make_response_body,
    make_df,
    make_hourly_row,
    make_response,
    write_extracts,
    write_parquet,
)
from tests.support.writes import partitioned_writes


@pytest.fixture
def large_lake(spark, tmp_path):
    """Return a lake with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Lake(session, tmp_path / "lake")


@pytest.mark.parametrize(
    ("keys", "join"), [(2, "BroadcastHashJoin"), (1, "ShuffledHashJoin")]
)
def test_incremental_refresh_selects_stale_days_with_hash_join(
    large_lake, monkeypatch, keys, join
):
    monkeypatch.setattr(joins, "KEYS_PER_TASK", keys)

    def append_and_refresh(city_days):
        rows = [make_hourly_row(24 * day, city) for city, day in city_days]
        large_lake.table(tables.HISTORICAL).append(
            make_df(large_lake.spark, rows, HOURLY_WEATHER)
        )
        return incremental.catch_up(large_lake, derived.WEATHER_SUMMARY)

    append_and_refresh((city, day) for city in "ab" for day in (0, 1, 2, 64))
    with partitioned_writes() as writes:
        recomputed_df = append_and_refresh(
            [("a", 0), ("a", 2), ("b", 64)]
        ).rows_written()
    assert collect_sorted(recomputed_df, "city", "date") == [
        ("a", "2025-12-01"),
        ("a", "2025-12-03"),
        ("b", "2026-02-03"),
    ]
    plan = next(write.plan for write in writes if "/silver/" in write.path)
    assert join in plan and "SortMergeJoin" not in plan


def test_only_responses_with_duplicate_keys_are_ranked(spark, monkeypatch):
    ranked_ids = []
    original_keep_greatest = payloads.keep_greatest

    def spy_keep_greatest(df, *args):
        ranked_ids.extend(row.response_id for row in df.select("response_id").collect())
        return original_keep_greatest(df, *args)

    monkeypatch.setattr(payloads, "keep_greatest", spy_keep_greatest)
    latitudes = [
        (1, 5.0),
        (2, 6.0),
        (2, 6.0),
        (3, None),
        (4, None),
        (5, 0.0),
        (6, -0.0),
        (7, 7.0),
    ]
    responses_df = make_df(
        spark,
        [make_response(response_id, latitude=lat) for response_id, lat in latitudes],
        RESPONSES,
    )
    latest_df = payloads.get_latest_responses(
        payloads.check_responses(responses_df, [feeds.FORECAST]), feeds.FORECAST
    )
    assert collect_sorted(latest_df, "response_id") == [(1,), (2,), (4,), (6,), (7,)]
    assert sorted(ranked_ids) == [2, 2, 3, 4, 5, 6]


def rows_per_file(df):
    return [
        pq.read_metadata(uri.removeprefix("file:")).num_rows for uri in df.inputFiles()
    ]


def test_responses_for_one_city_and_day_are_written_by_multiple_tasks(
    large_lake, monkeypatch
):
    monkeypatch.setattr(folders, "ROWS_PER_TASK", 10)
    responses = [make_response(i, "air_quality", latitude=float(i)) for i in range(30)]
    bronze.load_responses(
        large_lake, make_df(large_lake.spark, responses, RESPONSES), [feeds.AIR_QUALITY]
    )
    row_counts = rows_per_file(large_lake.table(tables.AIR_QUALITY).read())
    assert sum(row_counts) == 60 and max(row_counts) <= 20


def test_quarantined_responses_and_recovered_rows_are_not_sorted(large_lake, capsys):
    # Synthetic response that simulates schema drift: the API has renamed a variable.
    body = make_response_body("forecast").replace("windspeed_10m", "wind")
    responses_df = make_df(large_lake.spark, [make_response(1, body=body)], RESPONSES)
    forecast_feeds = [feeds.FORECAST]
    with partitioned_writes() as writes:
        bronze.set_aside_unloadable(
            large_lake, payloads.check_responses(responses_df, forecast_feeds)
        )
    assert [write.sorts for write in writes] == [[]]
    outcomes_df = recovery.reprocess_quarantined_responses(
        large_lake, responses_df, {"wind": "windspeed_10m"}, forecast_feeds
    )
    totals_df = recovery.with_stored_totals(
        large_lake, outcomes_df, ["windspeed_10m"], forecast_feeds
    )
    totals_df.explain()
    assert not [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Sort" in line and "city" in line
    ]
    assert collect_sorted(totals_df, "effect", "row_count", "value_sum") == [
        ("added", 2, 3.0)
    ]


def test_reload_bounds_rows_per_file_and_avoids_sort_merge_join(
    large_lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "ROWS_PER_TASK", 10)
    existing_rows = [make_hourly_row(99, city) for city in "ab"]
    reload_rows = [make_hourly_row(hour) for hour in range(60)]
    extracts = write_extracts(
        tmp_path / "extracts", historical=existing_rows, historical_reload=reload_rows
    )
    with partitioned_writes() as writes:
        result_df = overwrite_snapshots(large_lake.spark, extracts)
    assert collect_sorted(result_df, "city", "time") == [
        (row["city"], row["time"]) for row in (*reload_rows, existing_rows[1])
    ]
    assert max(rows_per_file(result_df)) <= 20
    assert not [write.path for write in writes if "SortMergeJoin" in write.plan]


def test_rows_for_reloaded_cities_are_selected_without_sort(
    large_lake, monkeypatch, capsys
):
    def explain_and_transform(hourly_df):
        hourly_df.explain()
        return derived.HOUR_PROFILES.transform(hourly_df)

    monkeypatch.setattr(folders, "ROWS_PER_TASK", 10)
    table = large_lake.table(tables.HISTORICAL)
    table.append(make_df(large_lake.spark, [make_hourly_row(0, "b")], HOURLY_WEATHER))
    batch_df = make_df(
        large_lake.spark, [make_hourly_row(hour) for hour in range(48)], HOURLY_WEATHER
    )
    profiles = dataclasses.replace(
        derived.HOUR_PROFILES, transform=explain_and_transform
    )
    (write_result,) = maintenance.reload_snapshots(
        large_lake, tables.HISTORICAL, batch_df, [profiles]
    )
    plan = capsys.readouterr().out
    assert "Join" in plan and "Sort" not in plan
    assert set(
        collect_sorted(write_result.rows_written(), "city", "hour", "days_count")
    ) == {("a", hour, 2) for hour in range(24)}
    assert max(rows_per_file(table.read())) <= 20


def test_episode_shuffle_partitions_scale_with_polluted_hours(
    lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(episodes, "HOURS_PER_TASK", 3)
    num_cities = 2 * lake.spark.sparkContext.defaultParallelism + 1
    rows = [
        make_hourly_row(hour, str(city), pm2_5=20.0)
        for city in range(num_cities)
        for hour in range(3)
    ]
    write_parquet(tmp_path / "landing" / "hours.parquet", rows, HOURLY_AIR)
    with partitioned_writes() as writes:
        episodes.start_pollution_episodes(
            lake, str(tmp_path / "landing")
        ).awaitTermination()
    assert re.search(
        rf"hashpartitioning\(date_retrieved#\d+, city#\d+, {num_cities}\)",
        writes[0].plan,
    )
    assert (
        collect_sorted(episodes.read_pollution_episodes(lake), "hour_count")
        == [(3,)] * num_cities
    )
