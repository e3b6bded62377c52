"""Tests for the streaming jobs with late, duplicate and split input, and with replayed micro-batches."""

from __future__ import annotations

from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter
from skyledger.schemas import (
    HOURLY_AIR,
    HOURLY_WEATHER,
    LOCATIONS,
    RESPONSES,
    RUN_REQUESTS,
)
from skyledger.session import ROCKSDB_STATE_SETTINGS
from skyledger.streaming import bronze, episodes, feed_health, overdue_calls, rollups
from tests.support.compare import collect_sorted
from tests.support.rows import (
    BASE_TIME,
    make_df,
    make_hourly_row,
    make_response,
    write_parquet,
)


class LandingZone:
    """A streaming source directory that receives Parquet files with a fixed schema."""

    def __init__(self, folder, schema):
        folder.mkdir()
        self.path = str(folder)
        self._folder = folder
        self._schema = schema
        self._numbers = count()

    def deliver(self, *rows) -> None:
        write_parquet(
            self._folder / f"{next(self._numbers)}.parquet", rows, self._schema
        )


@pytest.fixture
def weather(tmp_path):
    return LandingZone(tmp_path / "weather", HOURLY_WEATHER)


@pytest.fixture
def air(tmp_path):
    return LandingZone(tmp_path / "air", HOURLY_AIR)


@pytest.fixture
def responses(tmp_path):
    return LandingZone(tmp_path / "responses", RESPONSES)


def run_stream(start_query, *args) -> None:
    start_query(*args).awaitTermination()


def crash_and_restart_stream(start_query, *args) -> None:
    """Fail a micro-batch after its writes complete, then restart the query so that it replays the batch."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        return original_foreach_batch(writer, process_then_fail)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        run_stream(start_query, *args)
    run_stream(start_query, *args)


def test_bronze_keeps_latest_response_per_point(lake, responses):
    job = bronze.start_bronze_load, lake, responses.path
    other_point = make_response(2, values=[2.0], minute=5, latitude=1.0)
    failed = make_response(3, minute=9, status=500)
    responses.deliver(
        make_response(1, values=[1.0, 1.0], minute=5),
        other_point,
        failed,
        make_response(4, "nearest_stations"),
    )
    run_stream(*job)
    assert collect_sorted(lake.read("bronze", "forecast"), "temperature_2m") == [
        (1.0,),
        (1.0,),
        (2.0,),
    ]

    older = make_response(8, values=[8.0], minute=4, latitude=1.0)
    newer = make_response(5, values=[5.0], minute=5)
    responses.deliver(
        older,
        newer,
        failed,
        make_response(6, "nearest_stations", [6.0]),
        make_response(7, "pollen"),
    )
    crash_and_restart_stream(*job)
    assert collect_sorted(lake.read("bronze", "forecast"), "temperature_2m") == [
        (2.0,),
        (5.0,),
    ]
    assert collect_sorted(lake.read("bronze", "nearest_stations"), "distance") == [
        (6.0,)
    ]
    assert collect_sorted(
        lake.table(bronze.LOADED_RESPONSES).read(), "response_id", "row_count"
    ) == [(2, 1), (5, 1), (6, 1)]
    assert collect_sorted(
        lake.read("quarantine", "responses"), "response_id", "verdict"
    ) == [(3, "http_error")]


def test_late_snapshot_updates_existing_daily_summary(lake, weather):
    job = rollups.start_weather_summary, lake, weather.path
    weather.deliver(
        *[make_hourly_row(0, retrieved="2026-03-01", precipitation=1.0)] * 2
    )
    run_stream(*job)
    weather.deliver(make_hourly_row(1, retrieved="2025-12-02", precipitation=0.5))
    crash_and_restart_stream(*job)
    summary_df = lake.read("silver", "weather_summary_cells")
    assert collect_sorted(summary_df, "total_precipitation", "date_retrieved") == [
        (2.5, "2025-12-02")
    ]


def test_stateful_stream_uses_rocksdb_and_writes_one_file_per_month(lake, weather):
    weather.deliver(*(make_hourly_row(0, f"city{i}") for i in range(40)))
    query = rollups.start_weather_summary(lake, weather.path)
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert len(list(Path(lake.root, "silver").rglob("*.parquet"))) == 1
    assert not any(lake.spark.conf.get(key, None) for key in ROCKSDB_STATE_SETTINGS)


def test_feed_health_reaggregates_only_hours_around_new_response(
    lake, responses, monkeypatch
):
    responses.deliver(
        *(make_response(minute, minute=minute, body=None) for minute in range(3000))
    )
    run_stream(feed_health.start_feed_health, lake, responses.path)
    row_counts = []
    original_sliding_health = feed_health.sliding_health
    monkeypatch.setattr(
        feed_health,
        "sliding_health",
        lambda df: row_counts.append(df.count()) or original_sliding_health(df),
    )
    responses.deliver(make_response(5000, minute=1445))
    run_stream(feed_health.start_feed_health, lake, responses.path)
    assert row_counts == [9 * 15 + 1]


def test_scored_forecast_requires_both_feeds_and_uses_top_ranked_cell(
    lake, weather, air
):
    job = rollups.start_scored_forecast, lake, weather.path, air.path

    def collect_gold_rows():
        return collect_sorted(
            lake.read("gold", "forecast_combined"),
            "geohash",
            "temp_avg",
            "health_alert",
        )

    weather.deliver(
        make_hourly_row(0, retrieved="2025-11-29", temperature_2m=40.0),
        make_hourly_row(
            0, retrieved="2025-11-30", point=(0.0, 0.0), temperature_2m=20.0
        ),
    )
    run_stream(*job)
    assert collect_gold_rows() == []
    air.deliver(make_hourly_row(0, pm2_5=1.0))
    run_stream(*job)
    assert collect_gold_rows() == [("s000000", 20.0, "GOOD")]
    weather.deliver(
        make_hourly_row(
            0, retrieved="2025-11-28", point=(0.0, 0.0), temperature_2m=20.0
        )
    )
    crash_and_restart_stream(*job)
    assert collect_gold_rows() == [("69y7p8s", 40.0, "LOW_ALERT")]


def test_late_reading_merges_adjacent_pollution_runs(lake, air):
    job = episodes.start_pollution_episodes, lake, air.path

    def collect_episodes():
        return collect_sorted(
            episodes.read_pollution_episodes(lake),
            "first_hour",
            "hour_count",
            "peak_pm2_5",
        )

    air.deliver(
        *(make_hourly_row(hour, pm2_5=18.75) for hour in (0, 1, 2, 4, 5, 9)),
        make_hourly_row(6, pm2_5=9999.9),
    )
    run_stream(*job)
    assert collect_episodes() == [(BASE_TIME, 3, 18.75)]
    air.deliver(
        make_hourly_row(3, pm2_5=20.0),
        make_hourly_row(1, pm2_5=50.0),
        make_hourly_row(6, pm2_5=18.7),
    )
    crash_and_restart_stream(*job)
    assert collect_episodes() == [(BASE_TIME, 6, 50.0)]


def test_feed_health_window_spans_week_boundary(lake, responses):
    assert BASE_TIME.weekday() == 0
    for response_id, minute in enumerate([-1, 1, -50]):
        responses.deliver(make_response(response_id, minute=minute))
        run_stream(feed_health.start_feed_health, lake, responses.path)
    health_rows = collect_sorted(
        lake.table(feed_health.FEED_HEALTH).read(), "window_start", "calls"
    )
    assert [calls for _, calls in health_rows] == [1, 1, 1, 2, 2, 2, 2, 1]


def test_overdue_calls_depend_on_event_time_not_arrival_order(
    spark, lake, responses, tmp_path
):
    requests = LandingZone(tmp_path / "requests", RUN_REQUESTS)
    locations_df = make_df(spark, [("a", 0.0, 0.0)], LOCATIONS)
    job = (
        overdue_calls.start_call_watch,
        lake,
        requests.path,
        responses.path,
        locations_df,
    )

    def collect_overdue_calls(now=None):
        return dict(
            collect_sorted(
                overdue_calls.read_overdue_calls(lake, now), "feed", "attempts"
            )
        )

    failed = make_response(2, "historical", minute=-5, status=503)
    responses.deliver(
        make_response(1, minute=5),
        failed,
        make_response(3, "nearest_stations", minute=6),
    )
    run_stream(*job)
    requests.deliver(
        {"request_id": 1, "requested_at": BASE_TIME - timedelta(minutes=5), "city": "A"}
    )
    run_stream(*job)
    assert collect_overdue_calls() == {
        "historical": 1,
        "air_quality": 0,
        "nearest_stations": 0,
    }
    assert collect_overdue_calls(now=BASE_TIME) == {}
    responses.deliver(
        failed,
        make_response(4, "air_quality", minute=1),
        make_response(5, "historical", minute=-6),
    )
    crash_and_restart_stream(*job)
    assert collect_overdue_calls() == {"historical": 1, "nearest_stations": 0}
