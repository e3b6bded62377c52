"""Cross-snapshot rollups, the scored forecast and its reports, checked against hand-computed values."""

from __future__ import annotations

import math

from skyledger.operators import reports, rollups
from skyledger.operators.scored_forecast import (
    compute_aqi_and_score,
    score_hourly_feeds,
)
from skyledger.schemas import HOURLY_AIR, HOURLY_WEATHER, SCORED_FORECAST
from tests.support.compare import collect_sorted
from tests.support.rows import GRID_POINT, NAN, make_df, make_hourly_row


def test_daily_weather_includes_duplicates_and_sentinels_but_drops_invalid_times_and_coordinates(
    spark,
):
    invalid_points = [
        (None, 0.0),
        (NAN, 0.0),
        (90.1, 0.0),
        (-math.inf, -math.inf),
        (-1e6, -1e300),
    ]
    rows = [
        *[
            make_hourly_row(
                0, retrieved="2025-12-03", temperature_2m=3.0, precipitation=1.0
            )
        ]
        * 2,
        make_hourly_row(
            23, retrieved="2025-12-02", temperature_2m=-999.0, precipitation=NAN
        ),
        make_hourly_row("2025-12-01T24:00", temperature_2m=50.0),
        *(
            make_hourly_row(0, point=point, temperature_2m=50.0)
            for point in invalid_points
        ),
    ]
    assert collect_sorted(
        rollups.daily_weather(make_df(spark, rows, HOURLY_WEATHER))
    ) == [
        (
            "2025-12-01",
            "a",
            "69y7p8s",
            -999.0,
            3.0,
            -331.0,
            2.0,
            None,
            *GRID_POINT,
            "2025-12-02",
            1002.0,
        )
    ]


def test_geohash_cell_uses_same_input_point_regardless_of_row_order(spark):
    points = [(0.0001, 0.0009), (0.0002, 0.0001), (0.0009, 0.0)]
    for ordered_points in (points, points[::-1]):
        daily_df = rollups.daily_weather(
            make_df(
                spark,
                [make_hourly_row(0, point=point) for point in ordered_points],
                HOURLY_WEATHER,
            )
        )
        assert collect_sorted(daily_df, "geohash", "latitude", "longitude") == [
            ("s000000", 0.0002, 0.0001)
        ]


def test_distinct_date_count_is_exact_across_years_with_null_measures(spark):
    rows = [make_hourly_row(24 * day + 5) for day in range(-400, 400, 8)] * 2
    profile_df = rollups.hour_of_day_profile(make_df(spark, rows, HOURLY_WEATHER))
    assert collect_sorted(profile_df) == [(5, "a", None, None, None, None, None, 100)]


def test_gold_keeps_latest_cell_and_only_days_in_both_feeds(spark):
    weather_rows = [
        make_hourly_row(
            0, retrieved="2025-11-29", point=(50.0, 50.0), temperature_2m=40.0
        ),
        make_hourly_row(
            0, retrieved="2025-11-30", point=(-50.0, -50.0), temperature_2m=40.0
        ),
        make_hourly_row(
            0, retrieved="2025-11-30", point=(0.0, 0.0), temperature_2m=20.0
        ),
        make_hourly_row(0, "A", temperature_2m=20.0),
    ]
    forecast_df = make_df(spark, weather_rows, HOURLY_WEATHER)
    air_df = make_df(
        spark,
        [make_hourly_row(0, pm2_5=5.0), make_hourly_row(24, pm2_5=10.0)],
        HOURLY_AIR,
    )
    gold_df = score_hourly_feeds(forecast_df, air_df)
    assert collect_sorted(gold_df, "date", "city", "geohash", "outdoor_score") == [
        ("2025-12-01", "a", "s000000", 90)
    ]
    scored_df = compute_aqi_and_score(
        rollups.select_latest_cells(rollups.daily_weather(forecast_df)),
        rollups.aggregate_daily_air_quality(air_df),
    )
    assert collect_sorted(scored_df, "aqi_simplified", "outdoor_score") == [
        (20.0, 90),
        (40.0, None),
    ]


def test_best_days_breaks_ties_by_date_then_city_and_excludes_null_scores(spark):
    scores = [
        ("d2", "a", 90),
        ("d1", "b", 90),
        ("d1", "B", 90),
        ("d0", "a", None),
        ("d9", "z", 91),
    ]
    rows = [
        dict(zip(("date", "city", "outdoor_score"), row, strict=True)) for row in scores
    ]
    ranked_df = reports.best_days(make_df(spark, rows, SCORED_FORECAST))
    assert collect_sorted(ranked_df, "position", "city") == [
        (1, "z"),
        (2, "B"),
        (3, "b"),
        (4, "a"),
    ]
