"""Boundary and edge-case tests for column expressions."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.functions import geo, scoring, text, thresholds, times
from tests.support.compare import haversine_metres
from tests.support.rows import NAN, make_df


@pytest.fixture(scope="module")
def evaluate(spark):
    """Apply a column function to rows of arguments."""

    def run(function, arguments, types="double"):
        rows = [row if isinstance(row, tuple) else (row,) for row in arguments]
        column_types = types.split(", ") if ", " in types else [types] * len(rows[0])
        df = make_df(
            spark,
            rows,
            ", ".join(f"c{index} {dtype}" for index, dtype in enumerate(column_types)),
        )
        return [
            row[0] for row in df.select(function(*map(F.col, df.columns))).collect()
        ]

    return run


@pytest.fixture(scope="module")
def check(evaluate):
    """Assert that a column function maps each key of `cases` to its value."""

    def run(function, cases, types="double"):
        assert dict(zip(cases, evaluate(function, cases, types), strict=True)) == cases

    return run


def test_simplified_aqi_is_capped_and_returns_null_for_missing_values(check):
    cases = {
        0.0: 0,
        12.5: 50,
        18.75: 75,
        25.0: 100,
        40.0: 100,
        -1.0: -4,
        None: None,
        NAN: None,
    }
    check(scoring.simplified_aqi, cases)


def test_breakpoint_aqi_truncates_mean_and_rounds_half_up(check):
    cases = {
        0.0: (0, "GOOD"),
        0.6: (3, "GOOD"),
        12.09: (50, "GOOD"),
        12.1 - 1e-12: (51, "MODERATE"),
        35.5: (101, "UNHEALTHY_SENSITIVE"),
        150.4: (200, "UNHEALTHY"),
        250.4: (300, "VERY_UNHEALTHY"),
        350.5: (401, "HAZARDOUS"),
        9999.9: (500, "HAZARDOUS"),
        -0.1: None,
        NAN: None,
        None: None,
    }
    check(scoring.breakpoint_aqi, cases)


def test_health_alert_thresholds(check):
    levels = {
        "HIGH_ALERT": [(75, 20), (75 - 1e-12, None)],
        "MODERATE_ALERT": [(74.9, 31), (50, 9.9)],
        "LOW_ALERT": [
            (50, 30),
            (50, 30 + 1e-12),
            (50, 10),
            (49.9, 35.1),
            (0, 4.9),
            (None, 36),
            (60, None),
        ],
        "GOOD": [(49.9, 35), (0, 5), (0, 5 - 1e-12), (None, 20), (None, None)],
    }
    check(
        scoring.health_alert,
        {case: level for level, cases in levels.items() for case in cases},
    )


def test_allergy_risk_thresholds(check):
    levels = {
        "HIGH": [(51, 0, 21), (51, None, 21)],
        "MODERATE": [(50, 0, 21), (51, 0, 20), (0, 15.1, 0), (None, 16, None)],
        "LOW": [(30, 15, 11), (31, 15 + 1e-12, 10), (None, None, None)],
    }
    check(
        scoring.allergy_risk,
        {case: level for level, cases in levels.items() for case in cases},
    )


def test_outdoor_score_penalties(check):
    cases = {
        (0, 20, 0, 0): 100,
        (25, 20, 0, 0): 87,
        (40, 32, 0.5, 35): 66,
        (0, 10, 0, 30): 92,
        (0, 15, 5, 0): 80,
        (100, 45, 3, 50): 0,
        (-400, 20, -3, 0): 100,
        (20 + 1e-12, None, None, None): 90,
        (None, 20, 0, 0): None,
    }
    check(scoring.outdoor_score, cases)


def test_round_half_even_rounds_ties_to_even_digit(check):
    cases = {
        1.015: 1.02,
        1.025: 1.02,
        1.025 + 1e-12: 1.02,
        1.0251: 1.03,
        -2.675: -2.68,
        0.004: 0.0,
        None: None,
    }
    check(thresholds.round_half_even, cases)


def test_known_geohashes(check):
    cases = {
        (57.64911, 10.40744): "u4pruyd",
        (42.6, -5.6): "ezs42e4",
        (-34.625, -58.375): "69y7p8s",
        (0, 0): "s000000",
        (-1e-20, -1e-20): "7zzzzzz",
        (90, 180): "zzzzzzz",
        (-90, -180): "0000000",
        (90.1, 0): None,
        (NAN, 0): None,
        (0, None): None,
    }
    check(geo.geohash, cases)


def reference_geohash(latitude: float, longitude: float, length: int) -> str:
    axes, bits = [[longitude, -180.0, 180.0], [latitude, -90.0, 90.0]], ""
    for index in range(5 * length):
        value, low, high = axis = axes[index % 2]
        is_upper = value >= (low + high) / 2
        axis[1 if is_upper else 2] = (low + high) / 2
        bits += str(int(is_upper))
    return "".join(
        geo.GEOHASH_DIGITS[int(bits[start : start + 5], 2)]
        for start in range(0, len(bits), 5)
    )


POINTS = st.tuples(
    st.floats(-90, 90, allow_subnormal=False),
    st.floats(-180, 180, allow_subnormal=False),
)


@settings(max_examples=15, deadline=None, database=None)
@given(points=st.lists(POINTS, min_size=20, max_size=60), length=st.integers(1, 12))
def test_geohash_matches_bisection_reference(evaluate, points, length):
    actual = evaluate(
        lambda latitude, longitude: geo.geohash(latitude, longitude, length), points
    )
    assert actual == [reference_geohash(*point, length) for point in points]


def test_distances_are_correct_across_antimeridian_and_pole(evaluate):
    pairs = [
        (0.0, 179.9, 0.0, -179.9),
        (89.9, 0.0, 89.9, 180.0),
        (5.0, 5.0, 5.0, 5.0),
        (0.0, 0.0, 0.0, 180.0),
    ]
    arcs = [haversine_metres(pair[:2], pair[2:]) for pair in pairs]
    assert arcs[:3] == pytest.approx([22_239, 22_239, 0], abs=1)
    assert evaluate(geo.distance_m, pairs) == pytest.approx(arcs)
    chords = evaluate(
        lambda *pair: geo.chord_distance_m(
            geo.to_cartesian(*pair[:2]), geo.to_cartesian(*pair[2:])
        ),
        pairs,
    )
    assert chords == pytest.approx([geo.arc_to_chord(arc) for arc in arcs])


def test_point_text_round_trips(check):
    format_cases = {
        (-34.611778, -58.417309): "(-34.611778, -58.417309)",
        (10.0, 0.001): "(10.0, 0.001)",
    }
    check(geo.point_text, format_cases)
    parse_cases = {point_str: point for point, point_str in format_cases.items()} | {
        "(1.0E-4, 2)": (0.0001, 2.0)
    }
    parse_cases |= dict.fromkeys(
        ["(nan, 1.0)", "1.0, 2.0", "(1.0, 2.0) ", ""], (None, None)
    )
    check(
        lambda point_col: F.struct(*geo.parse_point_text(point_col)),
        parse_cases,
        "string",
    )


def test_time_parsers_accept_only_valid_timestamps_in_exact_format(check):
    def parse_hour(time_col):
        return times.from_hour_number(times.hour_number(times.parse_time(time_col)))

    invalid = [
        None,
        "",
        "2023-02-29T05:00",
        "2024-02-21T24:00",
        "2024-02-21T05:60",
        "2024-02-21 05:00",
    ]
    invalid += [
        "2024-02-21T05:00:00",
        "2024-2-21T05:00",
        " 2024-02-21T05:00",
        "2024-02-21T05:00\n",
        "2024-02-21",
    ]
    for parse, truncate in [
        (times.parse_time, lambda timestamp: timestamp),
        (parse_hour, lambda timestamp: timestamp.replace(minute=0)),
        (times.parse_day, datetime.date),
    ]:
        valid = {
            time_str: truncate(datetime.fromisoformat(time_str))
            for time_str in ("2024-02-29T23:59", "2024-03-10T02:30")
        }
        check(parse, valid | dict.fromkeys(invalid), "string")


def test_time_parsers_match_strict_reference_after_up_to_two_character_edits(check):
    def generate_single_edits(time_str: str) -> set[str]:
        chars = ["", *"09 \t\0+-:.TZ*/é٣"]
        return {
            time_str[:pos] + char + time_str[pos + skip :]
            for pos in range(17)
            for char in chars
            for skip in (0, 1)
        }

    def parse_strict(time_str: str) -> datetime | None:
        with suppress(ValueError):
            timestamp = datetime.fromisoformat(time_str).replace(tzinfo=None)
            return (
                timestamp
                if timestamp.isoformat(timespec="minutes") == time_str
                else None
            )

    variants = {
        two_edits
        for one_edit in generate_single_edits("2124-02-29T23:00")
        for two_edits in generate_single_edits(one_edit)
    }
    check(
        times.parse_time,
        {time_str: parse_strict(time_str) for time_str in variants},
        "string",
    )
    expected_days = {
        time_str: (timestamp := parse_strict(time_str)) and timestamp.date()
        for time_str in variants
    }
    check(times.parse_day, expected_days, "string")


def test_hour_numbers_ignore_dst_transitions(check):
    timestamps = [
        datetime(2024, 3, 10, 2),
        datetime(2024, 11, 3, 1),
        datetime(1969, 12, 31, 23),
    ]
    epoch_hours = {
        timestamp: (timestamp - datetime(1970, 1, 1)).total_seconds() // 3600
        for timestamp in timestamps
    }
    check(times.hour_number, epoch_hours, "timestamp_ntz")
    check(
        times.from_hour_number,
        {int(epoch_hour): timestamp for timestamp, epoch_hour in epoch_hours.items()},
        "long",
    )


def test_lookback_defaults_to_a_week(check):
    end = date(2024, 3, 1)
    check(
        times.lookback_start,
        {(end, None): date(2024, 2, 23), (end, 0): end},
        "date, int",
    )


def test_normalize_city_only_lowercases_and_trims_whitespace(check):
    cases = {
        " Rosario\t": "rosario",
        " SÃO  Paulo　": "são  paulo",
        "​x": "​x",
        " ": "",
        None: None,
    }
    check(text.normalize_city, cases, "string")
