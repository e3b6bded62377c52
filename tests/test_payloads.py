"""Tests for validating raw responses and parsing valid ones into rows. The invalid bodies are synthetic."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skyledger.lake import tables
from skyledger.operators.monitoring import detect_schema_drift
from skyledger.plans.bronze import load_responses
from skyledger.schemas import DOUBLE, RESPONSES, TEXT, columns
from skyledger.sources import feeds
from skyledger.sources.payloads import check_responses
from tests.support.compare import collect_sorted
from tests.support.rows import (
    GRID_POINT,
    REQUESTED_POINT,
    make_response_body,
    make_df,
    make_response,
)

WEATHER_BODY = make_response_body("forecast")
STATIONS_BODY = make_response_body("nearest_stations")


def make_weather_body(**hourly) -> str:
    payload = json.loads(WEATHER_BODY)
    return json.dumps(payload | {"hourly": payload["hourly"] | hourly})


def stations_with(*data) -> str:
    return json.dumps(json.loads(STATIONS_BODY) | {"data": data})


def assert_verdicts(spark, feed: str, bodies_by_verdict: dict[str, list]) -> None:
    expected = [
        (body, verdict)
        for verdict, bodies in bodies_by_verdict.items()
        for body in bodies
    ]
    responses_df = make_df(
        spark,
        [make_response(i, feed, body=body) for i, (body, _) in enumerate(expected)],
        RESPONSES,
    )
    actual = collect_sorted(
        check_responses(responses_df, feeds.STANDARD_FEEDS), "response_id", "verdict"
    )
    assert [(expected[index][0], verdict) for index, verdict in actual] == expected


def test_hourly_payload_validation(spark):
    not_json_object = [
        None,
        "",
        " ",
        "null",
        "7",
        "<html>",
        WEATHER_BODY[:-1],
        f"[{WEATHER_BODY}]",
        WEATHER_BODY.replace('"', "'"),
    ]
    trailing_data = [
        WEATHER_BODY + suffix
        for suffix in ("x", "}", "]", "]}", ",", ",null", WEATHER_BODY)
    ]
    trailing_data += [
        WEATHER_BODY + suffix
        for suffix in ('],"x":[1', '],"closed":true} junk', ",{}]}")
    ]
    trailing_data.append('{}],"items":[{},' + WEATHER_BODY)
    type_mismatches = [
        *(
            make_weather_body(precipitation=[1, value])
            for value in ("2", "NaN", "", True, [2], float("nan"))
        ),
        *(
            make_weather_body(time=["a", value])
            for value in (5, 5.5, False, ["b"], {"c": "d"})
        ),
        *(
            make_weather_body(time=["05:00", value])
            for value in (-5, True, ["06:00"], {"at": 6})
        ),
        *(make_weather_body(time=value) for value in ("a", "", {})),
        make_weather_body(precipitation=3),
        WEATHER_BODY.replace("-34.625", '"-34.625"'),
        '{"hourly": []}',
    ]
    bodies_by_verdict = {
        "malformed": [*not_json_object, *trailing_data, *type_mismatches],
        "incomplete": [
            "{}",
            WEATHER_BODY.replace("-34.625", "null"),
            WEATHER_BODY.replace("time", "Time"),
            make_weather_body(time=None),
        ],
        "ragged": [make_weather_body(precipitation=[1]), make_weather_body(time=[])],
        "empty": [make_response_body("forecast", [])],
        "ok": [
            f"\n {json.dumps(json.loads(WEATHER_BODY), indent=1, sort_keys=True)}\r\n",
            make_weather_body(
                time=[None, None], precipitation=[None, -999], ozone=["x"]
            ),
            make_weather_body(time=["5", "true"]),
            make_weather_body(time=[None, '{"at": 6}']),
            WEATHER_BODY.replace("-34.625", "400"),
        ],
    }
    assert_verdicts(spark, "forecast", bodies_by_verdict)


def test_schema_drift_detection_ignores_malformed_json(spark):
    drifted_body = make_weather_body(ozone=[1, 2])
    bodies = [
        drifted_body,
        drifted_body + '],"x":[1',
        drifted_body + '],"closed":true} junk',
    ]
    responses_df = make_df(
        spark,
        [make_response(index, body=body) for index, body in enumerate(bodies)],
        RESPONSES,
    )
    assert collect_sorted(
        detect_schema_drift(responses_df, feeds.STANDARD_FEEDS),
        "variable",
        "response_count",
    ) == [("ozone", 1)]


def test_station_payload_validation(spark):
    type_mismatches = [
        {"id": 7},
        {"name": "North"},
        {"name": {"en": "North", "de": 1}},
        {"distance": "5"},
        "07",
        [],
    ]
    bodies_by_verdict = {
        "malformed": [
            *map(stations_with, type_mismatches),
            '{"meta": {"generated": 1}, "data": [{}]}',
            '{"data": {}}',
        ],
        "incomplete": [
            '{"data": [{}]}',
            '{"meta": {"generated": "now"}, "data": null}',
        ],
        "empty": [stations_with()],
        "ok": [
            stations_with({}),
            stations_with(None),
            stations_with({"id": None, "name": {"en": None}, "x": 1}),
        ],
    }
    assert_verdicts(spark, "nearest_stations", bodies_by_verdict)


def test_http_status_is_validated_before_feed_and_body(spark):
    responses = [
        make_response(1, status=None),
        make_response(2, "tides", status=400),
        make_response(3, "Forecast"),
        make_response(4, status=399),
    ]
    validated_df = check_responses(
        make_df(spark, responses, RESPONSES), feeds.STANDARD_FEEDS
    )
    expected = [(1, "http_error"), (2, "http_error"), (3, "unknown_feed"), (4, "ok")]
    assert collect_sorted(validated_df, "response_id", "verdict") == expected


def test_load_is_idempotent_and_keeps_latest_valid_response_per_point_and_day(
    spark, lake
):
    latest_valid = make_response(3, values=[30.0], minute=5)
    malformed = make_response(4, minute=9, body="{")
    responses = [
        make_response(9, values=[10.0, 11.0, 12.0]),
        make_response(2, values=[20.0], minute=5),
        *[latest_valid, malformed] * 2,
        make_response(5, values=[50.0], latitude=1.0),
        make_response(6, values=[None], minute=24 * 60),
    ]
    for _ in range(2):
        load_responses(lake, make_df(spark, responses, RESPONSES), [feeds.FORECAST])
    bronze_df = lake.read("bronze", "forecast")
    assert collect_sorted(
        bronze_df,
        "date_retrieved",
        "temperature_2m",
        "requested_coordinates",
        "station_coordinates",
    ) == [
        ("2025-12-01", 30.0, list(REQUESTED_POINT), list(GRID_POINT)),
        ("2025-12-01", 50.0, [1.0, REQUESTED_POINT[1]], list(GRID_POINT)),
        ("2025-12-02", None, list(REQUESTED_POINT), list(GRID_POINT)),
    ]
    assert collect_sorted(
        lake.read("quarantine", "responses"), "response_id", "verdict", "body"
    ) == [(4, "malformed", "{")]


def test_station_name_uses_first_listed_language(spark, lake):
    data = [
        {"id": "007", "name": {"zh": '港 "1"', "en": "Port"}, "distance": 5},
        {"id": "8", "name": {}},
        None,
    ]
    responses_df = make_df(
        spark,
        [make_response(1, "nearest_stations", body=stations_with(*data))],
        RESPONSES,
    )
    load_responses(lake, responses_df, [feeds.NEAREST_STATIONS])
    bronze_df = lake.read("bronze", "nearest_stations")
    assert collect_sorted(bronze_df, "id", "name_language", "name", "distance") == [
        (None, None, None, None),
        ("007", "zh", '港 "1"', 5.0),
        ("8", None, None, None),
    ]
    assert set(collect_sorted(bronze_df, "query_coordinates")) == {
        ("(-34.611778, -58.417309)",)
    }


def test_loads_feed_with_custom_payload_schema(spark, lake):
    table_schema = columns(kind=TEXT, height=DOUBLE, date_retrieved=TEXT, city=TEXT)
    tides = feeds.Feed(
        name="tides",
        parameters=lambda: {"port": F.col("lookup_name")},
        payload_schema=columns(
            unit=TEXT, extremes=ArrayType(columns(kind=TEXT, height=DOUBLE))
        ),
        required=["unit"],
        series=["extremes"],
        to_rows=lambda df: df.select(
            F.inline("payload.extremes"), "date_retrieved", "city"
        ),
        table=tables.snapshot_table("bronze", "tides", table_schema),
    )
    valid_body = (
        '{"unit": "m", "extremes": [{"kind": "high", "height": 2}, {"kind": "low"}]}'
    )
    responses = [
        make_response(1, "tides", body=valid_body),
        make_response(2, "tides", body=valid_body.replace('"low"', "0")),
    ]
    load_responses(lake, make_df(spark, responses, RESPONSES), [tides])
    assert collect_sorted(lake.table(tides.table).read(), "kind", "height") == [
        ("high", 2.0),
        ("low", None),
    ]
    assert collect_sorted(
        lake.read("quarantine", "responses"), "response_id", "verdict"
    ) == [(2, "malformed")]
