"""Tests for run requests, API calls and the HTTP transport. No test opens a connection; the host and key are fake."""

from __future__ import annotations

import http.client
import json
from dataclasses import replace
from datetime import date
from itertools import pairwise
from unittest.mock import MagicMock
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.sql import functions as F

from skyledger.lake import Lake
from skyledger.plans.extract import fetch_calls, fetch_feeds
from skyledger.queries.ingest import ROOT_VARIABLE, fetch_live_feeds
from skyledger.schemas import LOCATIONS, RESPONSES, RUN_REQUESTS
from skyledger.sources import web
from skyledger.sources.calls import build_call_report, plan_calls, replay_transport
from skyledger.sources.catalogue import built_in_catalogue
from skyledger.sources.feeds import FORECAST
from skyledger.sources.run_requests import build_requests, resolve_requests
from tests.support.compare import collect_sorted
from tests.support.failures import power_cut_after
from tests.support.rows import BASE_TIME, NAN, make_df, make_response, write_extracts

CREDENTIALS = web.StationCredentials("stations.example", "made-up-key")


def make_stub_transport(statuses=None):
    """Build a transport whose stub client echoes each request and returns the statuses configured for its path."""

    class StubClient:
        def __init__(self):
            self.remaining = {
                path: list(status_codes)
                for path, status_codes in (statuses or {}).items()
            }

        def get(self, url, headers):
            status_codes = self.remaining.get(urlsplit(url).path)
            authorised = headers.get("X-RapidAPI-Key") == "made-up-key"
            return status_codes.pop(0) if status_codes else 200, json.dumps(
                {"url": url, "authorised": authorised}
            )

        def close(self):
            pass

    endpoints = web.build_standard_endpoints(CREDENTIALS)
    return web.HttpTransport(
        endpoints,
        2,
        calls_per_second=1000,
        first_pause_seconds=0,
        open_client=StubClient,
    )


@pytest.fixture
def resolved(spark):
    requests = build_requests(
        spark, [" Rosario", "atlantis"], BASE_TIME, lookback_window_days=3
    )
    return resolve_requests(requests, built_in_catalogue(spark))


def test_resolve_requests_assigns_first_matching_verdict(spark):
    cases = [
        ({"city": " NORTH "}, 1.0, "accepted"),
        ({"city": "north", "latitude": 5.0}, 1.0, "accepted"),
        (
            {
                "city": "elsewhere",
                "latitude": 5.0,
                "longitude": 6.0,
                "lookback_window_days": 0,
            },
            5.0,
            "accepted",
        ),
        ({"city": " ", "latitude": 95.0, "longitude": 6.0}, 95.0, "no_city"),
        ({"city": None}, None, "no_city"),
        (
            {"city": "elsewhere", "latitude": 5.0, "lookback_window_days": -1},
            None,
            "unknown_city",
        ),
        (
            {
                "city": "north",
                "latitude": 5.0,
                "longitude": NAN,
                "lookback_window_days": -1,
            },
            5.0,
            "bad_point",
        ),
        ({"city": "north", "lookback_window_days": -1}, 1.0, "bad_range"),
        ({"city": "north", "lookback_window_days": 1 - 2**31}, 1.0, "bad_range"),
    ]
    rows = [
        {"request_id": index, "requested_at": BASE_TIME, **case[0]}
        for index, case in enumerate(cases)
    ]
    result = resolve_requests(
        make_df(spark, rows, RUN_REQUESTS),
        make_df(spark, [("north", 1.0, 2.0)], LOCATIONS),
    )
    assert [
        row[1:] for row in collect_sorted(result, "request_id", "latitude", "verdict")
    ] == [case[1:] for case in cases]
    assert collect_sorted(
        result.filter("request_id = 0"), "start_date", "end_date"
    ) == [(date(2025, 11, 24), BASE_TIME.date())]


def test_calls_send_query_params_and_only_station_calls_send_api_key(lake, resolved):
    landed_df = fetch_feeds(lake, resolved, make_stub_transport())
    calls_by_feed = {
        feed: json.loads(body)
        for feed, body in collect_sorted(landed_df, "feed", "body")
    }
    location_params = {"latitude": "-32.944242", "longitude": "-60.639321"}
    weather_params = location_params | {
        "hourly": "temperature_2m,precipitation,windspeed_10m"
    }
    assert {
        feed: dict(parse_qsl(urlsplit(call["url"]).query))
        for feed, call in calls_by_feed.items()
    } == {
        "forecast": weather_params,
        "historical": weather_params
        | {"start_date": "2025-11-28", "end_date": "2025-12-01"},
        "air_quality": location_params | {"hourly": "pm10,pm2_5,carbon_monoxide"},
        "nearest_stations": {
            "lat": "-32.944242",
            "lon": "-60.639321",
            "limit": "50",
            "radius": "100000",
        },
    }
    assert calls_by_feed["nearest_stations"]["url"].startswith(
        "https://stations.example/stations/nearby?"
    )
    assert [feed for feed, call in calls_by_feed.items() if call["authorised"]] == [
        "nearest_stations"
    ]
    assert set(collect_sorted(landed_df, "city")) == {(" Rosario",)}


def test_api_key_does_not_leak_into_rows_query_plan_or_repr(resolved, capsys):
    transport = make_stub_transport()
    responses_df = transport(plan_calls(resolved))
    responses_df.explain(extended=True)
    assert (
        CREDENTIALS.key
        not in f"{capsys.readouterr().out} {responses_df.collect()} {transport} {CREDENTIALS}"
    )


def test_retries_only_transient_errors_and_isolates_failed_calls(lake, resolved):
    statuses = {
        "/v1/forecast": [None, 429, 200],
        "/v1/archive": [503] * 9,
        "/v1/air-quality": [400],
    }
    calls = plan_calls(resolved)
    report = build_call_report(
        calls, fetch_calls(lake, calls, make_stub_transport(statuses))
    )
    assert collect_sorted(report, "feed", "attempts", "status", "outcome") == [
        ("air_quality", 1, 400, "failed"),
        ("forecast", 3, 200, "fetched"),
        ("historical", 4, 503, "failed"),
        ("nearest_stations", 1, 200, "fetched"),
    ]


def test_transport_respects_rate_limit(resolved):
    transport = replace(make_stub_transport(), parallel_calls=1, calls_per_second=5)
    timestamps = [
        timestamp
        for (timestamp,) in collect_sorted(
            transport(plan_calls(resolved)), "fetched_at"
        )
    ]
    assert len(timestamps) == 4
    assert (
        min(
            (later - earlier).total_seconds() for earlier, later in pairwise(timestamps)
        )
        > 0.19
    )


def test_restart_does_not_refetch_landed_calls(spark, lake, resolved):
    calls = plan_calls(resolved).withColumn("request_id", F.lit(1).cast("long"))
    initial_transport = replay_transport(
        make_df(
            spark,
            [make_response(1), make_response(2, "historical", status=500)],
            RESPONSES,
        )
    )
    restart_transport = replay_transport(
        make_df(
            spark,
            [
                make_response(3),
                make_response(4, "historical"),
                make_response(5, "air_quality"),
            ],
            RESPONSES,
        )
    )
    fetch_calls(lake, calls, initial_transport)
    assert collect_sorted(
        fetch_calls(lake, calls, restart_transport), "response_id"
    ) == [(1,), (2,), (5,)]
    assert collect_sorted(
        fetch_calls(lake, calls, restart_transport, retry_failed=True), "response_id"
    ) == [(1,), (2,), (4,), (5,)]


def test_fetch_does_not_scan_response_bodies_from_earlier_weeks(spark, lake, resolved):
    transport = replay_transport(
        make_df(
            spark,
            [make_response(1), make_response(2, request_id=2, minute=20_000)],
            RESPONSES,
        )
    )
    for request_id in (1, 2):
        landed_df = fetch_feeds(
            lake,
            resolved.withColumn("request_id", F.lit(request_id)),
            transport,
            [FORECAST],
        )
        assert collect_sorted(landed_df, "response_id") == [(request_id,)]
        assert len(landed_df.inputFiles()) == 1


def test_fetch_live_feeds_writes_to_given_root_and_skips_only_unconfigured_calls(
    spark, tmp_path, monkeypatch
):
    request = {
        "request_id": 1,
        "requested_at": BASE_TIME,
        "city": "a",
        "latitude": 1.0,
        "longitude": 2.0,
    }
    extracts = write_extracts(tmp_path / "extracts", run_requests=[request])
    root = str(tmp_path / "lake")

    def fetch_outcomes(root) -> list[tuple]:
        report = fetch_live_feeds(
            spark,
            extracts,
            root,
            lambda endpoints: replace(make_stub_transport(), endpoints=endpoints),
        )
        return [outcome for _, outcome in collect_sorted(report, "feed", "outcome")]

    for name in (ROOT_VARIABLE, web.API_KEY_ENV_VAR):
        monkeypatch.delenv(name, raising=False)
    assert fetch_outcomes(None) == ["skipped"] * 4
    assert fetch_outcomes(root) == ["fetched", "fetched", "fetched", "skipped"]
    monkeypatch.setenv(web.HOST_ENV_VAR, CREDENTIALS.host)
    monkeypatch.setenv(web.API_KEY_ENV_VAR, CREDENTIALS.key)
    assert fetch_outcomes(root) == ["fetched"] * 4
    landed_rows = collect_sorted(
        Lake(spark, root).read("landing", "responses"), "feed", "body"
    )
    assert [json.loads(body)["authorised"] for _, body in landed_rows] == [
        False,
        False,
        False,
        True,
    ]


def test_fetch_resumes_after_crash_between_batches_without_loss_or_duplicates(
    spark, lake
):
    requests = build_requests(spark, list("abcdefgh"), BASE_TIME, point=(1.0, 2.0))
    calls = plan_calls(
        resolve_requests(requests, built_in_catalogue(spark)), [FORECAST]
    )
    with power_cut_after(1):
        fetch_calls(lake, calls, make_stub_transport(), calls_per_batch=4)
    first_batch_ids = set(
        collect_sorted(lake.read("landing", "responses"), "response_id")
    )
    landed_df = fetch_calls(lake, calls, make_stub_transport(), calls_per_batch=4)
    assert first_batch_ids and first_batch_ids < set(
        collect_sorted(landed_df, "response_id")
    )
    assert collect_sorted(landed_df, "city") == list(zip("abcdefgh"))


def test_client_reuses_connection_and_reconnects_after_failure(monkeypatch):
    mock_connection_cls = MagicMock()
    response = MagicMock(status=200, read=lambda: "°C".encode())
    mock_connection_cls.return_value.getresponse.side_effect = [
        response,
        response,
        TimeoutError(),
        response,
    ]
    monkeypatch.setattr(http.client, "HTTPSConnection", mock_connection_cls)
    client = web.KeepAliveClient()
    results = [
        client.get("https://weather.example/v1?a=1", {"h": "v"}) for _ in range(4)
    ]
    assert results == [(200, "°C"), (200, "°C"), (None, None), (200, "°C")]
    assert mock_connection_cls.call_count == 2
    mock_connection_cls.return_value.request.assert_called_with(
        "GET", "/v1?a=1", headers={"h": "v"}
    )
