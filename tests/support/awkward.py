"""Generate a small set of edge-case extracts. All names, readings and malformed response bodies are synthetic.

The data covers a dense cluster of cities, many with identical coordinates, a ring at the search radius boundary,
a long chain, a pole and the antimeridian; one city polled at many coordinates; and timestamps spanning a DST
transition, a leap day and a year boundary. A few rows contain extreme dates and numeric values.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from skyledger.schemas import AIR_MEASURES, WEATHER_MEASURES
from tests.support.rows import (
    NAN,
    make_response_body,
    format_hour,
    make_hourly_row,
    make_response,
)

HUB = "hub"
EDGE_CASE_NAMES = ["l'été", "st._a b", "a/b=c%20", "x" * 300, "\U0001f327", "～", "12"]
NAME_VARIANTS = ["HUB", " hub\t", " L'ÉTÉ　", ""]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2023-02-29T05:00",
    "2024-03-10T24:00",
    "2024-03-10T05:60",
    "2024-03-10T05:00\n",
]
INVALID_POINTS = [[None, 1.0], [NAN, 1.0], [90.5, 0.0], [0.0, -180.5]]
EDGE_CASE_VALUES = [None, None, NAN, -999.0, -1.0, 9999.9, 0.0, 60.0]
FEEDS = ["forecast", "historical", "air_quality", "nearest_stations"]
FIRST_DAY = datetime(2024, 3, 8)


def generate_edge_case_datasets(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    points = _generate_catalogue(rng)
    polled_cities = {
        name: point
        for name, point in points.items()
        if name.startswith("chain") or rng.random() < 0.5
    }
    polled_cities |= {
        name: points.get(name, points[HUB])
        for name in (HUB, *EDGE_CASE_NAMES, *NAME_VARIANTS)
    }
    reloaded_cities = {
        name: point
        for name, point in points.items()
        if name == HUB or rng.random() < 0.1
    }
    requests = _generate_requests(rng, points)
    datasets = {
        "locations": [(name, *point) for name, point in points.items()],
        "run_requests": requests,
        "responses": _generate_responses(rng, requests),
        "forecast": _generate_hourly_rows(
            rng, polled_cities, WEATHER_MEASURES, range(-2, 72)
        ),
        "historical": _generate_hourly_rows(
            rng,
            polled_cities,
            WEATHER_MEASURES,
            range(-48, 24),
            long_hours=range(-1800, 24),
        ),
        "air_quality": _generate_hourly_rows(
            rng, polled_cities, AIR_MEASURES, range(48)
        ),
        "historical_reload": _generate_hourly_rows(
            rng, reloaded_cities, WEATHER_MEASURES, range(-80, -62)
        ),
        "nearest_stations": _generate_stations(rng, polled_cities),
    }
    extreme_rows = _make_extreme_rows()
    return {name: rows + extreme_rows.get(name, []) for name, rows in datasets.items()}


def _make_extreme_rows() -> dict[str, list]:
    def make_measures(value: float) -> dict[str, float]:
        return dict.fromkeys((*WEATHER_MEASURES, *AIR_MEASURES), value)

    days = {
        "ancient": "0001-01-01",
        "julian": "1582-10-10",
        "epoch\n\0": "1969-12-31",
        "future": "9999-12-31",
    }
    hourly_rows = [
        make_hourly_row(
            f"{day}T{hour:02d}:00", city, day, **make_measures(20.0 + hour % 3)
        )
        for city, day in days.items()
        for hour in (*range(7), *range(8, 24))
    ]
    for hour, value in [(0, 1e300), (1, 1e300), (24, -1e300), (48, 5e-324), (72, -0.0)]:
        hourly_rows.append(make_hourly_row(hour, "huge", **make_measures(value)))
    for point in [
        (-math.inf, -math.inf),
        (-0.0, 0.0),
        (0.0, -0.0),
        (90.0, 180.0),
        (-90.0, -180.0),
        (None, None),
    ]:
        hourly_rows.append(
            make_hourly_row(
                0,
                "edges",
                point=point,
                requested_coordinates=list(point),
                **make_measures(1.0),
            )
        )
    request_times = {
        -(2**63): datetime(1500, 1, 1),
        -5: datetime(1969, 12, 31, 23, 58),
        2**62: datetime(9999, 12, 30),
    }
    return {
        "locations": [
            ("ancient", 1.0, 1.0),
            ("future", 1.0, 1.1),
            ("edges", math.inf, 0.0),
            ("huge", -90.0, 77.0),
        ],
        "run_requests": [
            {"request_id": key, "requested_at": ts, "city": "ancient"}
            for key, ts in request_times.items()
        ],
        "responses": [
            make_response(key + i, feed, request_id=key, fetched_at=ts, city="ancient")
            for key, ts in request_times.items()
            for i, feed in enumerate(FEEDS)
        ],
        **dict.fromkeys(
            ["forecast", "historical", "air_quality", "historical_reload"], hourly_rows
        ),
    }


def _generate_catalogue(rng: Random) -> dict[str, tuple[float, float]]:
    def jitter_point(latitude, longitude, stddev_degrees):
        wrapped_longitude = (longitude + rng.gauss(0, stddev_degrees) + 180) % 360 - 180
        return round(latitude + rng.gauss(0, stddev_degrees), 6), round(
            wrapped_longitude, 6
        )

    def make_ring_point(angle):
        return jitter_point(
            10 + 0.9 * math.sin(angle), 20 + 0.913 * math.cos(angle), 0.01
        )

    return {
        HUB: (10.0, 20.0),
        **{name: jitter_point(-40, -60, 0.3) for name in EDGE_CASE_NAMES},
        **{f"crowd{i}": jitter_point(10, 20, 0.01) for i in range(130)},
        **{f"stack{i}": (10.3, 20.3) for i in range(60)},
        **{f"ring{i}": make_ring_point(i / 4) for i in range(25)},
        **{f"chain{i}": (-20.0, 60 + 0.94 * i) for i in range(30)},
        **{f"pole{i}": (90 - 0.07 * i, rng.uniform(-180, 180)) for i in range(10)},
        **{f"dateline{i}": jitter_point(50, 180, 0.4) for i in range(12)},
        "alone": (0.0, 0.0),
        "nowhere": (NAN, 20.0),
        "off_globe": (95.0, 20.0),
    }


def _generate_hourly_rows(
    rng: Random, cities: dict, measures, hours: range, long_hours: range | None = None
) -> list[dict]:
    rows = []
    for city, (latitude, longitude) in cities.items():
        for offset in (
            range(5) if city == HUB else rng.sample(range(5), rng.choice([1, 2, 2]))
        ):
            day = FIRST_DAY + timedelta(days=-20 if offset == 4 else offset)
            hour_range = (
                long_hours if long_hours and city in EDGE_CASE_NAMES[:2] else hours
            )
            for shift in range(12 if city == HUB else 1):
                requested_point = [latitude + shift / 50, longitude]
                station_point = [
                    requested_point[0] - rng.choice([0, 0, 1e-5, 0.125]),
                    longitude,
                ]
                rows += _generate_snapshot(
                    rng, city, day, hour_range, requested_point, station_point, measures
                )
    return rows + rng.sample(rows, len(rows) // 20)


def _generate_snapshot(
    rng: Random, city, day, hours, requested_point, station_point, measures
) -> list[dict]:
    baselines = {
        name: rng.uniform(-5 if name == "temperature_2m" else 0, 45)
        for name in measures
    }
    if rng.random() < 0.15:
        baselines[measures[1]] *= 14
    noise = rng.choice([0, 3, 3, 3])
    missing_measure = rng.choice([*measures, *[None] * 12])
    gap_start = rng.choice(hours)
    gap = range(gap_start, gap_start + rng.choice([0, 1, 6, 7]))
    rows = []
    for hour in (hour for hour in hours if hour not in gap):
        values = {
            name: round(baselines[name] + rng.gauss(0, noise), 1)
            for name in measures
            if name != missing_measure
        }
        if "precipitation" in values:
            values["precipitation"] = rng.choice([0.1, 1.0, 2.5, *[0.0] * 20])
        if rng.random() < 0.01:
            values[rng.choice(measures)] = rng.choice(EDGE_CASE_VALUES)
        time = format_hour(
            hour, day + timedelta(minutes=30 if rng.random() < 0.01 else 0)
        )
        rows.append(
            {
                "time": (
                    rng.choice(INVALID_TIMESTAMPS) if rng.random() < 0.005 else time
                ),
                **({} if rng.random() < 0.005 else values),
                "station_coordinates": (
                    rng.choice(INVALID_POINTS)
                    if rng.random() < 0.005
                    else station_point
                ),
                "requested_coordinates": requested_point,
                "date_retrieved": str(day.date()),
                "city": city,
            }
        )
    return rows


def _generate_stations(rng: Random, cities: dict) -> list[dict]:
    rows = []
    for i, (city, point) in enumerate(cities.items()):
        station_ids = [f"{i:04d}", f"{i + 1:04d}" if city.startswith("chain") else None]
        station_ids += ["shared"] if city.startswith("crowd") else []
        for offset in rng.sample(range(4), 3):
            day = (FIRST_DAY + timedelta(days=offset)).date()
            rows += [
                {
                    "id": None if city == "12" else station_id,
                    "name": rng.choice(["North", "North", 'Süd "2"', None]),
                    "distance": rng.choice(
                        [0.0, 500.0, 25_000.0, 25_000.1, -1.0, NAN, None]
                    ),
                    "generated_at": rng.choice(
                        [f"{day} 06:00:00", f"{day} 07:00:00", None]
                    ),
                    "name_language": rng.choice(["en", "en", None]),
                    "query_coordinates": str(point),
                    "date_retrieved": str(day),
                    "city": city,
                }
                for station_id in station_ids
            ]
    return rows + rows[::9]


def _generate_requests(rng: Random, points: dict) -> list[dict]:
    names = [
        *EDGE_CASE_NAMES,
        *NAME_VARIANTS,
        *[HUB] * 8,
        "nowhere",
        "off_globe",
        "unlisted",
        "  ",
        None,
        *list(points)[20:25],
    ]
    explicit_points = [
        *[(None, None)] * 6,
        (1.5, 2.5),
        (1.5, None),
        (NAN, 2.5),
        (1.5, 181.0),
        (-90.0, 180.0),
    ]
    return [
        {
            "request_id": request_id,
            "requested_at": FIRST_DAY
            + timedelta(days=rng.randrange(1, 4), minutes=rng.choice([125, 1435])),
            "city": rng.choice(names),
            "lookback_window_days": rng.choice([None, None, 0, 30, 365, -1]),
            "end_date": rng.choice([None, date(2024, 3, 1)]),
            **dict(
                zip(("latitude", "longitude"), rng.choice(explicit_points), strict=True)
            ),
        }
        for request_id in range(90)
    ]


def _generate_responses(rng: Random, requests: list[dict]) -> list[dict]:
    rows = []
    for request in requests:
        point = rng.choice([(10.0, 20.0), (10.123456, -0.5)])
        for feed in [*FEEDS, rng.choice(["pollen", "Forecast"])]:
            for _ in range(rng.choice([0, 1, 1, 1, 3])):
                fetched_at = request["requested_at"] + timedelta(
                    seconds=rng.choice([-1, 0, 0, 290, 600, 601])
                )
                values = [
                    rng.choice([None, 3, 12.5, 30.25])
                    for _ in range(rng.choice([0, 1, 5, 5, 30]))
                ]
                body = make_response_body(
                    feed, values, fetched_at.replace(hour=0, minute=0, second=0)
                )
                rows.append(
                    {
                        "response_id": len(rows) * 7919 % 10_007,
                        "request_id": request["request_id"],
                        "feed": feed,
                        "city": request["city"] or "",
                        "latitude": point[0],
                        "longitude": point[1],
                        "fetched_at": fetched_at,
                        "status": rng.choice([200, 200, 200, 200, 399, 400, 429, None]),
                        "body": (
                            _corrupt_body(rng, body) if rng.random() < 0.3 else body
                        ),
                    }
                )
    return rows + rows[::7]


def _corrupt_body(rng: Random, body: str) -> str | None:
    return rng.choice(
        [
            None,
            "",
            "<html>Bad gateway</html>",
            body[:-9],
            body + body,
            f"[{body}]",
            json.dumps(json.loads(body), indent=2, sort_keys=True),
            body.replace("12.5", '"12.5"'),
            body.replace('"id": "00"', '"id": 0'),
            body.replace('"time": [', '"time": [null, ').replace(", ]", "]"),
            body.replace("windspeed_10m", "wind_speed_10m").replace(
                "generated", "made"
            ),
            body.replace('"hourly": {', '"hourly": {"ozone": null, '),
            body.replace('"Puerto Norte"', "null"),
        ]
    )
