"""HTTP transport that calls the live APIs from the executors."""

from __future__ import annotations

import http.client
import os
import secrets
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from datetime import UTC, datetime
from urllib.parse import urlencode, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schemas import RESPONSES
from skyledger.sources.calls import MAX_ATTEMPTS

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The hourly APIs are public. The station search host depends on the subscription.
HOURLY_URLS = {
    "forecast": "https://api.open-meteo.com/v1/forecast",
    "historical": "https://archive-api.open-meteo.com/v1/archive",
    "air_quality": "https://air-quality-api.open-meteo.com/v1/air-quality",
}
STATIONS_URL = "https://{host}/stations/nearby"

HOST_ENV_VAR = "SKYLEDGER_STATIONS_HOST"
API_KEY_ENV_VAR = "SKYLEDGER_STATIONS_KEY"


@dataclass(frozen=True)
class StationCredentials:
    """Host and key for the station API."""

    host: str
    key: str = field(repr=False)

    @classmethod
    def from_environment(cls) -> StationCredentials | None:
        """Read credentials from the environment, returning `None` unless both variables are set."""
        host = os.environ.get(HOST_ENV_VAR)
        key = os.environ.get(API_KEY_ENV_VAR)
        return cls(host, key) if host and key else None


@dataclass(frozen=True)
class Endpoint:
    """A feed's URL and headers. Headers are sent only to this URL and never appear in rows, query plans or logs."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)


def build_standard_endpoints(
    credentials: StationCredentials | None,
) -> dict[str, Endpoint]:
    """Return endpoints keyed by feed name, including the station API only if credentials are provided."""
    endpoints = {feed: Endpoint(url) for feed, url in HOURLY_URLS.items()}
    if credentials:
        headers = {
            "X-RapidAPI-Host": credentials.host,
            "X-RapidAPI-Key": credentials.key,
        }
        endpoints["nearest_stations"] = Endpoint(
            STATIONS_URL.format(host=credentials.host), headers
        )
    return endpoints


class KeepAliveClient:
    """HTTP client that reuses one connection per host. It does not follow redirects, so headers cannot leak."""

    def __init__(self, timeout_seconds: float = 30.0):
        self._timeout_seconds = timeout_seconds
        self._connections: dict[tuple[str, str], http.client.HTTPConnection] = {}

    def get(
        self, url: str, headers: Mapping[str, str]
    ) -> tuple[int | None, str | None]:
        """Send a GET request and return `(status, body)`, or `(None, None)` if no response was received."""
        scheme, host, path, query, _ = urlsplit(url)
        if (scheme, host) not in self._connections:
            connection_class = (
                http.client.HTTPSConnection
                if scheme == "https"
                else http.client.HTTPConnection
            )
            self._connections[scheme, host] = connection_class(
                host, timeout=self._timeout_seconds
            )
        connection = self._connections[scheme, host]
        try:
            connection.request("GET", f"{path}?{query}", headers=dict(headers))
            response = connection.getresponse()
            return response.status, response.read().decode(errors="replace")
        except (OSError, ValueError, http.client.HTTPException):
            # Discard the error message on purpose: for a malformed header, it would expose the API key.
            self._connections.pop((scheme, host)).close()
            return None, None

    def close(self) -> None:
        """Close all connections."""
        for connection in self._connections.values():
            connection.close()


@dataclass(frozen=True)
class HttpTransport:
    """Runs API calls in `parallel_calls` tasks, with a combined rate limit of `calls_per_second` attempts.

    Connection failures, throttling and server errors are retried with exponential backoff. Every attempt
    is recorded as a row, so a failed call never fails its task. `open_client` creates each task's client.
    """

    endpoints: Mapping[str, Endpoint]
    parallel_calls: int = 8
    calls_per_second: float = 10.0
    max_attempts: int = MAX_ATTEMPTS
    first_pause_seconds: float = 1.0
    open_client: Callable[[], KeepAliveClient] = KeepAliveClient

    def __call__(self, calls: DataFrame) -> DataFrame:
        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            schema = to_arrow_schema(RESPONSES)
            with closing(self.open_client()) as client:
                for batch in batches:
                    for call in batch.to_pylist():
                        yield pa.RecordBatch.from_pylist(
                            list(self._attempts(client, call)), schema
                        )

        supported_calls = calls.where(calls["feed"].isin(list(self.endpoints)))
        return supported_calls.repartition(
            self.parallel_calls, "request_id", "feed"
        ).mapInArrow(fetch, RESPONSES)

    def _attempts(self, client: KeepAliveClient, call: dict) -> Iterator[dict]:
        endpoint = self.endpoints[call["feed"]]
        url = f"{endpoint.url}{'&' if '?' in endpoint.url else '?'}{urlencode(call['parameters'])}"
        for attempt in range(self.max_attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            next_call_at = (
                time.monotonic() + self.parallel_calls / self.calls_per_second
            )
            now = datetime.now(UTC).replace(tzinfo=None)
            status, body = client.get(url, endpoint.headers)
            time.sleep(max(next_call_at - time.monotonic(), 0))
            yield call | {
                "response_id": secrets.randbits(63),
                "fetched_at": now,
                "status": status,
                "body": body,
            }
            if status is not None and status != 429 and status < 500:
                return
