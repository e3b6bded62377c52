"""Resolve requests, call the APIs and write the raw responses to the landing table."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calls import call_succeeded
from skyledger.lake import Lake
from skyledger.lake.tables import LANDED_RESPONSES, REJECTED_REQUESTS
from skyledger.operators.joins import semi_join, anti_join
from skyledger.schemas import INT
from skyledger.scratch import materialize
from skyledger.sources.calls import CALL_KEY, Transport, build_call_report, plan_calls
from skyledger.sources.feeds import STANDARD_FEEDS, Feed
from skyledger.sources.run_requests import filter_rejected, resolve_requests
from skyledger.sources.web import (
    Endpoint,
    HttpTransport,
    StationCredentials,
    build_standard_endpoints,
)

# Approximate number of calls per write, which limits the work lost if a run is interrupted.
CALLS_PER_BATCH = 5000

# Builds a transport from the endpoints available to a run, keyed by feed name.
TransportFactory = Callable[[Mapping[str, Endpoint]], Transport]


def fetch_and_land(
    lake: Lake,
    requests: DataFrame,
    catalogue: DataFrame,
    credentials: StationCredentials | None,
    transport_factory: TransportFactory = HttpTransport,
    run_number: int | None = None,
) -> DataFrame:
    """Run the fetch job: execute pending calls, log every attempt in the lake, and return a report of all calls.

    Without credentials, station calls are `skipped`. They do not count as attempts and are left for a later run.
    """
    endpoints = build_standard_endpoints(credentials)
    calls = plan_calls(resolve_and_quarantine_requests(lake, requests, catalogue))
    has_endpoint = F.col("feed").isin(list(endpoints))
    responses = fetch_calls(
        lake,
        calls.filter(has_endpoint),
        transport_factory(endpoints),
        run_number=run_number,
    )
    return build_call_report(calls, responses, skipped=~has_endpoint)


def resolve_and_quarantine_requests(
    lake: Lake, requests: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Resolve the requests, quarantine the rejected ones with their verdict, and return all requests."""
    resolved = materialize(resolve_requests(requests, catalogue), "requests")
    lake.table(REJECTED_REQUESTS).replace(
        filter_rejected(resolved), REJECTED_REQUESTS.key
    )
    return resolved


def fetch_calls(
    lake: Lake,
    calls: DataFrame,
    transport: Transport,
    retry_failed: bool = False,
    run_number: int | None = None,
    calls_per_batch: int = CALLS_PER_BATCH,
) -> DataFrame:
    """Execute the calls missing from the response log, append every attempt, and return the full log.

    Calls run in batches per feed, and each batch is committed before the next starts. A call whose attempts all
    failed is also logged, and is retried only if `retry_failed` is set.
    """
    response_log = lake.table(LANDED_RESPONSES)
    responses = response_log.read_or_empty()
    completed = responses.filter(call_succeeded()) if retry_failed else responses
    pending = materialize(anti_join(calls, completed.select(*CALL_KEY)), "calls")
    for feed, count in sorted(pending.groupBy("feed").count().collect()):
        num_batches = math.ceil(count / calls_per_batch)
        for batch_id in range(num_batches):
            batch = pending.filter(
                (F.col("feed") == feed)
                & (F.pmod(F.xxhash64("request_id"), num_batches) == batch_id)
            )
            response_log.append(
                transport(batch).withColumn("run_number", F.lit(run_number).cast(INT))
            )
    return response_log.read_or_empty()


def fetch_feeds(
    lake: Lake,
    resolved: DataFrame,
    transport: Transport,
    feeds: Sequence[Feed] = STANDARD_FEEDS,
) -> DataFrame:
    """Fetch missing or failed responses, and return the log partitions that contain the requests' responses.

    Older response bodies in the log are never read.
    """
    responses = fetch_calls(
        lake, plan_calls(resolved, feeds), transport, retry_failed=True
    )
    return lake.table(LANDED_RESPONSES).read_partitions_of(
        semi_join(responses, resolved.select("request_id"))
    )
