"""Match the request and response streams to find calls with no successful response by their deadline."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.calls import call_succeeded
from skyledger.functions.times import add_minutes
from skyledger.lake import Lake, TableSpec, by_date
from skyledger.operators.joins import join_lookup
from skyledger.schemas import (
    BOOLEAN,
    LONG,
    RESPONSES,
    RUN_REQUESTS,
    TEXT,
    TIMESTAMP,
    columns,
)
from skyledger.scratch import cached
from skyledger.sources.calls import CALL_KEY, plan_calls
from skyledger.sources.run_requests import resolve_requests
from skyledger.streaming.nearby import read_within_time_range
from skyledger.streaming.runner import CATCH_UP, Pace, read_landing, start_stream

RESPONSE_DEADLINE_MINUTES = 10

# `moment` is the request time in `CALL_STATUS` and the attempt time in `CALL_ATTEMPTS`.
CALL_STATUS = TableSpec(
    "gold",
    "call_status",
    columns(
        request_id=LONG,
        feed=TEXT,
        moment=TIMESTAMP,
        city=TEXT,
        attempts=LONG,
        answered=BOOLEAN,
    ),
    key=[*CALL_KEY, "moment"],
    partition_by=[by_date("moment")],
    by_city=True,
)
CALL_ATTEMPTS = TableSpec(
    "state",
    "call_attempts",
    columns(
        request_id=LONG,
        feed=TEXT,
        moment=TIMESTAMP,
        response_id=LONG,
        succeeded=BOOLEAN,
    ),
    partition_by=[by_date("moment")],
)

_CALL_COLUMNS = [*CALL_KEY, "moment", "city"]


def start_call_watch(
    lake: Lake,
    requests_folder: str,
    responses_folder: str,
    catalogue: DataFrame,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Start the stream that backs `read_overdue_calls`. A call and its attempts may arrive in any order."""
    requests = read_landing(lake, requests_folder, RUN_REQUESTS, pace)
    attempts = read_landing(lake, responses_folder, RESPONSES, pace).select(
        *CALL_KEY,
        F.col("fetched_at").alias("moment"),
        "response_id",
        call_succeeded().alias("succeeded"),
    )
    events = requests.unionByName(attempts, allowMissingColumns=True)
    output_tables = [CALL_ATTEMPTS, CALL_STATUS]
    return start_stream(
        lake,
        "call_watch",
        events,
        partial(_merge_events, lake, catalogue),
        output_tables,
        pace,
    )


def read_overdue_calls(lake: Lake, as_of: datetime | None = None) -> DataFrame:
    """Return calls with no successful attempt by their deadline, limited to deadlines before `as_of` if given."""
    overdue = (
        lake.table(CALL_STATUS)
        .read_or_empty()
        .filter(~F.col("answered"))
        .select(
            *CALL_KEY,
            "city",
            add_minutes(F.col("moment"), RESPONSE_DEADLINE_MINUTES).alias("deadline"),
            "attempts",
        )
    )
    return (
        overdue
        if as_of is None
        else overdue.filter(F.col("deadline") < F.lit(str(as_of)).cast(TIMESTAMP))
    )


def _merge_events(lake: Lake, catalogue: DataFrame, batch: DataFrame, _: int) -> None:
    """Append new attempts, then recompute the status of each new or affected call from all of its attempts.

    Attempts are counted by distinct ID, so appending one twice is safe.
    """
    status_table = lake.table(CALL_STATUS)
    attempts_table = lake.table(CALL_ATTEMPTS)
    with cached(batch.distinct()) as events:
        new_attempts = events.filter(F.col("response_id").isNotNull()).select(
            *CALL_ATTEMPTS.columns
        )
        attempts_table.append(new_attempts)
        requests = resolve_requests(
            events.filter(F.col("response_id").isNull()), catalogue
        )
        new_calls = (
            plan_calls(requests)
            .withColumnRenamed("requested_at", "moment")
            .select(*_CALL_COLUMNS)
        )
        existing_calls = read_within_time_range(
            status_table,
            new_attempts,
            "moment",
            -RESPONSE_DEADLINE_MINUTES,
            0,
            CALL_KEY,
        )
        with cached(
            new_calls.unionByName(existing_calls.select(*_CALL_COLUMNS)).distinct()
        ) as calls:
            status_table.upsert(
                _compute_call_status(
                    calls,
                    read_within_time_range(
                        attempts_table,
                        calls,
                        "moment",
                        0,
                        RESPONSE_DEADLINE_MINUTES,
                        CALL_KEY,
                    ),
                )
            )


def _compute_call_status(calls: DataFrame, stored_attempts: DataFrame) -> DataFrame:
    """Count each call's `attempts` within the deadline and set `answered` if any of them succeeded."""
    attempts = join_lookup(
        stored_attempts.withColumnRenamed("moment", "fetched_at"), calls, CALL_KEY
    )
    within_deadline = F.col("fetched_at").between(
        F.col("moment"), add_minutes(F.col("moment"), RESPONSE_DEADLINE_MINUTES)
    )
    return (
        calls.unionByName(attempts.filter(within_deadline), allowMissingColumns=True)
        .groupBy(*_CALL_COLUMNS)
        .agg(
            F.count_distinct("response_id").alias("attempts"),
            (F.count_if("succeeded") > 0).alias("answered"),
        )
    )
