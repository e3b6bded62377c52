"""Plan and replay the API calls for run requests, and report their outcomes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.calls import call_succeeded
from skyledger.operators.grouping import top_n_per_key
from skyledger.schemas import RESPONSES
from skyledger.sources.feeds import STANDARD_FEEDS, Feed
from skyledger.sources.payloads import OK
from skyledger.sources.run_requests import ACCEPTED, filter_accepted

CALL_KEY = ["request_id", "feed"]
ATTEMPT_ORDER = ["fetched_at", "response_id"]
MAX_ATTEMPTS = 4

# Call outcomes, from worst to best. A call takes the outcome of its best attempt.
OUTCOMES = ("rejected", "unanswered", "failed", "unloadable", "delivered")

# Takes the output of `plan_calls` and returns one `schemas.RESPONSES` row per attempt.
Transport = Callable[[DataFrame], DataFrame]


def plan_calls(
    requests: DataFrame, feeds: Sequence[Feed] = STANDARD_FEEDS
) -> DataFrame:
    """Expand resolved requests into one row per accepted request and feed, with the call's query `parameters`."""
    calls = F.array(
        *(
            F.struct(F.lit(feed.name).alias("feed"), _parameter_map(feed))
            for feed in feeds
        )
    )
    request_columns = ("request_id", "requested_at", "city", "latitude", "longitude")
    return filter_accepted(requests).select(*request_columns, F.inline(calls))


def replay_transport(response_log: DataFrame) -> Transport:
    """Return a transport that replays logged responses, for backfills and dry runs."""
    return lambda calls: response_log.join(calls, CALL_KEY, "left_semi").select(
        *RESPONSES.names
    )


def retrying_replay_transport(
    response_log: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> Transport:
    """Return a transport that simulates live retries from a log, stopping at success or `max_attempts`.

    Attempt n gets the call's n-th distinct response. Once those run out, attempts are a second apart with no response.
    """

    def fetch(calls: DataFrame) -> DataFrame:
        responses = (
            replay_transport(response_log)(calls)
            .select(*CALL_KEY, *ATTEMPT_ORDER, "status", "body")
            .distinct()
        )
        planned_attempts = calls.withColumn(
            "position", F.explode(F.sequence(F.lit(1), F.lit(max_attempts)))
        )
        prior_window = (
            Window.partitionBy(*CALL_KEY)
            .orderBy("position")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        last_fetched_at = F.coalesce(
            F.max("fetched_at").over(prior_window), "requested_at"
        )
        ranked_responses = top_n_per_key(
            responses, CALL_KEY, ATTEMPT_ORDER, max_attempts
        )
        attempts = planned_attempts.join(
            ranked_responses, [*CALL_KEY, "position"], "left"
        )
        derived_columns = {
            "is_needed": F.count_if(call_succeeded()).over(prior_window) == 0,
            "fetched_at": F.coalesce(
                "fetched_at", F.timestamp_add("SECOND", "position", last_fetched_at)
            ),
            "response_id": F.coalesce("response_id", F.xxhash64(*CALL_KEY, "position")),
        }
        return (
            attempts.withColumns(derived_columns)
            .filter("is_needed")
            .select(*RESPONSES.names)
        )

    return fetch


def build_call_report(
    calls: DataFrame, responses: DataFrame, skipped: Column | bool = False
) -> DataFrame:
    """Report each call's query parameters, attempt count and last attempt's outcome.

    A call with no attempts is `skipped` if that condition is true, otherwise `unanswered`.
    """
    attempts = responses.select(
        *CALL_KEY,
        "fetched_at",
        "response_id",
        "status",
        F.length("body").cast("long").alias("body_chars"),
    ).distinct()
    call_stats = attempts.groupBy(*CALL_KEY).agg(
        F.count("*").alias("attempts"),
        F.max(F.struct("fetched_at", "response_id", "status", "body_chars")).alias(
            "last"
        ),
    )
    parameters = F.col("parameters")
    unattempted = F.when(F.lit(skipped), "skipped").otherwise("unanswered")
    outcome = (
        F.when(F.col("attempts").isNull(), unattempted)
        .when(call_succeeded(), "fetched")
        .otherwise("failed")
    )
    return calls.join(
        call_stats.select(*CALL_KEY, "attempts", "last.*"), CALL_KEY, "left"
    ).select(
        *CALL_KEY,
        "latitude",
        "longitude",
        parameters["hourly"].alias("hourly"),
        parameters["start_date"].cast("date").alias("start_date"),
        parameters["end_date"].cast("date").alias("end_date"),
        parameters["limit"].cast("int").alias("station_limit"),
        parameters["radius"].cast("int").alias("radius_m"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        "status",
        "body_chars",
        outcome.alias("outcome"),
    )


def count_outcomes_by_day(
    requests: DataFrame, responses: DataFrame, feeds: Sequence[Feed] = STANDARD_FEEDS
) -> DataFrame:
    """Count calls per request date and feed, in total and for each of the `OUTCOMES`.

    Expects resolved requests and validated responses.
    """
    calls = requests.withColumn("feed", F.explode(F.lit([feed.name for feed in feeds])))
    call_results = responses.groupBy(*CALL_KEY).agg(
        F.bool_or(call_succeeded()).alias("succeeded"),
        F.bool_or(F.col("verdict") == OK).alias("loadable"),
    )
    outcome = (
        F.when(F.col("verdict") != ACCEPTED, "rejected")
        .when(F.col("succeeded").isNull(), "unanswered")
        .when(~F.col("succeeded"), "failed")
        .when(~F.col("loadable"), "unloadable")
        .otherwise("delivered")
    )
    return (
        calls.join(call_results, CALL_KEY, "left")
        .groupBy(F.col("requested_at").cast("date").alias("date"), "feed")
        .agg(
            F.count("*").alias("requested"),
            *(F.count_if(outcome == name).alias(name) for name in OUTCOMES),
        )
    )


def _parameter_map(feed: Feed) -> Column:
    parameters = feed.parameters()
    values = F.array(*(value.cast("string") for value in parameters.values()))
    return F.map_from_arrays(F.lit(list(parameters)), values).alias("parameters")
