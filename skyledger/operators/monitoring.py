"""Service health metrics derived from the response log. Redelivered responses are deduplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from skyledger.functions.calls import call_succeeded
from skyledger.functions.times import from_epoch_minutes, to_epoch_minutes
from skyledger.operators.grouping import prevent_inlining
from skyledger.operators.joins import join_lookup
from skyledger.schemas import TEXT, columns
from skyledger.sources.feeds import Feed
from skyledger.sources.payloads import parse_json_object

HEALTH_WINDOW_MINUTES = 60
HEALTH_STEP_MINUTES = 15


def detect_schema_drift(responses: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Report `unexpected` or `absent` hourly variables in each feed's responses, with first and last seen times."""
    variables_by_feed = {
        feed.name: feed.payload_schema["hourly"].dataType.names
        for feed in feeds
        if "hourly" in feed.payload_schema.names
    }
    expected = F.map_from_arrays(
        F.lit(list(variables_by_feed)), F.lit(list(variables_by_feed.values()))
    )[F.col("feed")]
    successful_responses = responses.filter(
        call_succeeded() & F.col("feed").isin(list(variables_by_feed))
    )
    parsed, payload = parse_json_object(
        "payload", F.col("body"), columns(hourly=MapType(TEXT, VariantType()))
    )
    parsed_responses = successful_responses.withColumn("payload", parsed).withColumn(
        "payload", payload
    )

    def label_changes(variables: Column, change: str) -> Column:
        return F.transform(
            variables,
            lambda name: F.struct(
                name.alias("variable"), F.lit(change).alias("change")
            ),
        )

    changes = F.concat(
        label_changes(F.array_except("found", expected), "unexpected"),
        label_changes(F.array_except(expected, "found"), "absent"),
    )
    return (
        parsed_responses.withColumn(
            "found", prevent_inlining(F.map_keys("payload.hourly"))
        )
        .select("response_id", "feed", "fetched_at", F.inline(changes))
        .distinct()
        .groupBy("feed", "variable", "change")
        .agg(
            F.count("*").alias("response_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def detect_outages(
    responses: DataFrame, slot_minutes: int = 5, min_failures: int = 3
) -> DataFrame:
    """Find consecutive time slots in which at least half of a feed's calls failed, and count the affected requests."""
    slot = F.floor(to_epoch_minutes(F.col("fetched_at")) / slot_minutes)
    calls = responses.select(
        "response_id",
        "request_id",
        "feed",
        slot.alias("slot"),
        (~call_succeeded()).alias("failed"),
    ).distinct()
    # Gaps and islands: slot minus row number is constant across consecutive slots, so it identifies the outage.
    failing_slots = (
        calls.groupBy("feed", "slot")
        .agg(F.count("*").alias("calls"), F.count_if("failed").alias("failures"))
        .filter(F.col("failures") * 2 >= F.col("calls"))
        .withColumn(
            "outage",
            F.col("slot")
            - F.row_number().over(Window.partitionBy("feed").orderBy("slot")),
        )
    )
    outages = failing_slots.groupBy("feed", "outage").agg(
        from_epoch_minutes(F.min("slot") * slot_minutes).alias("outage_start"),
        from_epoch_minutes((F.max("slot") + 1) * slot_minutes).alias("outage_end"),
        F.sum("calls").alias("calls"),
        F.sum("failures").alias("failures"),
    )
    affected_requests = (
        join_lookup(
            calls, failing_slots.select("feed", "slot", "outage"), ["feed", "slot"]
        )
        .groupBy("feed", "outage")
        .agg(
            F.count_distinct(F.when(F.col("failed"), F.col("request_id"))).alias(
                "requests_hit"
            )
        )
    )
    return (
        outages.filter(F.col("failures") >= min_failures)
        .join(affected_requests, ["feed", "outage"])
        .drop("outage")
    )


def with_health_windows(responses: DataFrame) -> DataFrame:
    """Expand each response to one row per sliding window that contains it, adding `window_start`."""
    window = F.window(
        "fetched_at",
        f"{HEALTH_WINDOW_MINUTES} minutes",
        f"{HEALTH_STEP_MINUTES} minutes",
    )
    return responses.withColumn("window_start", window["start"])


def sliding_health(responses: DataFrame) -> DataFrame:
    """Count calls, failures and throttled calls per feed and sliding window."""
    return (
        with_health_windows(
            responses.select("response_id", "feed", "fetched_at", "status").distinct()
        )
        .groupBy("feed", "window_start")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(~call_succeeded()).alias("failures"),
            F.count_if(F.col("status") == 429).alias("throttled"),
        )
        .withColumn("failure_rate", F.col("failures") / F.col("calls"))
    )
