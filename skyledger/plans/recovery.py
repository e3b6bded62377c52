"""Reprocess quarantined responses after an upstream API renames a variable, without refetching them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.lake import Lake
from skyledger.lake.tables import REJECTED_RESPONSES
from skyledger.operators.grouping import union_all
from skyledger.operators.joins import hint_hash_join, join_lookup, semi_join, anti_join
from skyledger.parallel import run_concurrently
from skyledger.plans.bronze import filter_by_feeds, store_snapshots
from skyledger.schemas import RESPONSES, SNAPSHOT_KEY
from skyledger.scratch import cached, materialize
from skyledger.sources.feeds import HOURLY_FEEDS, Feed
from skyledger.sources.payloads import ANSWER_ORDER, OK, check_responses

_LOADED_EFFECTS = ("replaced", "added")


def reprocess_quarantined_responses(
    lake: Lake,
    response_log: DataFrame,
    variable_aliases: Mapping[str, str],
    feeds: Sequence[Feed] = HOURLY_FEEDS,
) -> DataFrame:
    """Revalidate quarantined responses using `variable_aliases`, and load the ones that now pass.

    `response_log` holds the responses the lake was loaded from. Their bodies are not read: any response that is not
    quarantined is assumed valid and deduplicated with the recovered responses for the same point and day. Bronze is
    written before the quarantine is cleared, so a rerun completes an interrupted run.

    Returns each revalidated response with its `verdict` and `effect`: `quarantined`, `superseded`, `replaced` or `added`.
    """
    quarantine = lake.table(REJECTED_RESPONSES)
    quarantined = filter_by_feeds(quarantine.read_or_empty(), feeds).select(
        *RESPONSES.names
    )
    with cached(check_responses(quarantined, feeds, variable_aliases)) as checked:
        outcomes = materialize(
            _classify_recovery_effects(checked, response_log), "recovered"
        )
        to_load = semi_join(
            checked,
            outcomes.filter(F.col("effect").isin(*_LOADED_EFFECTS)).select(
                "response_id"
            ),
        )
        with cached(to_load):
            writes = [
                partial(
                    store_snapshots,
                    lake,
                    to_load,
                    feed,
                    [*SNAPSHOT_KEY, feed.point_column],
                )
                for feed in feeds
            ]
            run_concurrently(lake.spark, writes)
    quarantine.delete(
        outcomes.filter(F.col("verdict") == OK).select(*REJECTED_RESPONSES.key)
    )
    return outcomes


def with_stored_totals(
    lake: Lake,
    outcomes: DataFrame,
    measures: Sequence[str],
    feeds: Sequence[Feed] = HOURLY_FEEDS,
) -> DataFrame:
    """Add each response's bronze `row_count` and the `value_sum` of the first of `measures` present in its feed."""

    def compute_totals(feed: Feed) -> DataFrame:
        measure = next(name for name in measures if name in feed.table.columns)
        loaded = outcomes.filter(
            (F.col("feed") == feed.name) & F.col("effect").isin(*_LOADED_EFFECTS)
        )
        response_keys = loaded.select("response_id", "slot.*").drop("feed")
        partition_rows = lake.table(feed.table).read_partitions_of(response_keys)
        stored = join_lookup(
            partition_rows,
            hint_hash_join(response_keys),
            [feed.point_column, *SNAPSHOT_KEY],
        )
        return stored.groupBy("response_id").agg(
            F.count("*").alias("row_count"), F.sum(measure).alias("value_sum")
        )

    report = outcomes.select("response_id", "feed", "verdict", "effect")
    return report.join(
        union_all(map(compute_totals, feeds)), "response_id", "left"
    ).fillna({"row_count": 0, "value_sum": 0.0})


def _classify_recovery_effects(
    checked: DataFrame, response_log: DataFrame
) -> DataFrame:
    """Assign each response an `effect` based on the latest response per `slot` (feed, city, requested point, day)."""
    day = F.col("fetched_at").cast("date").cast("string").alias("date_retrieved")
    dedup_key = F.struct(
        "feed",
        "city",
        F.array("latitude", "longitude").alias("requested_coordinates"),
        day,
    ).alias("slot")
    revalidated = checked.select(*ANSWER_ORDER, "feed", "verdict", dedup_key)
    recovered = revalidated.filter(F.col("verdict") == OK)
    already_valid = anti_join(
        response_log.select(*ANSWER_ORDER, dedup_key), revalidated.select("response_id")
    )
    conflicting = semi_join(already_valid, recovered.select("slot"))
    latest_per_key = (
        union_all([recovered, conflicting])
        .groupBy("slot")
        .agg(
            F.max(F.struct(*ANSWER_ORDER))["response_id"].alias("winner"),
            F.bool_or(F.isnull("verdict")).alias("was_filled"),
        )
    )
    effect = (
        F.when(F.col("verdict") != OK, "quarantined")
        .when(F.col("response_id") != F.col("winner"), "superseded")
        .when(F.col("was_filled"), "replaced")
        .otherwise("added")
    )
    return join_lookup(revalidated, latest_per_key, ["slot"], "left").select(
        *revalidated.columns, effect.alias("effect")
    )
