"""Exact deduplication with heavy-hitter skew handling, using only DataFrame operations.

Texts are duplicates if they are identical after removing whitespace; null is treated as empty. Each group keeps the
longest original text, with ties broken by the smallest `doc_id`, nulls last. Misra-Gries summaries find candidate
heavy-hitter digests. These are verified with an exact count and their survivors are broadcast, so their duplicates
are resolved map-side. Every other group holds at most `1 / (counters + 1)` of the rows and uses a regular shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.columns import let, row_hash, text_or_empty, remove_white_space
from skyledger.operators.grouping import top_n_per_key
from skyledger.scratch import materialize

DEFAULT_NUM_COUNTERS = 4096

# Each Misra-Gries summary covers a block of at most 2**17 consecutive rows.
BLOCK_BITS = 17


def mark_duplicates(docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the binary SHA-256 `digest` for each input row.

    Exactly one row per group is kept, even among identical rows. Texts are hashed in full regardless of length and
    are never shuffled. Other columns are ignored. Empty input produces empty output.
    """
    fingerprints = _compute_fingerprints(docs)
    tagged = fingerprints.join(
        F.broadcast(_aggregate_heavy_hitters(fingerprints, counters)), "digest", "left"
    )
    is_heavy_hitter = F.col("winner").isNotNull()
    window = Window.partitionBy("digest")
    infrequent = tagged.filter(~is_heavy_hitter).withColumns(
        {
            "winner": _survivor_agg().over(window),
            "group_size": F.count("*").over(window),
        }
    )
    return (
        tagged.filter(is_heavy_hitter)
        .unionByName(infrequent)
        .select(
            "rank.doc_id",
            F.col("winner.rank.doc_id").alias("keep_id"),
            "group_size",
            (F.col("serial") == F.col("winner.serial")).alias("kept"),
            "digest",
        )
    )


def drop_duplicates(docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS) -> DataFrame:
    """Return the rows that `mark_duplicates` keeps, preserving all input columns regardless of their names.

    Ties on length and id are broken by a hash of all columns, so the result is deterministic.
    """
    heavy_hitters = _aggregate_heavy_hitters(_compute_fingerprints(docs), counters)
    rows = docs.select(
        F.struct("*").alias("row"),
        _text_digest(),
        _dedup_rank(),
        row_hash(docs).alias("tie"),
    )
    is_outranked = (rows["digest"] == heavy_hitters["digest"]) & (
        rows["rank"] != heavy_hitters["winner.rank"]
    )
    candidates = rows.join(F.broadcast(heavy_hitters), is_outranked, "left_anti")
    return top_n_per_key(candidates, ["digest"], ["rank", "tie"], 1).select("row.*")


def find_frequent_items(items: DataFrame, counters: int) -> DataFrame:
    """Return at most `counters` values of `item`, including all with a frequency above `1 / (counters + 1)`.

    Each `block` of rows, which must be bounded in size, is reduced to a Misra-Gries summary by subtracting the
    `(counters + 1)`-th largest count from all counts. The summaries are merged by addition (Agarwal et al.,
    "Mergeable summaries", 2012), so the work is spread evenly across tasks.
    """
    blocks = items.groupBy("block").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    ranked = blocks.select(
        F.sort_array(_run_length_encode(F.col("items")), asc=False).alias("counts")
    )
    decrement = F.coalesce(F.get("counts", counters)["count"], F.lit(0))
    summaries = ranked.select("counts", decrement.alias("decrement")).select(
        "decrement", F.inline(F.slice("counts", 1, counters))
    )
    residual = F.col("count") - F.col("decrement")
    merged = (
        summaries.filter(residual > 0)
        .groupBy("item")
        .agg(F.sum(residual).alias("count"))
    )
    return merged.orderBy(F.desc("count"), "item").limit(counters).select("item")


def _run_length_encode(items: Column) -> Column:
    """Return the `count` and `item` of each run in a sorted, non-empty array."""

    def build_runs(ends: Column) -> Column:
        def build_run(end: Column, index: Column) -> Column:
            start = F.coalesce(F.get(ends, index - 1), F.lit(0))
            return F.struct((end - start).alias("count"), items[end - 1].alias("item"))

        return F.transform(ends, build_run)

    positions = F.sequence(F.lit(1), F.size(items))
    return let(
        F.filter(positions, lambda end: ~F.get(items, end).eqNullSafe(items[end - 1])),
        build_runs,
    )


def _aggregate_heavy_hitters(fingerprints: DataFrame, counters: int) -> DataFrame:
    """Return the `winner` and exact `group_size` of each heavy-hitter `digest`, in at most `counters` rows."""
    item = F.xxhash64("digest").alias("item")
    candidates = find_frequent_items(
        fingerprints.select(F.shiftright("serial", BLOCK_BITS).alias("block"), item),
        counters,
    )
    return (
        fingerprints.select("*", item)
        .join(F.broadcast(candidates), "item", "left_semi")
        .groupBy("digest")
        .agg(_survivor_agg().alias("winner"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1, fingerprints.count() // (counters + 1)))
    )


def _compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Compute each row's `digest`, `rank` and `serial` id. The result is materialized to keep the ids stable."""
    return materialize(
        docs.select(
            _text_digest(),
            _dedup_rank(),
            F.monotonically_increasing_id().alias("serial"),
        ),
        "digests",
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(remove_white_space(text_or_empty()), 256)).alias("digest")


def _dedup_rank() -> Column:
    """Build the deduplication sort key. The row with the smallest key is kept."""
    neg_length = -F.length(text_or_empty())
    return F.struct(
        neg_length.alias("shortness"), F.isnull("doc_id").alias("unnamed"), "doc_id"
    ).alias("rank")


def _survivor_agg() -> Column:
    return F.min(F.struct("rank", "serial"))
