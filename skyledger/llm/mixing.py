"""Mix sources to target weights using Efraimidis-Spirakis sampling, with DataFrame operations only.

Each source first contributes as many full epochs as fit in its target. To fill the remainder, each document gets a
sampling key (an exponential variate divided by its quality weight), and documents are selected in key order until
their cumulative size is closest to the target. Only the cutoff key is needed. It is found from cumulative sums over
progressively finer key buckets, then over the keys in one bucket, so no task sorts a source and no text is sorted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.columns import (
    WORD_PATTERN,
    count_matches,
    row_hash,
    text_or_empty,
    uniform,
)
from skyledger.operators.grouping import with_global_offset
from skyledger.scratch import materialize

# A key bucket is split into this many sub-buckets (a power of two) until it has at most this many rows.
FAN_OUT = 256

QUALITY_BOUNDS = (1e-9, 1e9)


def prose_quality(text: Column) -> Column:
    """Return a weight that is near 1 for prose and drops sharply with the fraction of capitals, digits and symbols."""
    non_prose_count = count_matches(text, r"[^a-z\s\p{Ll}\p{Lo}\p{M}]")
    return F.pow(1 - non_prose_count / F.greatest(F.length(text), F.lit(1)), 4)


def word_count(text: Column) -> Column:
    """Count whitespace-separated words."""
    return count_matches(text, WORD_PATTERN)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    `budget` (by default the total size of all documents) is allocated according to the `source` and `weight` columns
    of `weights`. Null is treated as a regular source, and sources without a positive weight contribute nothing. Each
    target is capped at `max_epochs` times the source size, and the excess is redistributed to the other sources.
    `size` and `quality` receive the text column and may reference other columns. Documents with a null, NaN or
    non-positive quality are sampled last.
    """

    weights: DataFrame
    budget: float | None = None
    max_epochs: int = 3
    size: Callable[[Column], Column] = word_count
    quality: Callable[[Column], Column] = prose_quality
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target` and the number of `copies` for each input row.

    A source deviates from its target by at most half its largest document. Null and empty texts have size 0, and long
    texts are never truncated. Duplicate rows are counted separately. Sampling depends only on row values and the
    seed, and extra columns of any name affect only the sampling key. Empty input produces empty output.
    """
    keyed_df = materialize(
        docs.select("doc_id", *_sampling_columns(docs, config)), "draws"
    )
    plan_df = _with_copy_counts(keyed_df, _compute_quotas(keyed_df, config))
    return plan_df.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the input rows with all columns, each repeated according to its copy count in `plan_mix`."""
    keyed_df = docs.select(F.struct("*").alias("row"), *_sampling_columns(docs, config))
    plan_df = _with_copy_counts(
        keyed_df, _compute_quotas(materialize(keyed_df.drop("row"), "draws"), config)
    )
    return plan_df.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def cyclic_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted in code point order with nulls last."""
    ranked_df = with_global_offset(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight_index = (F.col("rows_before") % len(weights)).cast("int")
    return ranked_df.select(
        "source",
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def _sampling_columns(docs: DataFrame, config: MixConfig) -> list[Column]:
    lower, upper = map(F.lit, QUALITY_BOUNDS)
    quality = F.least(
        F.greatest(
            F.nanvl(config.quality(text_or_empty()).cast("double"), lower), lower
        ),
        upper,
    )
    key = -F.log(uniform(row_hash(docs, config.seed))) / quality
    size = F.greatest(config.size(text_or_empty()).cast("long"), F.lit(0))
    return [F.col("source"), size.alias("size"), key.alias("key")]


def _compute_quotas(keyed_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full `epochs`, remainder cutoff key (`cut`), and rows `tied` and `taken` at that key."""
    targets_df = _compute_targets(keyed_df, config).withColumn(
        "epochs",
        F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
            "int"
        ),
    )
    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    cutoff_keys_df = _find_cutoff_key(
        keyed_df,
        targets_df.select("source", remainder.alias("wanted")).filter("wanted > 0"),
    )
    selected_count = F.round(F.col("wanted") / F.col("size") * F.col("tied")).cast(
        "long"
    )
    cutoffs_df = cutoff_keys_df.select(
        "source", "cut", "tied", selected_count.alias("taken")
    )
    return materialize(_join_on_source(targets_df, cutoffs_df, "left"), "quotas")


def _compute_targets(keyed_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute `source_size` and `target` per source, raising the size per unit weight until no more hit their cap."""
    positive_df = config.weights.filter((F.col("weight") > 0) & ~F.isnan("weight"))
    weights_df = positive_df.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sizes_df = keyed_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = materialize(
        _join_on_source(sizes_df, weights_df, "left").fillna({"weight": 0.0}), "sources"
    )
    max_size = (F.col("source_size") * config.max_epochs).cast("double")
    budget = F.sum("source_size") if config.budget is None else F.lit(config.budget)

    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= max_size
        remaining_budget = budget - F.sum(F.when(is_capped, max_size).otherwise(0))
        next_scale = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources_df.select(
                "source",
                "source_size",
                F.least(F.col("weight") * scale, max_size).alias("target"),
            )
        scale = next_scale


def _find_cutoff_key(keyed_df: DataFrame, remainders_df: DataFrame) -> DataFrame:
    """Find each source's cutoff key by refining key buckets. Only duplicate rows can skew the finest bucket."""
    for buckets_per_nat in (8 * FAN_OUT**level for level in range(5)):
        bucketed_df = keyed_df.select(
            "source",
            "size",
            "key",
            F.floor(F.log("key") * buckets_per_nat).alias("range"),
        )
        cutoffs_df = _find_cumulative_cutoff(bucketed_df, "range", remainders_df)
        keyed_df = _join_on_source(
            bucketed_df, cutoffs_df.select("source", "cut")
        ).filter(F.col("range") == F.col("cut"))
        remainders_df = cutoffs_df.select("source", "wanted")
        if cutoffs_df.filter(F.col("tied") > FAN_OUT).isEmpty():
            break
    return _find_cumulative_cutoff(keyed_df, "key", remainders_df)


def _find_cumulative_cutoff(
    keyed_df: DataFrame, order: str, remainders_df: DataFrame
) -> DataFrame:
    """Find, for each source, the value of the `order` column at which the cumulative size exceeds `wanted`.

    Returns the value as `cut`, with the number of rows `tied` at it, their total `size`, and the size still `wanted`.
    """
    totals_df = keyed_df.groupBy("source", order).agg(
        F.sum("size").alias("size"), F.count("*").alias("tied")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(order)
    ) - F.col("size")
    remaining_df = _join_on_source(totals_df, remainders_df).withColumn(
        "wanted", F.col("wanted") - preceding_size
    )
    return materialize(
        remaining_df.filter("wanted >= 0 AND wanted < size").withColumnRenamed(
            order, "cut"
        ),
        "cuts",
    )


def _with_copy_counts(keyed_df: DataFrame, quotas_df: DataFrame) -> DataFrame:
    """Add the columns of `quotas_df` and the number of `copies`."""
    joined_df = _join_on_source(keyed_df, quotas_df)
    at_cutoff = F.col("key").eqNullSafe(F.col("cut"))
    is_selected = (F.col("key") < F.col("cut")) | (at_cutoff & (F.col("taken") > 0))
    needs_tiebreak = F.coalesce(
        F.col("taken").between(1, F.col("tied") - 1), F.lit(False)
    )
    if quotas_df.filter(needs_tiebreak).isEmpty():
        return joined_df.withColumn("copies", _copy_count(is_selected))

    # The cutoff splits a group of duplicate rows. Break ties with consecutive numbers assigned by range partitioning.
    duplicates_df = joined_df.filter(at_cutoff & needs_tiebreak).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    numbered_df = with_global_offset(
        materialize(duplicates_df, "repeats"), ["source", "serial"]
    )
    resolved_df = numbered_df.withColumn(
        "copies", _copy_count(F.col("rows_before") % F.col("tied") < F.col("taken"))
    )
    remaining_df = joined_df.filter(~(at_cutoff & needs_tiebreak)).withColumn(
        "copies", _copy_count(is_selected)
    )
    return remaining_df.unionByName(resolved_df.select(remaining_df.columns))


def _copy_count(is_selected: Column) -> Column:
    return F.col("epochs") + F.when(is_selected, 1).otherwise(0)


def _join_on_source(
    rows: DataFrame, per_source_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Null-safe join on `source`. Spark broadcasts a side that is small at runtime, or else splits a skewed source."""
    right_df = per_source_df.withColumnRenamed("source", "other_source")
    return rows.join(
        right_df, F.col("source").eqNullSafe(F.col("other_source")), how
    ).drop("other_source")
