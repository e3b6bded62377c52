"""Classify document quality by perplexity under a language model trained on trusted text."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.blocks import Lookup, assign_blocks, requests, map_blocks_with_lookup
from skyledger.llm.columns import broadcast_if_small, uniform
from skyledger.llm.kneser_ney import ORDER, KneserNeyModel, fit, ngrams
from skyledger.llm.sieve import bloom_filter_join
from skyledger.scratch import materialize

CORPUS_QUANTILE = 0.8
TRUSTED_QUANTILE = 0.99

# Tukey's fence for extreme outliers is this many interquartile ranges above the upper quartile.
FENCE_MULTIPLIER = 3

# Fraction of trusted texts held out from training to measure how the model scores unseen high-quality text.
HELD_OUT_SHARE = 0.2

# Quantiles are exact over all documents, after rounding perplexities to log-scale bins 0.01% wide.
BINS_PER_NAT = 10_000


def classify(
    docs: DataFrame,
    trusted_df: DataFrame,
    order: int = ORDER,
    corpus_quantile: float = CORPUS_QUANTILE,
    trusted_quantile: float = TRUSTED_QUANTILE,
) -> DataFrame:
    """Return `doc_id`, `lang`, `perplexity`, the per-language `cutoff` and `kept` for each input row.

    `trusted_df` lists the `doc_id` of known-good documents. Each language's cutoff is derived from the perplexity
    quantiles of all its documents and of its held-out trusted documents (see `compute_cutoff_bins`). A clean corpus
    therefore loses almost nothing, and a language with little trusted text never loses more than `corpus_quantile`
    allows.

    Null and empty texts have null perplexity and are not kept; long texts are scored in full. Null is treated as a
    regular language, and a null ID is never trusted. Documents tied at the cutoff are kept, and duplicate rows get
    the same result. Other columns are ignored. Empty input produces empty output.
    """
    trusted_ids_df = materialize(
        trusted_df.select("doc_id", F.lit(True).alias("trusted")).distinct(), "trusted"
    )
    docs = docs.select(
        "doc_id",
        "lang",
        "text",
        (uniform(F.xxhash64("text")) < HELD_OUT_SHARE).alias("held_out"),
    )
    model = fit(
        bloom_filter_join(
            docs.filter(~F.col("held_out")), trusted_ids_df, "doc_id", "left_semi"
        ),
        order,
    )
    scored_df = materialize(
        compute_perplexities(docs, model, ("doc_id", "lang", "held_out")),
        "perplexities",
    )
    scored_df = scored_df.withColumn("step", F.ceil(F.log("perplexity") * BINS_PER_NAT))

    histogram_df = (
        scored_df.filter(F.isnotnull("step"))
        .join(broadcast_if_small(trusted_ids_df), "doc_id", "left")
        .groupBy("lang", "step")
        .agg(
            F.count("*").alias("all"),
            F.count_if(F.col("trusted") & F.col("held_out")).alias("unseen"),
        )
    )
    cutoffs_df = compute_cutoff_bins(
        histogram_df, corpus_quantile, trusted_quantile
    ).withColumnRenamed("lang", "of")
    return scored_df.join(
        materialize(cutoffs_df, "cutoffs"),
        F.col("lang").eqNullSafe(F.col("of")),
        "left",
    ).select(
        "doc_id",
        "lang",
        "perplexity",
        F.exp(F.col("last") / BINS_PER_NAT).alias("cutoff"),
        F.coalesce(F.col("step") <= F.col("last"), F.lit(False)).alias("kept"),
    )


def compute_cutoff_bins(
    histogram_df: DataFrame,
    corpus_quantile: float = CORPUS_QUANTILE,
    trusted_quantile: float = TRUSTED_QUANTILE,
) -> DataFrame:
    """Compute the `last` bin to keep per `lang`, from counts of `all` and `unseen` trusted documents per bin (`step`).

    The cutoff is the maximum of the two quantiles and Tukey's fence on the trusted quartiles. A few dozen documents
    are enough to estimate quartiles but not the 99th percentile, which on its own would reject good text.
    """
    quantiles = {
        "corpus": _bin_if_quantile_reached("all", corpus_quantile),
        "trusted": _bin_if_quantile_reached("unseen", trusted_quantile),
        "lower": _bin_if_quantile_reached("unseen", 0.25),
        "upper": _bin_if_quantile_reached("unseen", 0.75),
    }
    corpus_bin, trusted_bin, q1, q3 = map(F.min, quantiles)
    cutoff_bin = F.greatest(corpus_bin, trusted_bin, q3 + FENCE_MULTIPLIER * (q3 - q1))
    return (
        histogram_df.withColumns(quantiles)
        .groupBy("lang")
        .agg(cutoff_bin.alias("last"))
    )


def compute_perplexities(
    docs: DataFrame,
    model: KneserNeyModel,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `passthrough_cols` and the per-byte `perplexity` of each full `text`, including its end marker.

    Null and empty texts have null perplexity.
    """
    order = model.order

    def score_batch(texts: pa.Array, lookup_surprisals: Lookup) -> pa.Array:
        ngram_keys, offsets = ngrams(texts.fill_null(""), order)
        surprisals = lookup_surprisals(pa.array(ngram_keys)).to_numpy()
        lengths = np.diff(offsets)
        return pa.array(
            np.exp(np.add.reduceat(surprisals, offsets[:-1], dtype=float) / lengths),
            mask=lengths == 1,
        )

    blocks_df = assign_blocks(docs, passthrough_cols)
    requests_df = materialize(
        requests(blocks_df, lambda texts: ngrams(texts, order)[0], "gram long"), "asked"
    )
    surprisals_df = model.probabilities(requests_df).select(
        "gram", (-F.log("p")).cast("float").alias("surprise")
    )
    return map_blocks_with_lookup(
        blocks_df,
        requests_df.join(materialize(surprisals_df, "surprises"), "gram"),
        score_batch,
        "perplexity double",
    )


def _bin_if_quantile_reached(count_col: str, quantile: float) -> Column:
    """Return `step` if the cumulative sum of `count_col` reaches `quantile` of the language's total, else null."""
    lang_window = Window.partitionBy("lang")
    cumulative = F.sum(count_col).over(lang_window.orderBy("step"))
    return F.when(
        (cumulative > 0)
        & (cumulative >= quantile * F.sum(count_col).over(lang_window)),
        F.col("step"),
    )
