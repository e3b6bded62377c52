"""An interpolated modified Kneser-Ney model over UTF-8 bytes, fitted and evaluated with joins.

Follows Chen and Goodman (1998). A byte-level model needs no tokenizer and has no out-of-vocabulary words, and an
n-gram of up to seven bytes packs losslessly into a long, with its last byte least significant. The model is a table
with one row per context. It retains every observed n-gram and is never broadcast or collected. A context has at most
256 successors and an n-gram at most 256 extensions, so the joins and aggregations here have no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import arrays
from skyledger.operators.grouping import union_all
from skyledger.scratch import materialize

ORDER = 5

# Start-of-text and end-of-text markers. Neither byte occurs in valid UTF-8.
START, END = 0xFE, 0xFF

# Fallback discounts for n-gram counts of 1, 2 and 3+, used when there is too little data to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted byte-level n-gram model.

    For each `order` and `context`, `contexts` holds the discounted next-byte probabilities (`shares`) and the
    `backoff` weight.
    """

    order: int
    contexts: DataFrame

    def probabilities(self, grams: DataFrame) -> DataFrame:
        """For each distinct `gram`, return the probability `p` of its last byte given the preceding bytes."""
        suffixes = [materialize(grams.select("gram").distinct(), "grams")]
        for order in range(self.order - 1, 0, -1):
            suffixes.append(
                suffixes[-1].select(_ngram_suffix(order).alias("gram")).distinct()
            )

        probs = None
        for order, queries in enumerate(reversed(suffixes), start=1):
            if probs is None:
                queries = queries.withColumn("p", F.lit(1 / 256))
            else:
                queries = queries.join(
                    probs.withColumnRenamed("gram", "suffix"),
                    _ngram_suffix(order - 1) == F.col("suffix"),
                )
            contexts = self.contexts.filter(F.col("order") == order)
            discounted_prob = F.coalesce(
                F.try_element_at("shares", _ngram_suffix(1)), F.lit(0.0)
            )
            p = discounted_prob + F.coalesce("backoff", F.lit(1.0)) * F.col("p")
            probs = queries.join(
                contexts, _ngram_context() == F.col("context"), "left"
            ).select("gram", p.alias("p"))
        return probs


def fit(texts: DataFrame, order: int = ORDER) -> KneserNeyModel:
    """Fit a model on the full `text` of every row, skipping null and empty texts. With no data, the model is uniform."""
    if not 1 <= order <= 7:
        raise ValueError("the order must be from 1 to 7")
    levels = [
        materialize(
            _count_ngrams(texts.select("text").filter(F.col("text") != ""), order),
            "counts",
        )
    ]
    for lower_order in range(order - 1, 0, -1):
        # Lower orders use continuation counts (distinct preceding bytes). Nothing precedes the start of a text,
        # so n-grams there keep their raw counts.
        at_text_start = (
            F.shiftright(_ngram_suffix(lower_order), 8 * (lower_order - 1)) == START
        )
        count = F.sum(F.when(at_text_start, F.col("count")).otherwise(1))
        levels.append(
            levels[-1]
            .groupBy(_ngram_suffix(lower_order).alias("gram"))
            .agg(count.alias("count"))
        )
    levels_with_order = (
        level.withColumn("order", F.lit(order - index))
        for index, level in enumerate(levels)
    )
    counts = materialize(union_all(levels_with_order), "counts")

    histogram_rows = (
        counts.filter("count <= 4")
        .groupBy("order", "count")
        .agg(F.count("*"))
        .collect()
    )
    counts_of_counts = {
        (length, count): n_distinct for length, count, n_distinct in histogram_rows
    }
    discount_table = [
        estimate_discounts(
            [counts_of_counts.get((length, count), 0) for count in range(1, 5)]
        )
        for length in range(1, order + 1)
    ]
    discount = F.array(*(F.lit(list(row)) for row in discount_table))[
        F.col("order") - 1
    ][F.least("count", F.lit(3)) - 1]
    contexts = counts.groupBy("order", _ngram_context().alias("context")).agg(
        F.map_from_entries(
            F.collect_list(F.struct(_ngram_suffix(1), F.col("count") - discount))
        ).alias("kept"),
        F.sum("count").alias("total"),
        (F.sum(discount) / F.sum("count")).alias("backoff"),
    )
    discounted_probs = F.transform_values(
        "kept", lambda _, discounted_count: discounted_count / F.col("total")
    ).alias("shares")
    return KneserNeyModel(
        order,
        materialize(
            contexts.select("order", "context", "backoff", discounted_probs), "contexts"
        ),
    )


def estimate_discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the three discounts from the numbers of n-grams with counts of 1, 2, 3 and 4."""
    if not all(counts_of_counts):
        return DEFAULT_DISCOUNTS
    base = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = tuple(
        count
        - (count + 1) * base * counts_of_counts[count] / counts_of_counts[count - 1]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else DEFAULT_DISCOUNTS


def ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-grams ending at each byte and end-of-text marker, and each text's offset into them."""
    data, offsets = arrays.to_utf8_buffer(arrays.append_newlines(texts))
    shifted = data.copy()
    shifted[offsets[1:] - 1] = END
    grams = np.zeros((len(data), 8), np.uint8)
    for lag in range(order):
        grams[:, lag] = shifted
        shifted = np.roll(shifted, 1)
        shifted[offsets[:-1]] = START
    return grams.view("<i8")[:, 0], offsets


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_counts = [
                pc.value_counts(ngrams(chunk, order)[0])
                for chunk in arrays.chunks(batch["text"])
            ]
            counts_table = pa.Table.from_struct_array(pa.concat_arrays(chunk_counts))
            batch_counts = counts_table.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            yield from batch_counts.select(["values", "counts_sum"]).rename_columns(
                ["gram", "count"]
            ).to_batches()

    return (
        texts.mapInArrow(count_batches, "gram long, count long")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )


def _ngram_suffix(length: int) -> Column:
    return F.col("gram").bitwiseAND((1 << 8 * length) - 1)


def _ngram_context() -> Column:
    return F.shiftright("gram", 8)
