"""Join full documents to a table of keys while avoiding a shuffle of the unmatched documents.

A small key table is broadcast. A larger one is first reduced to a blocked Bloom filter (Putze, Sanders and Singler,
2007) of bounded size, and only the rows that pass it enter the shuffle join. The filter has no false negatives, so
the result equals the plain join at any size. About 1% of unmatched rows are shuffled with five million keys, 6% with
ten million, and nearly all with a hundred million.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import BROADCAST_ROWS
from skyledger.scratch import materialize

# Maximum number of 64-bit words (one per row) in the filter. Each key sets four bits in one word.
FILTER_WORDS = BROADCAST_ROWS
_BITS_PER_KEY = 4

_JOIN_TYPES = ("inner", "left_semi", "left_anti")


def bloom_filter_join(
    rows: DataFrame, keys: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Compute `rows.join(keys, on, how)` for materialized, fixed-width `keys`, casting `on` to its type in `rows`."""
    if how not in _JOIN_TYPES:
        raise ValueError(f"the join must be one of {_JOIN_TYPES}")
    keys = keys.withColumn(on, F.col(on).try_cast(dict(rows.dtypes)[on]))
    if keys.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(keys), on, how)
    candidates, unmatched = split_by_bloom_filter(rows, keys, on)
    joined = candidates.join(keys, on, how)
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against `keys`, without shuffling `rows`."""
    word_idx, mask = _bloom_word_and_mask(keys[on])
    bloom_filter = F.broadcast(
        materialize(
            keys.groupBy(word_idx.alias("word")).agg(F.bit_or(mask).alias("bits")),
            "sieve",
        )
    )
    word_idx, mask = _bloom_word_and_mask(rows[on])
    might_contain = (word_idx == bloom_filter["word"]) & (
        bloom_filter["bits"].bitwiseAND(mask) == mask
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    """Return a key's word index and bit mask, derived from different bits of a single hash."""
    key_hash = F.xxhash64(key)
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % FILTER_WORDS, reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )
