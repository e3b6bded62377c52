"""Represent documents as sorted sets of hashed word shingles, with prefix filter bounds for a Jaccard threshold."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm import arrays
from skyledger.llm.columns import WHITE_SPACE

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITE_SPACE.encode()))


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two documents match if their sets of `words`-word shingles have a Jaccard similarity of at least `percent`.

    Words are split on whitespace and ASCII-lowercased. A text with fewer than `words` words yields one shingle, and a
    text with no words yields none. Each shingle is encoded as a 63-bit token holding its length and a hash, so that
    longer shingles sort first.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and the percentage must be from 1 to 100"
            )

    def slack(self, size: Column) -> Column:
        """Return how many of a set's `size` tokens can be missing from a matching set."""
        return F.floor(size.cast("long") * (100 - self.percent) / 100).cast("int")

    def tokens(self, text: Column) -> Column:
        """Return the text's distinct shingle tokens as a sorted array."""
        return arrays.map_texts(
            text, lambda texts: arrays.to_list_array(*self._sets(texts)), "array<long>"
        )

    def profile(self, text: Column) -> Column:
        """Return the token set's `size`, 128-bit `digest`, prefix (`head`) and allowed prefix mismatches (`spare`).

        The prefix length is about 1.5 times the slack. Matching sets have their first common tokens in both prefixes,
        so a set has no match if more than `spare` of its prefix tokens appear in no other prefix.
        """
        return arrays.map_texts(
            text,
            self._profiles,
            "size long, digest binary, head array<long>, spare long",
        )

    def _profiles(self, texts: pa.Array) -> pa.Array:
        def slack(sizes: np.ndarray) -> np.ndarray:
            return sizes * (100 - self.percent) // 100

        def margin(sizes: np.ndarray) -> np.ndarray:
            return slack(sizes) // 2 + 1

        offsets, tokens = self._sets(texts)
        sizes = np.diff(offsets)
        prefix_lengths = np.minimum(slack(sizes) + margin(sizes), sizes)
        min_match_sizes = sizes - slack(sizes)
        in_prefix = np.arange(len(tokens)) < np.repeat(
            offsets[:-1] + prefix_lengths, sizes
        )
        digests = [
            hashlib.sha256(tokens[start:end]).digest()[:16]
            for start, end in zip(offsets, offsets[1:])
        ]
        return arrays.to_struct_array(
            size=sizes,
            digest=pa.array(digests),
            head=arrays.to_list_array(
                arrays.lengths_to_offsets(prefix_lengths), tokens[in_prefix]
            ),
            spare=prefix_lengths - np.minimum(margin(min_match_sizes), min_match_sizes),
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token set as list offsets and a flat token array."""
        data, byte_offsets = arrays.to_utf8_buffer(
            arrays.append_newlines(pc.ascii_lower(texts))
        )
        in_word = _IS_WORD_BYTE.take(data)
        starts, ends = arrays.find_true_runs(in_word)
        word_lengths = ends - starts
        word_hashes = arrays.hash_words(data[in_word], word_lengths)
        word_offsets = np.searchsorted(starts, byte_offsets)
        n_words = np.diff(word_offsets)

        offsets = arrays.lengths_to_offsets(
            np.maximum(n_words - self.words + 1, n_words > 0)
        )
        text_idx = arrays.parent_indices(offsets)
        first_word = np.arange(len(text_idx)) + (word_offsets - offsets)[text_idx]
        text_end = word_offsets[text_idx + 1]
        shingle_hashes = np.zeros(len(text_idx), np.uint64)
        shingle_lengths = np.zeros(len(text_idx), np.int64)
        for word_idx in (first_word + step for step in range(self.words)):
            shingle_hashes = arrays.mix64(
                shingle_hashes
                + word_hashes.take(word_idx, mode="clip") * (word_idx < text_end)
            )
            shingle_lengths += word_lengths.take(word_idx, mode="clip") * (
                word_idx < text_end
            )
        tokens = np.maximum(127 - shingle_lengths, 0) << 56 | (
            shingle_hashes >> np.uint64(8)
        ).view(np.int64)

        for start, end in zip(offsets, offsets[1:]):
            tokens[start:end].sort()
        distinct_idx = arrays.find_run_starts(text_idx, tokens)
        return np.searchsorted(distinct_idx, offsets), tokens[distinct_idx]
