"""Extract candidate PII tokens and build their CRF graph of features, chain edges and skip edges."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm import arrays
from skyledger.llm.skip_chain import FeatureGraph

_LOWER, _UPPER, _DIGIT, _AT, _PLUS, _DOT, _JOINER = (1 << bit for bit in range(7))
_PHRASE_ENDS = [*map(ord, ".,;:!?\n")]


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to character class bit flag."""
    alnum_classes = {
        r"[\p{L}\p{M}]": _LOWER,
        r"[\p{Lu}\p{Lt}]": _UPPER,
        r"\p{Nd}": _DIGIT,
    }
    return arrays.build_char_class_table(
        {**alnum_classes, "@": _AT, r"\+": _PLUS, r"\.": _DOT, r"[_\-]": _JOINER}
    )


class Tokens:
    """Tokens for a batch of texts: alphanumeric runs, allowing single separators inside and a leading plus sign.

    `word` is a case-insensitive hash of a token's letters and digits. `holds` is a bitmask of its character classes,
    `opens` is the class of its first character, and `before` and `after` are the adjacent characters.
    """

    def __init__(self, texts: pa.Array, class_table: np.ndarray):
        lines = arrays.append_newlines(texts)
        code_points, self.offsets = arrays.to_code_points(lines)
        classes = class_table[code_points]
        is_alnum = classes & (_LOWER | _UPPER | _DIGIT) != 0
        in_token = is_alnum | (
            (classes != 0)
            & np.roll(is_alnum, -1)
            & (np.roll(is_alnum, 1) | (classes == _PLUS))
        )
        self.start, self.end = arrays.find_true_runs(in_token)
        self.text = arrays.parent_indices(np.searchsorted(self.start, self.offsets))
        lowercased = arrays.to_code_points(pc.utf8_lower(lines))[0]
        self.word = arrays.hash_words(
            lowercased[is_alnum], np.add.reduceat(is_alnum, self.start, dtype=np.int64)
        )
        self.holds, self.opens = (
            np.bitwise_or.reduceat(classes * in_token, self.start),
            classes[self.start],
        )
        self.before, self.after = code_points[self.start - 1], code_points[self.end]


class CandidateTokens:
    """Tokens that contain a digit or `@`, or start with an uppercase letter. All others only provide context.

    `continues` is true for a candidate that directly follows the previous one with no phrase boundary in between.
    """

    def __init__(self, tokens: Tokens):
        self._tokens = tokens
        self.offsets = tokens.offsets
        self._places = np.flatnonzero(
            (tokens.holds & (_DIGIT | _AT) != 0) | (tokens.opens == _UPPER)
        )
        self.start, self.end, self.text = (
            values[self._places] for values in (tokens.start, tokens.end, tokens.text)
        )
        is_adjacent = (np.diff(self._places, prepend=-2) == 1) & (
            np.diff(self.text, prepend=-1) == 0
        )
        self.continues = is_adjacent & ~np.isin(
            self._at(tokens.after, -1), _PHRASE_ENDS
        )

    def labels(self, spans: Sequence[Sequence[tuple[int, int, int]]]) -> np.ndarray:
        """Label each candidate from an overlapping (start, end, label) span in its text, or 0 if there is none."""
        labels = np.zeros(len(self.start), np.int64)
        for offset, text_spans in zip(self.offsets, spans):
            for start, end, label in text_spans:
                labels[
                    self.end.searchsorted(
                        offset + start, "right"
                    ) : self.start.searchsorted(offset + end)
                ] = label
        return labels

    def graph(self, pattern_labels: np.ndarray) -> FeatureGraph:
        """Build the features and edges. `pattern_labels` holds the candidates' labels from pattern matching."""
        word_hashes = self._at(self._tokens.word)
        sort_order = np.argsort(word_hashes, kind="stable")
        group_starts = arrays.find_run_starts(
            word_hashes[sort_order], self.text[sort_order]
        )
        first_indices = np.repeat(
            sort_order[group_starts], np.diff(group_starts, append=len(sort_order))
        )
        repeat_ranks = np.flatnonzero(first_indices != sort_order)
        repeat_indices = sort_order[repeat_ranks]
        chain_indices = np.flatnonzero(self.continues)

        surface_features = self._looks()
        features = np.array(
            [
                _hash_feature(slot, *parts)
                for slot, parts in enumerate(
                    [*surface_features, *self._cues(), (pattern_labels,)]
                )
            ]
        )
        # Avoid double-counting a repeated token's surface features, or context shared with its previous occurrence.
        features[:, repeat_indices] *= (
            features[:, repeat_indices] != features[:, sort_order[repeat_ranks - 1]]
        )
        features[: len(surface_features), repeat_indices] = 0
        features[-1, pattern_labels == 0] = 0
        return FeatureGraph(
            features,
            (
                np.stack([chain_indices - 1, chain_indices]),
                np.stack([first_indices[repeat_ranks], repeat_indices]),
            ),
        )

    def _looks(self) -> list[tuple[np.ndarray, ...]]:
        tokens = self._tokens
        token_shapes = tokens.holds.astype(np.int64) << 8 | tokens.opens
        shape = self._at(token_shapes)
        # Distinguish between punctuation characters next to a token, but treat whitespace characters as equivalent.
        adjacent_chars = (
            np.maximum(self._at(chars), ord(" "))
            for chars in (tokens.before, tokens.after)
        )
        return [
            (shape,),
            (shape, np.minimum(self.end - self.start, 48)),
            (self._at(tokens.word),),
            (shape, *adjacent_chars),
            (shape, self._at(token_shapes, -1), self.continues),
            (shape, self._at(token_shapes, 1), np.roll(self.continues, -1)),
        ]

    def _cues(self) -> list[tuple[np.ndarray, ...]]:
        tokens = self._tokens
        context = self._at(tokens.holds) & _DIGIT, self._at(tokens.word, -1)
        return [
            context,
            (*context, np.maximum(self._at(tokens.after, -1), ord(" "))),
            (*context, self._at(tokens.word, -2)),
        ]

    def _at(self, values: np.ndarray, offset: int = 0) -> np.ndarray:
        """Return the value of the token `offset` positions from each candidate, or 0 if that is outside its text."""
        indices = np.clip(self._places + offset, 0, len(values) - 1)
        return values[indices] * (
            (self._tokens.text[indices] == self.text)
            & (indices == self._places + offset)
        )


def _hash_feature(slot: int, *parts: np.ndarray) -> np.ndarray:
    return reduce(
        lambda acc, part: arrays.mix64(acc + part.astype(np.uint64)),
        parts,
        np.uint64(slot << 56),
    )
