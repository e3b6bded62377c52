"""Vectorized matching of multiple glob patterns with a single Shift-And automaton.

`?` matches one character and `*` matches zero or more, both excluding `/`. `**` matches any sequence, and a
backslash escapes the next character. A pattern must match the entire text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import to_code_points

_TOKEN = re.compile(r"\\.|\*\*|.", re.DOTALL)
_WILDCARDS = ("?", "*", "**")


def escape(literal: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches only `literal`."""
    return re.sub(r"[\\*?]", r"\\\g<0>", literal)


@dataclass(frozen=True)
class GlobAutomaton:
    """Shift-And automaton with state masks packed into 64-bit words.

    Each pattern has a start bit plus one bit per character it consumes. An input character shifts an active bit left
    if the new position is set in `advance`, and keeps it active if it is set in `stay`, which implements the
    self-loops of `*` and `**`. No `advance` mask contains a start bit, so state cannot leak between patterns. Both
    tables have one row per character in `alphabet`, plus a final row for all other characters.
    """

    alphabet: np.ndarray
    advance: np.ndarray
    stay: np.ndarray
    start: np.ndarray
    final_bits: np.ndarray

    @classmethod
    def compile(cls, patterns: Sequence[str]) -> GlobAutomaton:
        tokenized = [_TOKEN.findall(pattern) for pattern in patterns]
        alphabet = sorted(
            {
                "/",
                *(
                    token[-1]
                    for tokens in tokenized
                    for token in tokens
                    if token not in _WILDCARDS
                ),
            }
        )
        all_rows = np.arange(len(alphabet) + 1)
        non_slash_rows = np.delete(all_rows, alphabet.index("/"))
        wildcard_rows = dict(
            zip(_WILDCARDS, (non_slash_rows, non_slash_rows, all_rows))
        )

        width = 64 * (sum(len(tokens) + 1 for tokens in tokenized) // 64 + 1)
        advance, stay = np.zeros((2, len(all_rows), width), bool)
        start = np.zeros(width, bool)
        final_bits = []
        bit = 0
        for tokens in tokenized:
            start[bit] = True
            for token in tokens:
                rows = (
                    wildcard_rows[token]
                    if token in _WILDCARDS
                    else alphabet.index(token[-1])
                )
                if token.startswith("*"):
                    stay[rows, bit] = True
                else:
                    bit += 1
                    advance[rows, bit] = True
            final_bits.append(bit)
            bit += 1
        return cls(
            np.array([*map(ord, alphabet)]),
            *map(_pack_bits, (advance, stay, start)),
            np.array(final_bits, int),
        )

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        final_mask = np.zeros(64 * len(self.start), bool)
        final_mask[self.final_bits] = True
        accepted = self._run(texts) & _pack_bits(final_mask)
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(texts)), word_index]
        lowest_set_bit = 64 * word_index + np.bitwise_count(
            ~bits & (bits - np.uint64(1))
        )
        return np.where(bits != 0, np.searchsorted(self.final_bits, lowest_set_bit), -1)

    def _run(self, texts: pa.Array) -> np.ndarray:
        """Return each text's final state mask. Texts are sorted longest first and advance in lockstep until they end."""
        code_points, offsets = to_code_points(texts)
        rows = np.where(
            np.isin(code_points, self.alphabet),
            np.searchsorted(self.alphabet, code_points),
            len(self.alphabet),
        )
        neg_lengths = -np.diff(offsets)
        order = np.argsort(neg_lengths)
        starts = offsets[order]
        states = np.tile(self.start, (len(texts), 1))
        for step, n_active in enumerate(
            np.searchsorted(neg_lengths[order], -np.arange(-neg_lengths.min(initial=0)))
        ):
            state = states[:n_active]
            row = rows[starts[:n_active] + step]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            states[:n_active] = (shifted & self.advance[row]) | (state & self.stay[row])
        return states[np.argsort(order)]


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little").view("<u8")
