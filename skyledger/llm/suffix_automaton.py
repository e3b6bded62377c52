"""A generalised suffix automaton: one automaton that accepts every substring of several sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A match of `length` symbols, at `start` in the text and at `offset` in the sequence with index `sequence`."""

    start: int
    sequence: int
    offset: int
    length: int


class SuffixAutomaton:
    """Finds all maximal matches of at least `min_length` symbols between a text and the sequences, in a single pass.

    Each state represents the substrings that share the same end positions. It stores the `length` of the longest one,
    its transitions by symbol (`moves`), and a suffix `link` to the state of the next shorter suffixes.
    """

    def __init__(self, sequences: Sequence[Sequence[int]], min_length: int):
        self.shortest = min_length
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

        # For each state, map (sequence index, end position) to the common suffix length, if at least `min_length`.
        self.places: list[dict[tuple[int, int], int]] = [{} for _ in self.moves]
        for sequence_idx, sequence in enumerate(sequences):
            for state, end in self.matching_statistics(sequence):
                while self.length[state] >= min_length:
                    self.places[state][sequence_idx, end] = self.length[state]
                    state = self.link[state]
        for state in sorted(range(1, len(self.moves)), key=self.length.__getitem__):
            self.places[state] = self.places[self.link[state]] | self.places[state]

    def matching_statistics(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each symbol, yield the state and length of the longest suffix that occurs in any sequence."""
        state = length = 0
        for symbol in symbols:
            while state and symbol not in self.moves[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.moves[state]:
                state = self.moves[state][symbol]
                length = length + 1
            yield state, length

    def maximal_matches(
        self, symbols: Iterable[int], start_offset: int = 0
    ) -> list[Match]:
        """Return the maximal matches that meet the minimum length, numbering text positions from `start_offset`."""
        match_lengths = {}
        for position, (state, matched_length) in enumerate(
            self.matching_statistics(symbols), start=start_offset + 1
        ):
            if matched_length >= self.shortest:
                for (sequence_idx, end), suffix_length in self.places[state].items():
                    length = min(matched_length, suffix_length)
                    match_lengths[position - length, sequence_idx, end - length] = (
                        length
                    )
        return [Match(*location, length) for location, length in match_lengths.items()]

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self.moves[state]:
            return self._successor(state, symbol)
        new_state = self._add(self.length[state] + 1, {}, 0)
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._successor(state, symbol)
        return new_state

    def _successor(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of `state` plus `symbol`, cloning the target if needed."""
        target = self.moves[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        self.link[target] = clone = self._add(
            self.length[state] + 1, dict(self.moves[target]), self.link[target]
        )
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add(self, length: int, transitions: dict[int, int], suffix_link: int) -> int:
        self.length.append(length)
        self.moves.append(transitions)
        self.link.append(suffix_link)
        return len(self.moves) - 1
