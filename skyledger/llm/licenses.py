"""Licence notice detection that tolerates partial rewording and inserted names.

Each text is streamed through a single suffix automaton built from all templates. Long matches against a template are
chained in order, and a chain that covers most of the template is reported as a span. The scan requires no shuffle.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import arrays
from skyledger.llm.license_texts import TEMPLATES, LicenseTemplate
from skyledger.llm.suffix_automaton import Match, SuffixAutomaton

MIN_COVERAGE = 0.75

# Minimum match length, and maximum gap between consecutive matches in a chain, in words.
MIN_MATCH_WORDS = 3
MAX_GAP_WORDS = 12

_IS_WORD_BYTE = np.isin(
    np.arange(256),
    [*(string.digits + string.ascii_lowercase).encode(), *range(0x80, 0x100)],
)
_SPAN_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "template": pa.int32(),
        "coverage": pa.float64(),
    }
)
_RESULT_SCHEMA = "n_words long, spans array<struct<start: long, end: long, label: string, template: int, coverage: double>>"


class MatchChain(NamedTuple):
    """A sequence of matches against one template, spanning `start` to `end` in the text.

    `covered` is the number of template words matched, and `reached` is the end offset in the template.
    """

    covered: int
    start: int
    end: int
    reached: int
    template: int


def detect_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add `n_words` and the `licenses` detected in each full `text`, ordered by start offset.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each detection has `start` and
    `end` word offsets, a `label`, a `template` index, and its `coverage` of that template. Every occurrence of a
    phrase is reported. Where longer templates overlap, only the best fit is reported, with ties broken by template
    order. Null and empty texts have no words and no detections. Rows are scanned independently, and existing columns
    with the output names are overwritten. Empty input produces empty output.
    """
    result = arrays.map_texts(
        F.col("text"), LicenseScanner(templates, min_coverage), _RESULT_SCHEMA
    )
    return docs.withColumns({"n_words": result["n_words"], "licenses": result["spans"]})


class LicenseScanner:
    """Callable that scans chunks of texts against precompiled licence templates."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        words, offsets = _tokenize(
            pa.array([template.text for template in templates], pa.string())
        )
        self.sizes = np.diff(offsets).tolist()
        if min(self.sizes, default=0) < MIN_MATCH_WORDS:
            raise ValueError(
                f"there must be templates, each of {MIN_MATCH_WORDS} words or more"
            )
        encoded = words.dictionary_encode()
        symbols = encoded.indices.to_numpy()
        self.templates = tuple(templates)
        self.min_coverage = min_coverage
        self.vocabulary = encoded.dictionary
        self.pairs = np.unique(_encode_bigrams(symbols))
        self.automaton = SuffixAutomaton(
            [part.tolist() for part in np.split(symbols, offsets[1:-1])],
            MIN_MATCH_WORDS,
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, offsets = _tokenize(texts)
        symbols = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()
        # A match can only contain bigrams that occur in a template, so this prefilter lets most text skip the automaton.
        is_known_bigram = np.append(
            pc.is_in(_encode_bigrams(symbols), pa.array(self.pairs)), False
        )
        is_known_bigram[offsets - 1] = False
        starts, ends = arrays.find_true_runs(is_known_bigram)
        long_enough = ends + 1 - starts >= MIN_MATCH_WORDS

        matches = [[] for _ in range(len(texts))]
        for start, end in zip(starts[long_enough], ends[long_enough] + 1):
            text_index = np.searchsorted(offsets, start, "right") - 1
            matches[text_index] += self.automaton.maximal_matches(
                symbols[start:end].tolist(), int(start - offsets[text_index])
            )
        spans = pa.array(
            [
                self._spans(sorted(text_matches)) if text_matches else []
                for text_matches in matches
            ],
            pa.list_(_SPAN_TYPE),
        )
        return arrays.to_struct_array(n_words=np.diff(offsets), spans=spans)

    def _spans(self, matches: list[Match]) -> list[tuple]:
        selected = [
            MatchChain(
                match.length,
                match.start,
                match.start + match.length,
                match.length,
                match.sequence,
            )
            for match in matches
            if self.templates[match.sequence].whole
            and match.length == self.sizes[match.sequence]
        ]
        chains = _chain_matches(
            [match for match in matches if not self.templates[match.sequence].whole]
        )
        candidates = [
            chain
            for chain in chains
            if chain.covered >= self.min_coverage * self.sizes[chain.template]
        ]
        used_positions = set()
        # Rank by matched minus unmatched template words, best first.
        candidates.sort(
            key=lambda chain: (
                self.sizes[chain.template] - 2 * chain.covered,
                chain.template,
            )
        )
        for chain in candidates:
            if used_positions.isdisjoint(range(chain.start, chain.end)):
                used_positions.update(range(chain.start, chain.end))
                selected.append(chain)
        return sorted(
            (
                start,
                end,
                self.templates[template].label,
                template,
                covered / self.sizes[template],
            )
            for covered, start, end, _, template in selected
        )


def _chain_matches(matches: list[Match]) -> Iterator[MatchChain]:
    """For each match, in start order, yield the chain ending at that match with the highest template coverage."""
    active_chains = defaultdict(list)
    for start, template, offset, length in matches:
        best = MatchChain(length, start, start + length, offset + length, template)
        active_chains[template] = [
            chain
            for chain in active_chains[template]
            if start - chain.end <= MAX_GAP_WORDS
        ]
        for chain in active_chains[template]:
            gain = min(length, best.end - chain.end, best.reached - chain.reached)
            if gain > 0 and chain.covered + gain > best.covered:
                best = best._replace(covered=chain.covered + gain, start=chain.start)
        active_chains[template].append(best)
        yield best


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and each text's offset into it."""
    data, offsets = arrays.to_utf8_buffer(arrays.append_newlines(pc.ascii_lower(texts)))
    in_word = _IS_WORD_BYTE.take(data)
    starts, ends = arrays.find_true_runs(in_word)
    return arrays.from_utf8_buffer(
        data[in_word], arrays.lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)


def _encode_bigrams(symbols: np.ndarray) -> np.ndarray:
    return symbols[:-1].astype(np.int64) << 32 | symbols[1:]
