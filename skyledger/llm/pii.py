"""Detect and redact PII using regex patterns, plus a skip-chain conditional random field (CRF) for what they miss.

The CRF labels tokens that contain a digit or `@`, or start with an uppercase letter; all others are assumed to be
non-PII and only provide context. Chain edges connect adjacent tokens. Skip edges connect each token to its first
occurrence in the document, at any distance, ignoring case and punctuation. A name or number identified from context
in one place is therefore also detected where it has none. Each document is labelled in full, without a shuffle.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from skyledger.llm import arrays, pii_examples, pii_patterns
from skyledger.llm.columns import uniform
from skyledger.llm.pii_patterns import Span
from skyledger.llm.pii_tokens import CandidateTokens, Tokens, character_classes
from skyledger.llm.skip_chain import SkipChainCRF

KINDS = (*pii_patterns.KINDS, "name", "secret")

# Limits on the training sample: the number of texts, and the number of characters per text.
SAMPLE_TEXTS = 300
SAMPLE_CHARS = 2000

# Minimum marginal probability for the CRF to label a token as a kind of PII.
MIN_PROBABILITY = 0.8

# Label 0 is reserved for non-PII tokens.
_LABELS = {kind: label for label, kind in enumerate(KINDS, start=1)}

_SPAN_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "by_pattern": pa.bool_(),
    }
)
_RESULT_SCHEMA = (
    "array<struct<start: long, end: long, kind: string, by_pattern: boolean>>"
)


@dataclass(frozen=True)
class PiiModel:
    """A fitted CRF and a lookup table from code point to character class."""

    field: SkipChainCRF
    classes: np.ndarray

    def spans(self, texts: pa.Array) -> list[list[tuple[int, int, str, bool]]]:
        """Return each text's PII spans: pattern matches, plus runs of other tokens with the same CRF label."""
        tokens, matches, pattern_labels = _extract_candidates(texts, self.classes)
        marginals = self.field.marginals(tokens.graph(pattern_labels))
        labels = (
            marginals.argmax(axis=0)
            * (marginals.max(axis=0) >= MIN_PROBABILITY)
            * (pattern_labels == 0)
        )
        spans = [[(*match, True) for match in text_matches] for text_matches in matches]
        run_starts = arrays.find_run_starts(labels, np.cumsum(~tokens.continues))
        run_ends = np.append(run_starts, len(labels))[1:] - 1
        for first_token, last_token in zip(
            run_starts[labels[run_starts] > 0], run_ends[labels[run_starts] > 0]
        ):
            text_index = tokens.text[first_token]
            start = tokens.start[first_token] - tokens.offsets[text_index]
            end = tokens.end[last_token] - tokens.offsets[text_index]
            spans[text_index].append(
                (int(start), int(end), KINDS[labels[first_token] - 1], False)
            )
        return [
            sorted(text_spans, key=lambda span: (span[0], _LABELS[span[2]]))
            for text_spans in spans
        ]


def detect_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a `pii` column with the `start`, `end`, `kind` and `by_pattern` flag of each PII span in the full `text`.

    Offsets are in code points, and spans are sorted by start, then in `KINDS` order. Pattern matches are always kept
    and may overlap each other; CRF spans never overlap any span. Ties between labels resolve to the first label. Null
    and empty texts have no spans. Rows are processed independently, and an existing `pii` column is overwritten.
    Empty input produces empty output.
    """
    pii_spans = arrays.map_texts(
        F.col("text"),
        lambda texts: pa.array(model.spans(texts), pa.list_(_SPAN_TYPE)),
        _RESULT_SCHEMA,
    )
    return docs.withColumn("pii", pii_spans)


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace the spans `detect_pii` finds in `text` with placeholders such as `<email>`. Nulls are preserved."""

    def redact_text(text: str, spans: list[tuple[int, int, str, bool]]) -> str:
        parts, cursor = [], 0
        for start, end, kind, _ in spans:
            if start >= cursor:
                parts.append(f"{text[cursor:start]}<{kind}>")
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(redact_text, texts.to_pylist(), model.spans(texts)))

    return docs.withColumn(
        "text",
        F.when(
            F.isnotnull("text"), arrays.map_texts(F.col("text"), redact_batch, "string")
        ),
    )


def fit(
    labelled_df: DataFrame,
    sample_texts: int = SAMPLE_TEXTS,
    sample_chars: int = SAMPLE_CHARS,
) -> PiiModel:
    """Fit a model on a bounded sample of rows with `text` and `pii` columns, in the format `detect_pii` returns."""
    rows = _sample_by_hash(
        labelled_df.select("text", "pii"),
        labelled_df.count(),
        sample_texts,
        sample_chars,
    )
    return _fit(
        [
            (row.text, [(span.start, span.end, span.kind) for span in row.pii or ()])
            for row in rows
        ]
    )


def fit_unlabelled(
    docs: DataFrame, sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS
) -> PiiModel:
    """Fit a model on a bounded sample of `text`, with labels from pattern matches and injected synthetic mentions."""
    # Exclude texts that may contain real secrets, which the model would otherwise learn as non-PII.
    filtered_df = docs.select("text").filter(
        ~F.col("text").rlike("[0-9][0-9A-Za-z]{19}")
    )
    texts = [
        row.text
        for row in _sample_by_hash(
            filtered_df, docs.count(), sample_texts, sample_chars
        )
    ] or [""]
    rng = random.Random(0)
    return _fit(
        [
            pii_examples.inject_mentions(text, rng)
            for text in islice(cycle(texts), sample_texts)
        ]
    )


def _fit(examples: Sequence[tuple[str, Sequence[Span]]]) -> PiiModel:
    tokens, _, pattern_labels = _extract_candidates(
        pa.array([text for text, _ in examples], pa.string()), character_classes()
    )
    labels = _spans_to_labels(tokens, [spans for _, spans in examples])
    return PiiModel(
        SkipChainCRF.fit(tokens.graph(pattern_labels), labels, len(KINDS) + 1),
        character_classes(),
    )


def _sample_by_hash(
    df: DataFrame, total_rows: int, max_rows: int, max_chars: int
) -> list[Row]:
    """Collect the distinct rows with the lowest text hashes, filtering to likely candidates before the shuffle."""
    sample_key = uniform(F.xxhash64("text"))
    candidates_df = df.filter(
        (sample_key < 8 * max_rows / max(total_rows, 1))
        & (F.length("text") <= max_chars)
    )
    return candidates_df.distinct().orderBy(sample_key).limit(max_rows).collect()


def _extract_candidates(
    texts: pa.Array, class_table: np.ndarray
) -> tuple[CandidateTokens, list[list[Span]], np.ndarray]:
    """Return the candidate tokens, each text's pattern matches, and the token labels derived from those matches."""
    tokens = CandidateTokens(Tokens(texts, class_table))
    matches = [pii_patterns.find_matches(text) for text in texts.to_pylist()]
    return tokens, matches, _spans_to_labels(tokens, matches)


def _spans_to_labels(
    tokens: CandidateTokens, spans: Sequence[Sequence[Span]]
) -> np.ndarray:
    return tokens.labels(
        [
            [(start, end, _LABELS[kind]) for start, end, kind in text_spans]
            for text_spans in spans
        ]
    )
