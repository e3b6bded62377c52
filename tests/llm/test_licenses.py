"""Test the suffix automaton against brute-force search, and license detection on deliberately altered notices."""

from __future__ import annotations

import re
from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import licenses, queries
from skyledger.llm.license_texts import TEMPLATES, LicenseTemplate
from skyledger.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, ascii_lower, make_documents_df
from tests.support.compare import collect_sorted

NOTICES = {
    template.label: template.text for template in TEMPLATES if not template.whole
}
BASE_LABELS = dict(zip(queries.BASE_PHRASES, ("mit", "apache-2", "cc-by-nc")))
SEQUENCES = st.lists(st.integers(0, 2), max_size=12)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(SEQUENCES, max_size=4),
    st.lists(st.integers(0, 3), max_size=25),
    st.integers(1, 3),
)
def test_maximal_matches_agree_with_brute_force(sequences, text, min_length):
    expected = []
    for sequence_id, sequence in enumerate(sequences):
        for start, offset in product(range(len(text)), range(len(sequence))):
            length = [
                *(a == b for a, b in zip(text[start:], sequence[offset:])),
                False,
            ].index(False)
            if length >= min_length and not (
                start and offset and text[start - 1] == sequence[offset - 1]
            ):
                expected.append((start, sequence_id, offset, length))
    assert sorted(
        SuffixAutomaton(sequences, min_length).maximal_matches(text)
    ) == sorted(expected)


def test_matches_are_chained_across_edits_only_in_order_and_within_max_gap(spark):
    mit_words = NOTICES["mit"].split()
    first_half = " ".join(mit_words[:40])
    second_half = " ".join(mit_words[40:])
    labels_by_text = {
        f"{LONG_TEXT} {NOTICES['mit'].replace('any person', 'Example Ltd and its heirs')} the end": [
            "mit"
        ],
        NOTICES["bsd-3"].replace("the copyright holder", "Example Ltd"): ["bsd-3"],
        NOTICES["bsd-2"]
        + NOTICES["gpl-3"]
        + NOTICES["gpl-2"] * 2: ["bsd-2", "gpl-3", "gpl-2", "gpl-2"],
        f"{second_half} {first_half}": [],
        f"{first_half} {'filler ' * 30} {second_half}": [],
    }
    rows = licenses.detect_licenses(
        make_documents_df(spark, list(labels_by_text))
    ).collect()
    assert [[span.label for span in row.licenses] for row in rows] == list(
        labels_by_text.values()
    )
    (span,), n_tokens = rows[0].licenses, len(tokenize(NOTICES["mit"]))
    assert (span.start, span.end, span.coverage) == (
        30_000,
        rows[0].n_words - 2,
        (n_tokens - 2) / n_tokens,
    )


def test_counts_every_base_phrase_occurrence(spark, folder_of):
    rng = Random(1)
    parts = [
        *queries.BASE_PHRASES,
        "CC BY-NC",
        "cc",
        "by",
        "nc",
        "under the",
        "MIT_License",
        "é",
        "2",
        "\u00a0",
    ]
    texts = [
        "".join(part + rng.choice(["", " ", ",\n"]) for part in rng.choices(parts, k=8))
        for _ in range(200)
    ]
    texts += ["cc by", "nc", "", None]
    actual = collect_sorted(queries.license_notices(spark, folder_of(texts)))
    for text, (_, *base_stats, labels, score, _) in zip(texts, actual, strict=True):
        words = tokenize(text)
        matches = {
            start: label
            for (phrase, label), start in product(
                BASE_LABELS.items(), range(len(words))
            )
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        expected_labels = ",".join(sorted(set(matches.values())))
        assert base_stats == [
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            expected_labels,
        ]
        assert (labels, score) == (expected_labels, float(bool(matches)))


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    actual = [
        (row.n_words, row.licenses)
        for row in licenses.detect_licenses(odd_docs).collect()
    ]
    assert actual == [(len(tokenize(row[1])), []) for row in EDGE_CASE_ROWS]
    assert licenses.detect_licenses(no_docs).collect() == []


def test_rejects_template_below_min_length(no_docs):
    with pytest.raises(ValueError, match="words or more"):
        licenses.detect_licenses(no_docs, [LicenseTemplate("mit", "MIT License")])
