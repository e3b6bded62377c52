"""Test PII detection against reference regexes, exact inference and unseen mentions. All data is synthetic."""

from __future__ import annotations

import hashlib
import re
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import pii, pii_patterns, queries
from skyledger.llm.skip_chain import SkipChainCRF, FeatureGraph
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from tests.support.rows import make_df

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_matches(text: str) -> list[tuple]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(char) for char in reversed(match) if char.isdigit()]
        luhn_sum = sum(
            sum(map(int, str(digit * (1 + i % 2)))) for i, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        return {
            "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 10 <= len(digits) <= 15,
        }.get(kind, True)

    candidates = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (*match.span(), kind) for kind, match in candidates if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    texts = [
        " ".join(f"{generate_text(rng, 6).capitalize()}." for _ in range(10))
        for _ in range(100)
    ]
    return pii.fit_unlabelled(make_documents_df(spark, texts))


def collect_pii_spans(spark, model, *texts) -> list[list[tuple]]:
    rows = pii.detect_pii(make_documents_df(spark, texts), model).collect()
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.pii]
        for row in rows
    ]


FRAGMENTS = [
    *"@.+-_( é",
    "a",
    "b.c",
    "@d.e",
    "1.2",
    "007",
    "256",
    "+1",
    "5550199",
    "4111111111111111",
    "4111 1111",
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_find_matches_agrees_with_reference_regexes(text):
    assert pii_patterns.find_matches(text) == reference_matches(text)


def test_long_runs_are_searched_in_linear_time():
    text = f"{'a' * 500_000} @x.y {'1' * 500_000} {'0' * 5000}7.1.1.1"
    assert [kind for *_, kind in pii_patterns.find_matches(text)] == ["ip"]


@pytest.mark.parametrize(
    ("skip", "tolerance"),
    [([[0], [3]], 1e-5), ([[0, 2], [3, 4]], 0.02)],
    ids=["tree", "loop"],
)
def test_marginals_match_exact_inference(skip, tolerance):
    rng = np.random.default_rng(2)
    crf = SkipChainCRF(
        np.arange(5, dtype=np.uint64),
        rng.normal(size=(3, 6)),
        rng.normal(size=(2, 3, 3)),
    )
    graph = FeatureGraph(
        crf.known[None], (np.array([[0, 1, 3], [1, 2, 4]]), np.array(skip))
    )
    exact, nodes = np.zeros((3, 5)), np.arange(5)
    for labels in map(np.array, product(range(3), repeat=5)):
        pairwise_score = sum(
            potential[*labels[edges]].sum()
            for potential, edges in zip(crf.potentials, graph.edges)
        )
        exact[labels, nodes] += np.exp(
            crf.weights[labels, nodes].sum() + pairwise_score
        )
    np.testing.assert_allclose(
        crf.marginals(graph), exact / exact.sum(axis=0), atol=tolerance
    )


def test_context_cue_propagates_to_distant_mentions_only_within_document(spark, model):
    text_without_cue = f"{LONG_TEXT} and then OKAFOR left for Lisbon."
    assert collect_pii_spans(
        spark, model, f"We met Dr. Okafor there. {text_without_cue}", text_without_cue
    ) == [
        [("name", "Okafor"), ("name", "OKAFOR")],
        [],
    ]


def test_crf_detects_pii_missed_by_patterns(spark, model):
    key = "3f9a1c77be02d45e8a6b90c1f2d3e4a5"
    texts = [
        "please call 555-0199 now, or try 555.0199 later",
        f'set token = "{key}" here',
        "In 2019 it cost 4.5 each",
    ]
    assert collect_pii_spans(spark, model, *texts) == [
        [("phone", "555-0199"), ("phone", "555.0199")],
        [("secret", key)],
        [],
    ]


def test_redaction_masks_overlapping_matches_once(spark, model):
    docs = make_documents_df(
        spark, ["😀 a.b@example.org and x@10.0.0.1!", None, "plain"]
    )
    assert [row.text for row in pii.redact(docs, model).collect()] == [
        "😀 <email> and <email>!",
        None,
        "plain",
    ]


def test_fit_learns_from_custom_labels(spark):
    rng = Random(3)
    names = [generate_text(rng, 1).title() for _ in range(60)]
    rows = [
        (f"patient {name} went to {name}ville", [(8, 8 + len(name), "name")])
        for name in names
    ]
    schema = "text string, pii array<struct<start: int, end: int, kind: string>>"
    labelled_df = make_df(spark, [*rows, ("none", None)], schema)
    assert collect_pii_spans(
        spark, pii.fit(labelled_df), "patient Zorn went to Bern"
    ) == [[("name", "Zorn")]]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert [
        row.pii
        for row in pii.detect_pii(odd_docs, pii.fit_unlabelled(odd_docs)).collect()
    ] == [[]] * len(EDGE_CASE_ROWS)
    assert (
        pii.detect_pii(no_docs, pii.fit_unlabelled(no_docs, sample_texts=20)).collect()
        == []
    )


def test_sample_findings_include_pattern_matches_with_few_false_positives(
    spark, sample_dir
):
    docs = queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    rows = queries.pii_findings(spark, sample_dir).join(docs, "doc_id").collect()
    for row in rows:
        matches = sorted(reference_matches(row.text), key=lambda span: span[0])
        expected_spans = [f"{kind}:{start}:{end}" for start, end, kind in matches]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[2] == kind for span in matches)
            for kind in PATTERNS
        )
        assert set(expected_spans) <= set(row.spans.split(","))
    assert (
        np.mean([bool(row.spans) for row in rows if not re.search("[0-9@]", row.text)])
        < 0.003
    )
    assert (
        np.mean(["secret" in row.spans for row in rows if 'token = "' in row.text])
        > 0.9
    )
