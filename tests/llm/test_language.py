"""Test language identification against exhaustive search and held-out labels."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import language, queries
from skyledger.llm.viterbi import viterbi_decode
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_multiset,
    make_documents_df,
    generate_text,
)
from tests.support.compare import collect_sorted


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (index, generate_text(rng, 50, lang), lang, "web")
        for index in range(10)
        for lang in SYLLABLES
    ]
    return language.fit(
        make_documents_df(
            spark, [*rows, (0, "123", "no letters", "web"), (0, "kalo", None, "web")]
        )
    )


@settings(deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(0, 400),
    st.integers(1, 4),
    st.sampled_from([0, 1, 3, 50]),
)
def test_viterbi_path_score_matches_reference_recurrence(
    seed, length, n_labels, penalty
):
    rng = np.random.default_rng(seed)
    scores = rng.integers(-2, 1, (n_labels, length)) * (rng.random(length) < 0.5)
    penalties = penalty * (rng.random(length) < 0.99)
    best_scores = np.zeros(n_labels, int)
    for score, cost in zip(scores.T, penalties):
        best_scores = np.maximum(best_scores, best_scores.max() - cost) + score
    path = viterbi_decode(scores, penalties)
    assert (
        scores[path, np.arange(length)].sum()
        - penalties[1:][path[1:] != path[:-1]].sum()
        == best_scores.max()
    )


def test_spans_track_language_switches_but_ignore_isolated_loanwords(spark, model):
    rng = Random(2)
    first = generate_text(rng, 30)
    second = generate_text(rng, 8, "bb")
    third = generate_text(rng, 1, "cc")
    texts = [
        f"😀 {first}. {second}, {third}",
        f"{first} schung {first}",
        f"{second} αβγδ",
        "αβγ",
        second.upper(),
    ]
    mixed, with_loanword, partly_greek, greek, uppercase = language.identify_languages(
        make_documents_df(spark, texts), model
    ).collect()
    assert [(span.lang, texts[0][span.start : span.end]) for span in mixed.spans] == [
        ("aa", first),
        ("bb", second),
        ("cc", third),
    ]
    letter_counts = [len(part.replace(" ", "")) for part in (first, second, third)]
    assert (mixed.lang_pred, mixed.score) == (
        "aa",
        pytest.approx(letter_counts[0] / sum(letter_counts)),
    )
    assert [span.lang for span in with_loanword.spans] == ["aa"]
    assert [span.lang for span in partly_greek.spans] == [
        "bb",
        "und",
    ] and partly_greek.score < 1
    assert (greek.lang_pred, greek.score) == ("aa", 0)
    assert (uppercase.lang_pred, uppercase.score) == ("bb", pytest.approx(1))


def test_handles_edge_case_rows(odd_docs, model):
    predictions = language.identify_languages(odd_docs, model).collect()
    assert [row.lang_pred == "und" for row in predictions] == [
        not any(map(str.isalpha, row[1] or "")) for row in EDGE_CASE_ROWS
    ]
    assert all(
        0 <= row.score <= 1 and (row.lang_pred != "und" or row.score == 0)
        for row in predictions
    )
    assert [(span.start, span.end) for span in predictions[5].spans] == [
        (0, len(predictions[5].text))
    ]
    filtered = language.filter_by_language_score(odd_docs, model)
    assert filtered.schema == odd_docs.schema
    assert collect_multiset(
        filtered.filter("doc_id IS NULL OR doc_id NOT IN (5, 6)"), "doc_id"
    ) == {(None,): 1, (4,): 1, (7,): 4}


def test_invalid_utf8_bytes_act_as_word_separators(spark, model):
    # The text is deliberately corrupted.
    corrupted = spark.sql(
        "SELECT concat('kalo', cast(X'FFC3' AS string), 'mira') AS text"
    )
    assert collect_sorted(language.identify_languages(corrupted, model), "spans") == [
        ([(0, 10, "aa")],)
    ]


def test_texts_without_words_are_undetermined(spark, model):
    predictions = language.identify_languages(
        make_documents_df(spark, [None, "", "12 + 3", "\u093e"]), model
    )
    assert (
        collect_sorted(predictions, "lang_pred", "score", "spans")
        == [("und", 0, [])] * 4
    )


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark, no_docs, model
):
    empty_model = language.fit(no_docs)
    docs = make_documents_df(spark, ["kalo", "12", None])
    assert (
        collect_sorted(
            language.identify_languages(docs, empty_model), "lang_pred", "score"
        )
        == [("und", 0)] * 3
    )
    assert collect_sorted(
        language.filter_by_language_score(docs, empty_model), "text"
    ) == [("kalo",)]
    assert language.identify_languages(no_docs, model).collect() == []


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = (
        queries.document_languages(spark, sample_dir).join(labels, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.98
