"""Test quality counts against a Python reference and cutoffs against exact binomial CDFs. Low-quality text is synthetic."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from skyledger.llm import quality_rules, queries
from skyledger.llm.quality_rules import CalibrationPolicy
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    split_words,
)
from tests.support.compare import collect_sorted
from tests.support.rows import make_df

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABEL_SCHEMA = "doc_id long, quality int"


def plain_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def exact_cdf(successes: int, trials: int) -> float:
    numerator = sum(
        math.comb(trials, k) * 19 ** (trials - k) for k in range(successes + 1)
    )
    return float(Fraction(numerator, 20**trials))


def test_counts_match_python_reference(spark):
    rng = Random(1)
    fragments = [*"ab😀#|", *[" "] * 4, "\n", "\r\n", "\x0b", "\u00a0", "a b\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(250))) for _ in range(200)]
    half_repeated = " ".join(map(str, [*range(15), *range(100, 130), *range(15)]))
    texts += [half_repeated, half_repeated.replace("100 ", ""), "a a a a", "a b c"]
    actual = collect_sorted(
        quality_rules.measure(make_documents_df(spark, texts)), "doc_id", *COUNT_COLUMNS
    )
    assert [row[1:] for row in actual] == list(map(plain_counts, texts))


def test_binomial_cdf_is_accurate_when_leading_terms_underflow(spark):
    cases = [(0, 1), (0, 86), (3, 200), (10, 10), (950, 20_000)]
    cdf_df = make_df(spark, cases, "k long, n long").select(
        quality_rules.binomial_cdf(F.col("k"), F.col("n"), 0.05)
    )
    assert [value for (value,) in cdf_df.collect()] == pytest.approx(
        [exact_cdf(*case) for case in cases], rel=1e-9
    )


def test_cutoffs_are_calibrated_on_per_stratum_labels(spark):
    # (stratum, label) -> {symbols per 60-word document: document count}
    histograms = {
        ("clean", 1): {0: 200},
        ("clean", 0): {10: 50},
        ("code", 1): {0: 191, 12: 8, 70: 1},
        ("code", 0): {10: 50, 60: 50},
        ("rare", 1): {0: 50},
        (None, 1): {0: 50},
        (None, 0): {30: 5},
    }
    body = " ".join(f"w{i}" for i in range(60))
    rows = [
        (*key, n_symbols)
        for key, counts in histograms.items()
        for n_symbols in Counter(counts).elements()
    ]
    docs = make_documents_df(
        spark,
        [
            (i, body + "#" * n_symbols, lang, "web")
            for i, (lang, _, n_symbols) in enumerate(rows)
        ],
    )
    labels = make_df(
        spark, [(i, row[1]) for i, row in enumerate(rows)] * 2, LABEL_SCHEMA
    )
    signals_df = quality_rules.measure(docs)

    by_stratum = {
        row.stratum: row
        for row in quality_rules.calibrate(signals_df, labels).collect()
    }
    assert {
        name: (row.pooled, row.n_good, row.good_rejected, row.bad_rejected)
        for name, row in by_stratum.items()
    } == {
        "clean": (False, 200, 0, 50),
        "code": (False, 200, 1, 50),
        "rare": (True, 100, 0, 5),
        None: (True, 100, 0, 5),
    }
    assert (
        by_stratum["clean"].cutoffs.symbols
        < 10 / 60
        < 12 / 60
        < by_stratum["code"].cutoffs.symbols
        < 1
    )
    assert (
        by_stratum["code"].p_value == pytest.approx(exact_cdf(1, 200))
        and exact_cdf(9, 200) > 0.05 / 4
    )
    unpooled_df = quality_rules.apply_quality_rules(
        docs, labels, CalibrationPolicy(pool_small_strata=False)
    )
    assert collect_multiset(unpooled_df.filter("NOT kept"), "stratum") == {
        ("clean",): 50,
        ("code",): 51,
    }


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    labels = make_df(spark, [(7, 1), (7, 0), (None, 0), (4, None)], LABEL_SCHEMA)
    expected = Counter(
        (row[0], *plain_counts(row[1]), not plain_counts(row[1])[-1])
        for row in EDGE_CASE_ROWS
    )
    assert (
        collect_multiset(
            quality_rules.apply_quality_rules(odd_docs, labels),
            "doc_id",
            *COUNT_COLUMNS,
            "kept",
        )
        == expected
    )
    assert quality_rules.apply_quality_rules(no_docs, labels.limit(0)).collect() == []


def test_sample_verdicts_agree_with_holdout_labels(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_holdout = F.col("doc_id") % 5 == 0
    verdicts_df = quality_rules.apply_quality_rules(
        docs, labels.filter(~is_holdout)
    ).join(labels.filter(is_holdout), "doc_id")
    confusion_matrix = collect_multiset(
        verdicts_df.filter("NOT base_failed"), "quality", "kept"
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )
