"""Test the distributed Kneser-Ney model against a reference implementation, and the perplexity filter against labels."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import blocks, kneser_ney, perplexity, queries
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support.compare import collect_sorted
from tests.support.rows import make_df

ORDER = 3
REFERENCE_TEXTS = [
    *(
        generate_text(Random(seed), 4, lang)
        for seed in range(5)
        for lang in ("aa", "bb", "cc")
    ),
    "k",
    "",
    None,
]


def extract_ngrams(text: str) -> list[bytes]:
    padded = b"\xfe" * (ORDER - 1) + text.encode() + b"\xff"
    return [padded[start : start + ORDER] for start in range(len(padded) - ORDER + 1)]


def reference_perplexities(texts: list[str]) -> list[float]:
    raw_counts = Counter(
        ngram[skip:]
        for text in REFERENCE_TEXTS
        if text
        for ngram in extract_ngrams(text)
        for skip in range(ORDER)
    )
    continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
    counts_by_context = defaultdict(dict)
    counts_of_counts = Counter()
    for ngram, count in raw_counts.items():
        count = (
            count
            if len(ngram) == ORDER or ngram[0] == 0xFE
            else continuation_counts[ngram]
        )
        counts_by_context[ngram[:-1]][ngram[-1]] = count
        counts_of_counts[len(ngram), count] += 1

    def compute_probability(ngram: bytes) -> float:
        lower_order_prob = compute_probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        counts = counts_by_context.get(ngram[:-1])
        if not counts:
            return lower_order_prob
        discounts = [
            0,
            *kneser_ney.estimate_discounts(
                [counts_of_counts[len(ngram), count] for count in (1, 2, 3, 4)]
            ),
        ]
        ngram_count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            ngram_count
            - discounts[min(ngram_count, 3)]
            + backoff_mass * lower_order_prob
        ) / sum(counts.values())

    return [
        math.exp(
            -np.mean(
                [math.log(compute_probability(ngram)) for ngram in extract_ngrams(text)]
            )
        )
        for text in texts
    ]


@pytest.fixture(scope="module")
def model(spark):
    return kneser_ney.fit(make_documents_df(spark, REFERENCE_TEXTS), ORDER)


def test_discounts_are_estimated_from_counts_of_counts():
    assert kneser_ney.estimate_discounts([100, 50, 20, 10]) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        kneser_ney.estimate_discounts([5, 0, 1, 1])
        == kneser_ney.estimate_discounts([9, 1, 9, 1])
        == kneser_ney.DEFAULT_DISCOUNTS
    )


def test_perplexities_match_reference_implementation(spark, model):
    texts = [
        REFERENCE_TEXTS[0],
        generate_text(Random(9), 30, "cc"),
        "k",
        "\x00\x00😀 unseen",
        *[generate_text(Random(8), 20)] * 2,
    ]
    actual = [
        value
        for _, value in collect_sorted(
            perplexity.compute_perplexities(make_documents_df(spark, texts), model)
        )
    ]
    assert actual == pytest.approx(reference_perplexities(texts), rel=1e-6)


def test_probabilities_sum_to_one_per_context(spark, model):
    contexts = [
        int.from_bytes(context) for context in (b"ka", b"\xfe\xfe", b"Qa", b"QQ")
    ]
    ngrams = make_df(
        spark,
        [(context << 8 | byte,) for context in contexts for byte in range(256)],
        "gram long",
    )
    totals = (
        model.probabilities(ngrams).groupBy(F.shiftright("gram", 8)).sum("p").collect()
    )
    assert [total for _, total in totals] == pytest.approx([1] * 4)


def test_blocks_are_contiguous_row_ranges_and_deduplicate_lookup_keys(spark, folder_of):
    docs = queries.read_table(spark, folder_of(["same"] * 10), "documents")
    docs_with_blocks = blocks.assign_blocks(docs, ["doc_id"], block_rows=4)
    ids_by_block = docs_with_blocks.groupBy("block").agg(
        F.sort_array(F.collect_list("carried.doc_id")).alias("ids")
    )
    assert collect_sorted(ids_by_block, "ids") == [
        ([0, 1, 2, 3],),
        ([4, 5, 6, 7],),
        ([8, 9],),
    ]
    assert (
        blocks.requests(docs_with_blocks, lambda texts: texts, "word string").count()
        == 3
    )
    assert docs_with_blocks.inputFiles() == docs.inputFiles()


def test_cutoffs_keep_good_documents_even_when_few_are_trusted(spark):
    few_trusted = [
        ("few", bin_id, 1, int(bin_id in (40, 45, 55, 60)))
        for bin_id in (*range(1, 96), *range(500, 505))
    ]
    long_tailed = [
        ("tailed", 10, 980, 98),
        ("tailed", 70, 10, 2),
        ("tailed", 500, 10, 0),
    ]
    untrusted = [(None, bin_id, 1, 0) for bin_id in range(1, 11)]
    histogram = make_df(
        spark,
        few_trusted + long_tailed + untrusted,
        "lang string, step long, all long, unseen long",
    )
    assert collect_sorted(perplexity.compute_cutoff_bins(histogram)) == [
        (None, 8),
        ("few", 100),
        ("tailed", 70),
    ]


def test_handles_edge_case_rows(odd_docs):
    classified = perplexity.classify(odd_docs, odd_docs, order=2).collect()
    assert Counter(row.doc_id for row in classified) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert [row.kept for row in classified if row.perplexity is None] == [False] * 3
    assert all(
        row.kept == (row.perplexity <= row.cutoff)
        for row in classified
        if row.perplexity
    )


def test_empty_input_returns_no_rows_and_empty_trusted_set_keeps_all(spark, no_docs):
    assert perplexity.classify(no_docs, no_docs, order=1).collect() == []
    classified = perplexity.classify(
        make_documents_df(spark, ["a", "bcd", "###"]), no_docs, order=1
    )
    assert (
        collect_sorted(classified, "perplexity", "kept")
        == [(pytest.approx(256), True)] * 3
    )


def test_good_documents_outside_the_trusted_set_are_kept(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    good_labels = labels.filter("quality = 1 AND toxic = 0")
    is_held_out = F.col("doc_id") % 3 == 0
    classified = perplexity.classify(docs, good_labels.filter(~is_held_out)).join(
        good_labels.filter(is_held_out), "doc_id"
    )
    assert np.mean([row.kept for row in classified.collect()]) > 0.85


def test_rejects_low_quality_and_keeps_good_sample_documents(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    rows = (
        queries.perplexity_verdicts(spark, sample_dir)
        .join(labels, "doc_id", "left")
        .collect()
    )
    assert (
        np.mean([row.kept for row in rows if (row.quality, row.toxic) == (1, 0)]) > 0.98
    )
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.1
    for lang in {row.lang for row in rows}:
        assert (
            np.mean([row.kept for row in rows if row.lang == lang])
            >= perplexity.CORPUS_QUANTILE
        )
