"""Test Bloom filter joins against regular joins, and test operators whose key sets are too large to broadcast."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from skyledger.llm import jaccard, perplexity, sieve
from tests.llm.corpora import make_documents_df, generate_text
from tests.support.compare import collect_sorted
from tests.support.rows import make_df


@pytest.fixture
def long_lists(monkeypatch):
    monkeypatch.setattr(sieve, "BROADCAST_ROWS", -1)


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(("words", "listed"), [(1, 300), (1000, 300), (1000, 0)])
def test_bloom_filter_join_matches_regular_join(
    spark, long_lists, monkeypatch, how, words, listed
):
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    df = make_df(
        spark,
        [(key, "a", "b") for key in (None, 3, *range(-5, 200))],
        "id long, word string, bits string",
    )
    keys_df = make_df(
        spark,
        [(key, 1) for key in (None, 6, *range(-3, 900, 3))[:listed]],
        "id int, mark int",
    )
    assert collect_sorted(
        sieve.bloom_filter_join(df, keys_df, "id", how)
    ) == collect_sorted(df.join(keys_df, "id", how))


def test_false_positive_rate_is_low_at_five_keys_per_word(spark, monkeypatch):
    monkeypatch.setattr(sieve, "FILTER_WORDS", 1000)
    df = spark.range(50_000)
    keys_df = spark.range(5000).select((F.col("id") * 10).alias("id"))
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(df, keys_df, "id")
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert candidates_df.filter("id % 10 > 0").count() < 0.02 * 45_000


def test_rejects_outer_join(spark):
    with pytest.raises(ValueError):
        sieve.bloom_filter_join(spark.range(1), spark.range(1), "id", "left")


def test_drops_near_duplicates_with_bloom_filter(spark, long_lists):
    text, second_text, third_text = (
        generate_text(Random(seed), 200) for seed in range(3)
    )
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (None, text),
        (None, second_text),
        (3, third_text),
        (4, None),
    ]
    docs = make_df(spark, rows, "doc_id long, text string")
    assert collect_sorted(jaccard.drop_near_duplicates(docs)) == [
        (None, second_text),
        (1, text),
        (3, third_text),
        (4, None),
    ]


def test_matches_trusted_documents_with_bloom_filter(spark, long_lists):
    docs = make_documents_df(
        spark, [*(generate_text(Random(seed), 40) for seed in range(12)), "#$%& " * 40]
    )
    classified_df = perplexity.classify(docs, docs.filter("doc_id < 12"), order=1)
    assert collect_sorted(classified_df.filter("NOT kept"), "doc_id") == [(12,)]
