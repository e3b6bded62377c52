"""Test source mixing against hand-computed targets and a full sort by sampling key."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from skyledger.llm import mixing, queries
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support.compare import collect_sorted
from tests.support.rows import NAN, make_df


def weights(spark, **weight_by_source):
    return make_df(
        spark, list(weight_by_source.items()), "source string, weight double"
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = make_documents_df(
        spark,
        [(1, "", "aa", source) for source in ("b", None, "😀", "Z", "\uffff", "b", "")],
    )
    expected = {"": 5, "Z": 2, "b": 1, "\uffff": 5, "😀": 2, None: 1}
    assert dict(collect_sorted(mixing.cyclic_weights(docs, (5, 2, 1)))) == expected


def test_excess_is_redistributed_and_remainder_is_sampled_in_key_order(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_OUT", 1)
    sizes = {
        "a": [2] * 5,
        "b": [10] * 14,
        "c": list(range(1, 40)),
        "d": [35, 0],
        "e": [35],
    }
    rows = [
        (index, "w " * size, "aa", source)
        for source in sizes
        for index, size in enumerate(sizes[source])
    ]
    docs = make_documents_df(spark, rows)
    config = mixing.MixConfig(weights(spark, a=5, b=2, c=1, d=NAN))
    plan = mixing.plan_mix(docs, config).collect()
    assert {row.source: row.target for row in plan} == {
        "a": 30,
        "b": 420,
        "c": 550,
        "d": 0,
        "e": 0,
    }
    assert {(row.source, row.copies) for row in plan if row.source != "c"} == {
        ("a", 3),
        ("b", 3),
        ("d", 0),
        ("e", 0),
    }

    expected, cumulative_size = set(), 0
    candidates = docs.filter("source = 'c'").select(
        "doc_id", *mixing._sampling_columns(docs, config)
    )
    for _, size, doc_id in collect_sorted(candidates, "key", "size", "doc_id"):
        if cumulative_size + size / 2 <= 550:
            expected.add(doc_id)
        cumulative_size += size
    assert {row.doc_id for row in plan if row.source == "c" and row.copies} == expected


def test_remainder_after_full_epochs_is_sampled_in_proportion_to_quality(spark):
    docs = make_documents_df(spark, ["word"] * 4000)
    quality = F.when(F.col("doc_id") % 2 == 0, 4).otherwise(1)
    plan = mixing.plan_mix(
        docs,
        mixing.MixConfig(
            weights(spark, web=1), budget=8400, quality=lambda text: quality
        ),
    )
    counts = Counter(
        (doc_id % 2, copies)
        for doc_id, copies in collect_sorted(plan, "doc_id", "copies")
    )
    assert counts[0, 3] + counts[1, 3] == 400 and counts[0, 2] + counts[1, 2] == 3600
    assert 2.9 < counts[0, 3] / counts[1, 3] < 5


def test_budget_cutoff_splits_duplicate_rows(spark):
    docs = make_documents_df(spark, [(None, "two words", "aa", "web")] * 100)
    assert (
        mixing.mix(docs, mixing.MixConfig(weights(spark, web=1), budget=274)).count()
        == 137
    )


def test_mix_of_edge_case_rows_matches_plan_regardless_of_partitioning(odd_docs):
    config = mixing.MixConfig(mixing.cyclic_weights(odd_docs, (5, 2, 1)))
    plan = mixing.plan_mix(odd_docs, config).collect()
    mixed = mixing.mix(odd_docs.repartition(3), config)
    assert sorted(row.size for row in plan) == sorted(
        len(split_words(row[1])) for row in EDGE_CASE_ROWS
    )
    assert mixed.dtypes == odd_docs.dtypes
    expected = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert collect_multiset(mixed, "doc_id", "source") == expected


def test_empty_input_returns_no_rows(no_docs):
    assert (
        mixing.mix(
            no_docs, mixing.MixConfig(mixing.cyclic_weights(no_docs, (1,)))
        ).collect()
        == []
    )


def test_noisy_text_scores_lower_than_prose(spark):
    text = generate_text(Random(1), 40)
    docs = make_documents_df(spark, [text, text.replace(" ", "### "), text.upper()])
    clean, symbols, uppercase = (
        row[0] for row in docs.select(mixing.prose_quality(F.col("text"))).collect()
    )
    assert clean == 1 and 0.4 > symbols > uppercase


def test_sample_sources_are_within_half_a_document_of_target(spark, sample_dir):
    by_source = queries.source_mix(spark, sample_dir).groupBy(
        "source", "source_size", "target"
    )
    sources = by_source.agg(
        F.sum("taken").alias("taken"), F.max("size").alias("largest")
    ).collect()
    assert sum(row.target for row in sources) == pytest.approx(
        sum(row.source_size for row in sources)
    )
    assert all(
        abs(row.taken - row.target) <= row.largest / 2
        and row.taken <= 3 * row.source_size
        for row in sources
    )
