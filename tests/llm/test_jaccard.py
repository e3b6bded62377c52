"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pyarrow.parquet as pq
import pytest

from skyledger.llm import jaccard, queries, queries_sql, token_groups
from skyledger.llm.shingles import JaccardSimilarity
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    collect_multiset,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_table, run_sql, collect_sorted
from tests.support.rows import make_df


def brute_force_clusters(texts: list, similarity: JaccardSimilarity) -> list[tuple]:
    def build_shingles(words: list[str]) -> set:
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        return {tuple(words[start : start + similarity.words]) for start in starts}

    sets = [build_shingles(split_words(ascii_lower(text))) for text in texts]
    component_ids, link_counts = list(range(len(texts))), Counter()
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity.percent * len(
            sets[a] | sets[b]
        ):
            link_counts.update((a, b))
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (index, len(sets[index]), label, link_counts[index], label == index)
        for index, label in enumerate(component_ids)
    ]


def generate_edge_case_texts() -> list:
    """Generate near duplicates, an edit chain, texts sharing a passage, prefixes near each threshold and short texts."""
    rng = Random(1)

    def replace_words(text: str, n_edits: int) -> str:
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = generate_text(rng, 1, "bb")
        return " ".join(words)

    base = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    prefix_words = generate_text(rng, 130).split()
    chain = [generate_text(rng, 90)]
    for _ in range(40):
        chain.append(replace_words(chain[-1], 1))
    texts = [
        *(replace_words(base, rng.randint(0, 4)) for _ in range(150)),
        *chain,
        *(f"{passage} {generate_text(rng, rng.randint(1, 25))}" for _ in range(60)),
        *(
            " ".join(prefix_words[:length])
            for length in (11, 12, 20, 24, 47, 52, 84, 104, 130)
        ),
        *(" ".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(80)),
        *(base.upper().replace(" ", "\n\t"), "É a", "é a", "", " ", None),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity", [JaccardSimilarity(3, 90), JaccardSimilarity(5, 80)], ids=str
)
def test_finds_all_links_within_and_across_groups(spark, similarity):
    texts = generate_edge_case_texts()
    clusters = jaccard.cluster_near_duplicates(
        make_documents_df(spark, texts), similarity, group_sets=8
    )
    assert collect_sorted(clusters) == brute_force_clusters(texts, similarity)


def test_dense_cluster_is_linked_without_cross_group_comparisons(spark, monkeypatch):
    pair_counts = []
    original_fn = token_groups.qualifying_queries
    monkeypatch.setattr(
        token_groups,
        "qualifying_queries",
        lambda *args: pair_counts.append(args[1].count()) or original_fn(*args),
    )
    words = generate_text(Random(2), 200).split()
    texts = [
        " ".join([*words[: i % 200], f"edit{i}", *words[i % 200 + 1 :]])
        for i in range(3000)
    ]
    clusters = jaccard.cluster_near_duplicates(
        make_documents_df(spark, texts), JaccardSimilarity(3, 90)
    )
    assert collect_multiset(clusters, "component_id", "n_links") == {
        (0, 2999): 3000
    } and pair_counts == [0]


def test_group_is_probed_only_by_sets_whose_upper_bound_meets_threshold(spark):
    schema = "group long, members array<struct<set: long, tokens: array<long>>>, union array<long>"
    query_group = (
        1,
        [(10, [1, 2, 3, 4, 9]), (11, [1, 2, 3, 8, 9])],
        [1, 2, 3, 4, 8, 9],
    )
    groups = make_df(
        spark,
        [
            query_group,
            (2, [(20, [1, 2]), (21, [3, 4])], [1, 2, 3, 4]),
            (3, [(30, [1])], [1]),
        ],
        schema,
    )
    neighbours = make_df(spark, [(1, 2), (1, 3)], "group long, target long")
    candidates = token_groups.qualifying_queries(
        groups, neighbours, JaccardSimilarity(percent=80)
    )
    assert collect_sorted(candidates, "queries.set", "members.set") == [
        ([10], [20, 21])
    ]


def test_dedup_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    near_duplicates = [
        (None, f"{LONG_TEXT} more", "aa", "web"),
        (4, f"{LONG_TEXT} or less", "aa", "web"),
        EDGE_CASE_ROWS[3],
    ]
    shared_prefix_row = (
        9,
        f"{LONG_TEXT[:100_000]} {generate_text(Random(5), 9000)}",
        "aa",
        "web",
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *near_duplicates, shared_prefix_row])
    )
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_multiset(deduplicated, "doc_id") == Counter(
        row[:1] for row in {*EDGE_CASE_ROWS, shared_prefix_row}
    )


def test_empty_input_returns_no_rows(no_docs):
    assert jaccard.drop_near_duplicates(no_docs).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    expected = run_sql(queries_sql.NEAR_DUPLICATE_CLUSTERS, sample_dir, documents=table)
    assert_same_table(
        queries.near_duplicate_clusters(spark, sample_dir).toArrow(), expected
    )
