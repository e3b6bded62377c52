"""Test exact deduplication against an in-memory reference, for both heavy hitters and regular groups."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from skyledger.llm import exact_dedup, queries, queries_sql
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_table, run_sql, collect_sorted
from tests.support.rows import make_df

ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + index, "hot" + " " * (index % 5), "aa", "web") for index in range(40)),
    *[
        (104, "hot    ", "aa", "web"),
        (None, "h o t  ", "aa", "web"),
        (200, "hot\u00a0", "aa", "web"),
    ],
    (201, LONG_TEXT + "!", "aa", "web"),
    (202, LONG_TEXT + "\n", "aa", "web"),
]


def group_duplicates(rows) -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups["".join(split_words(row[1]))].append(row)
    return list(groups.values())


@pytest.mark.parametrize(
    "counters",
    [2, exact_dedup.DEFAULT_NUM_COUNTERS],
    ids=["one heavy group", "all copies heavy"],
)
def test_dedup_keeps_longest_text_then_lowest_id(spark, counters):
    docs = with_conflicting_columns(make_documents_df(spark, ROWS))
    marked = collect_multiset(
        exact_dedup.mark_duplicates(docs, counters),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )
    groups = group_duplicates(ROWS)
    assert marked == Counter(
        (row[0], rows[0][0], len(rows), not rank)
        for rows in groups
        for rank, row in enumerate(rows)
    )
    deduplicated = exact_dedup.drop_duplicates(docs, counters)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_multiset(deduplicated, "doc_id", "text") == Counter(
        rows[0][:2] for rows in groups
    )


def test_finds_frequent_items_regardless_of_block_distribution(spark):
    rng = Random(1)
    evenly_spread_rows = [(block, -1) for block in range(10) for _ in range(21)]
    rows = [
        *evenly_spread_rows,
        *[(3, -2)] * 210,
        *((rng.randrange(10), rng.randrange(40)) for _ in range(580)),
    ]
    actual = collect_sorted(
        exact_dedup.find_frequent_items(
            make_df(spark, rows, "block long, item long"), counters=4
        )
    )
    assert len(actual) <= 4 and actual[:2] == [(-2,), (-1,)]


def test_empty_input_returns_no_rows(no_docs):
    assert (
        exact_dedup.mark_duplicates(no_docs).collect()
        == exact_dedup.drop_duplicates(no_docs).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    expected = run_sql(queries_sql.EXACT_DUPLICATES, sample_dir, documents=table)
    assert_same_table(queries.exact_duplicates(spark, sample_dir).toArrow(), expected)
