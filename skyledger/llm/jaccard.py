"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

Documents with identical shingle sets are collapsed to one representative. A prefilter bounds each document's overlap
with the tokens of all other documents and prunes those that cannot match. The rest are joined on a token-group
matrix, and the edges are grouped into connected components. Candidates are never capped or sampled, so every edge
is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import token_groups
from skyledger.llm.columns import row_hash
from skyledger.llm.shingles import JaccardSimilarity
from skyledger.llm.sieve import bloom_filter_join
from skyledger.operators.components import assign_connected_components
from skyledger.operators.grouping import top_n_per_key
from skyledger.operators.joins import join_lookup
from skyledger.scratch import materialize


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    group_sets: int = token_groups.GROUP_SETS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `n_links` (matches with other rows) and `kept` for each input row.

    The component id is the smallest `doc_id` in the component, and is null only if all its ids are null. Exactly one
    row with that id is kept. Null and blank texts never match, long texts are compared in full, and the threshold is
    inclusive. Identical rows match each other. Other columns are ignored. Empty input produces empty output.
    """
    return _build_clusters(docs, similarity, group_sets).select(
        "key.doc_id", "n_shingles", "component_id", "n_links", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` keeps, preserving all input columns regardless of their names."""
    matched = _build_clusters(docs, similarity, token_groups.GROUP_SETS).filter(
        "n_links > 0"
    )
    keep_flags = matched.groupBy("key").agg(
        F.bool_or("kept").alias("any_kept"), F.bool_and("kept").alias("all_kept")
    )
    duplicate_keys = materialize(keep_flags.filter(~F.col("all_kept")), "losing")
    rows = docs.select(
        F.struct("*").alias("row"), _row_key(), row_hash(docs).alias("tie")
    )
    survivors = bloom_filter_join(rows, duplicate_keys, "key", "left_anti")
    partially_kept_keys = duplicate_keys.filter("any_kept")
    if not partially_kept_keys.isEmpty():
        deduplicated = top_n_per_key(
            bloom_filter_join(rows, partially_kept_keys, "key", "left_semi"),
            ["key"],
            ["tie"],
            1,
        )
        survivors = survivors.unionByName(deduplicated.drop("position"))
    return survivors.select("row.*")


def _build_clusters(
    docs: DataFrame, similarity: JaccardSimilarity, group_sets: int
) -> DataFrame:
    texts = docs.select(_row_key(), "text")
    profiled = texts.select("key", similarity.profile(F.col("text")).alias("profile"))
    profiles = materialize(
        profiled.select(
            "key", "profile.*", F.monotonically_increasing_id().alias("serial")
        ),
        "profiles",
    )

    first_row = F.min(
        F.struct(F.isnull("key.doc_id").alias("unnamed"), "key", "serial")
    )
    distinct_sets = (
        _filter_candidates(profiles)
        .groupBy("digest")
        .agg(first_row.alias("first"), F.count("*").alias("copies"))
    )
    sets = materialize(distinct_sets.withColumn("set", F.col("first.serial")), "sets")
    representative_texts = bloom_filter_join(
        texts, sets.select("first.key", "set", "copies"), "key"
    )
    tokens = top_n_per_key(representative_texts, ["set"], ["copies"], 1).withColumn(
        "tokens", similarity.tokens(F.col("text"))
    )
    tokens = materialize(tokens.select("set", "copies", "tokens"), "tokens")
    similarity_edges = materialize(
        token_groups.find_similarity_edges(tokens, similarity, group_sets), "links"
    )

    return profiles.join(
        materialize(_find_representatives(sets, similarity_edges), "leaders"),
        "digest",
        "left",
    ).select(
        "key",
        F.col("size").alias("n_shingles"),
        F.coalesce("leader.key.doc_id", "key.doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.coalesce("leader.serial", "serial") == F.col("serial")).alias("kept"),
    )


def _filter_candidates(profiles: DataFrame) -> DataFrame:
    """Keep rows that share enough prefix (`head`) tokens with other rows for a match to be possible."""
    postings = profiles.select("serial", F.explode("head").alias("token"))
    token_counts = postings.groupBy("token").agg(
        F.min("serial").alias("serial"), F.count("*").alias("holders")
    )
    singleton_counts = (
        token_counts.filter("holders = 1")
        .groupBy("serial")
        .agg(F.count("*").alias("private"))
    )
    return (
        profiles.filter("size > 0")
        .join(singleton_counts, "serial", "left")
        .filter("coalesce(private, 0) <= spare")
    )


def _find_representatives(sets: DataFrame, similarity_edges: DataFrame) -> DataFrame:
    """For each `digest`, return its component's first row as `leader` and its per-row match count as `n_links`."""
    degrees = similarity_edges.groupBy("set").agg(F.sum("links").alias("links"))
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    node = F.col("set").cast("string")
    nodes = sets.join(degrees, "set", "left").select(
        "digest", "first", n_links.alias("n_links"), node.alias("node")
    )
    edges = similarity_edges.select(
        node.alias("a"), F.col("root").cast("string").alias("b")
    )
    members = materialize(assign_connected_components(nodes, edges), "members")
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    return join_lookup(members, representatives, ["component"]).select(
        "digest", "leader", "n_links"
    )


def _row_key() -> Column:
    """Build a join key that identifies a row across scans, even if its id is null or not unique."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
