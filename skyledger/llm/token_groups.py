"""An exact set similarity join on a token-group matrix (Li, Yu and Koudas, "LES3", 2021).

Similar sets are put into groups of bounded size, and each group is stored with the union of its tokens. A set's
overlap with that union bounds its overlap with every member, so a group is opened only for the sets whose bound
reaches the threshold. The bounds are not computed for all pairs: linked sets share one of their rarest tokens, so
the matrix's entries for those tokens name the groups that are worth a look.

A crowd of near copies fills many groups. Those of its sets that lie close to the crowd's common tokens are provably
all linked with each other, so their groups are never opened for one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import broadcast_if_small
from skyledger.llm.shingles import JaccardSimilarity
from skyledger.operators.joins import join_lookup
from skyledger.scratch import materialize

# A group holds about this many sets or tokens at most. Larger families of similar sets are dealt out by hash.
GROUP_SETS = 128
GROUP_TOKENS = 1 << 17

# Tokens of up to this many sets all count as rare, and keep their own order.
RARE = 16


def find_similarity_edges(
    sets: DataFrame, similarity: JaccardSimilarity, group_sets: int = GROUP_SETS
) -> DataFrame:
    """The links between stored rows of `set` (an id), `copies` and sorted `tokens`, without a row per pair.

    A set gets a row for each opened group in which it has partners, with the `links`, the sum of their copies, and a
    `root` that they connect it to. The roots connect exactly the sets that the links do.
    """
    probes = materialize(_find_shared_prefix_tokens(sets, similarity), "probes")
    cliques = materialize(
        _find_cliques(sets, probes.filter(F.col("holders") > group_sets), similarity),
        "cliques",
    )
    placement = broadcast_if_small(
        materialize(_assign_groups(probes, cliques, group_sets), "placement")
    )
    groups = materialize(_aggregate_group_tokens(sets.join(placement, "set")), "groups")
    within = groups.filter((F.size("members") > 1) & F.isnull("clique")).select(
        "members"
    )
    across = qualifying_queries(
        groups,
        _find_candidate_group_pairs(probes.join(placement, "set"), similarity),
        similarity,
    )

    def open_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            opened = zip(batch["queries"], batch["members"])
            found = [
                _compare_sets(queries.values, members.values, similarity.percent)
                for queries, members in opened
            ]
            yield pa.record_batch(
                list(np.hstack(found)), names=["set", "root", "links"]
            )

    tiles = across.unionByName(within, allowMissingColumns=True)
    return tiles.mapInArrow(open_groups, "set long, root long, links long").unionByName(
        _build_clique_edges(cliques)
    )


def qualifying_queries(
    groups: DataFrame, neighbours: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Per pair of a `group` and a `target`: the `queries` of the one whose bound admits the `members` of the other."""

    def qualifies(query: Column) -> Column:
        lacking = F.size(F.array_except(query["tokens"], F.col("union")))
        return lacking <= similarity.slack(F.size(query["tokens"]))

    neighbours = broadcast_if_small(neighbours)
    asking = groups.join(neighbours, "group").select(
        "target", F.col("members").alias("queries")
    )
    targets = groups.withColumnRenamed("group", "target").join(
        neighbours, "target", "left_semi"
    )
    # As a generator the bound is computed once, and not again for the filter.
    bounded = asking.join(targets, "target").select(
        F.explode(F.array(F.filter("queries", qualifies))), "members"
    )
    return bounded.toDF("queries", "members").filter(F.size("queries") > 0)


def _find_shared_prefix_tokens(
    sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Of each set's rarest tokens, one more than its slack, those that are also among another's, with `holders`."""
    postings = sets.select("set", F.explode("tokens").alias("token"))
    frequent = postings.groupBy("token").count().filter(F.col("count") > RARE)
    frequent = broadcast_if_small(materialize(frequent, "frequent"))
    ranked = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    tails = postings.join(frequent, "token").groupBy("set").agg(ranked.alias("tail"))
    tail = F.coalesce("tail", F.array())
    size = F.size("tokens")
    rarest = F.slice(
        F.concat(F.array_except("tokens", tail), tail), 1, similarity.slack(size) + 1
    )
    probes = sets.join(tails, "set", "left").select(
        "set", size.alias("size"), rarest.alias("rarest")
    )
    probes = materialize(probes, "rarest").select(
        "set", "size", F.explode("rarest").alias("token")
    )
    return join_lookup(
        probes,
        probes.groupBy("token")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1"),
        ["token"],
    )


def _find_cliques(
    sets: DataFrame, crowded_probes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """The `set` and `copies` of those in a `clique`, in which every set is linked with every other.

    A crowd's centre is the tokens of most of its sets, so it is at most twice their mean size. Two sets overlap in at
    least the centre less what each lacks of it, and their union is at most the centre and what each has besides. So
    all are linked that use up no more than half of what the threshold allows.
    """
    anchored = crowded_probes.groupBy("set").agg(_most_frequent_token().alias("anchor"))
    # A set that lacks the crowd's best known token follows the others that hold its own.
    leads = (
        crowded_probes.join(anchored, "set")
        .groupBy("token")
        .agg(F.max("anchor")["token"].alias("clique"))
    )
    crowds = materialize(
        join_lookup(anchored.select("set", "anchor.token"), leads, ["token"]).drop(
            "token"
        ),
        "crowds",
    )
    members = sets.join(broadcast_if_small(crowds), "set")
    votes = (
        members.select("clique", F.explode("tokens").alias("token"))
        .groupBy("clique", "token")
        .count()
    )
    majority = join_lookup(
        votes, crowds.groupBy("clique").agg(F.count("*").alias("sets")), ["clique"]
    )
    centres = (
        majority.filter("2 * count > sets")
        .groupBy("clique")
        .agg(F.collect_list("token").alias("centre"))
    )

    lacking = F.size(F.array_except("centre", "tokens"))
    besides = F.size(F.array_except("tokens", "centre"))
    is_close = 2 * (100.0 * lacking + similarity.percent * besides) <= (
        100.0 - similarity.percent
    ) * F.size("centre")
    return (
        join_lookup(members, centres, ["clique"])
        .filter(is_close)
        .select("set", "copies", "clique")
    )


def _build_clique_edges(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("clique").agg(
        F.min("set").alias("root"), F.sum("copies").alias("total")
    )
    return join_lookup(cliques, totals, ["clique"]).select(
        "set", "root", (F.col("total") - F.col("copies")).alias("links")
    )


def _assign_groups(probes: DataFrame, cliques: DataFrame, group_sets: int) -> DataFrame:
    """Each set's `group` and `clique`. Other sets gather at their most widely held probe, so it names few groups."""
    anchored = (
        probes.groupBy("set", "size")
        .agg(_most_frequent_token()["token"].alias("anchor"))
        .join(cliques, "set", "left")
    )
    anchored = materialize(
        anchored.withColumn("anchor", F.coalesce(F.bitwise_not("clique"), "anchor")),
        "anchors",
    )
    room_taken = F.greatest(F.col("size") / GROUP_TOKENS, F.lit(1 / group_sets))
    families = anchored.groupBy("anchor").agg(F.ceil(F.sum(room_taken)).alias("parts"))
    group = F.xxhash64("anchor", F.pmod(F.xxhash64("set"), F.col("parts")))
    return join_lookup(anchored, families, ["anchor"]).select(
        "set", group.alias("group"), "clique"
    )


def _most_frequent_token() -> Column:
    return F.max(F.struct("holders", "token"))


def _aggregate_group_tokens(placed: DataFrame) -> DataFrame:
    """The rows of the matrix: each `group` with its `members` and the `union` of their tokens."""
    groups = placed.groupBy("group", "clique").agg(
        F.collect_list(F.struct("set", "copies", "tokens")).alias("members")
    )
    return groups.withColumn("union", F.array_distinct(F.flatten("members.tokens")))


def _find_candidate_group_pairs(
    placed_probes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Each pair of a `group` and a `target`, once, in which sets of sizes that allow a link may share a probe.

    All groups of a clique enter the join as one unit, so that their pairs are not even listed.
    """
    placed = placed_probes.withColumn("unit", F.coalesce("clique", "group"))
    smallest_partner = F.min("size") - similarity.slack(F.min("size"))
    entries = placed.groupBy("token", "unit").agg(
        smallest_partner.alias("needs"), F.max("size").alias("most")
    )
    pairs = (
        entries.join(
            entries.toDF("token", "other", "other_needs", "other_most"), "token"
        )
        .filter("unit < other AND needs <= other_most AND other_needs <= most")
        .select(F.col("unit").alias("group"), F.col("other").alias("target"))
        .distinct()
    )
    parts = placed.filter(F.isnotnull("clique")).select("clique", "group").distinct()
    for end in ("group", "target"):
        pairs = (
            pairs.join(parts.toDF(end, "part"), end, "left")
            .withColumn(end, F.coalesce("part", end))
            .drop("part")
        )
    return materialize(pairs, "neighbours")


def _compare_sets(
    queries: pa.Array | None, members: pa.Array, percent: int
) -> np.ndarray:
    """The sets, roots and links among queries and members, or among the members alone, by one matrix product."""
    sets = members if queries is None else pa.concat_arrays([queries, members])
    ids = sets.field("set").to_numpy()
    sizes = sets.field("tokens").value_lengths().to_numpy()
    _, token, holders = np.unique(
        sets.field("tokens").flatten().to_numpy(),
        return_inverse=True,
        return_counts=True,
    )
    shared = holders[token] > 1
    column = np.cumsum(holders > 1)
    incidence = np.zeros((len(sets), column[-1]))
    incidence[
        np.repeat(np.arange(len(sets)), sizes)[shared], column[token[shared]] - 1
    ] = 1

    asking, asked = (
        (slice(None), slice(None))
        if queries is None
        else (slice(len(queries)), slice(len(queries), None))
    )
    overlap = incidence[asking] @ incidence[asked].T
    linked = np.zeros((len(sets), len(sets)), bool)
    linked[asking, asked] = 100 * overlap >= percent * (
        sizes[asking, None] + sizes[asked] - overlap
    )
    linked |= linked.T
    np.fill_diagonal(linked, False)

    roots = ids
    while (
        roots != (lowest := np.where(linked, roots, roots[:, None]).min(axis=1))
    ).any():
        roots = lowest
    return np.stack([ids, roots, linked @ sets.field("copies").to_numpy()])[
        :, linked.any(axis=1)
    ]
