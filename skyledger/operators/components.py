"""Connected components by iterative graph contraction."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CHUNK = 1_000_000


def assign_connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Add a `component` ID for each `node`, shared by all nodes connected through `edges`.

    `edges` has the string columns `a` and `b`. In each iteration, every task merges the nodes connected by its
    local edges, a shuffle reconciles the results, and the edges are remapped to the merged nodes. Nodes are
    ranked by a reseeded hash each iteration, so even a long chain shrinks by a constant factor. The edges of a
    high-degree node stay distributed across tasks, and each task holds only one chunk of about `edges_per_chunk`
    edges at a time.
    """
    root_mappings = []
    edges = materialize(
        edges.filter(F.col("a") != F.col("b")).select("a", "b").distinct(), "links"
    )
    while not edges.isEmpty():
        root_mapping = materialize(
            _merge_local_components(edges, len(root_mappings), edges_per_chunk),
            "merged",
        )
        root_mappings.append(root_mapping)
        contracted = _replace_with_roots(
            _replace_with_roots(edges, "a", root_mapping), "b", root_mapping
        ).filter(F.col("a") != F.col("b"))
        edges = materialize(
            contracted.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct(),
            "links",
        )
    labelled = nodes.withColumn("component", F.col("node"))
    if not root_mappings:
        return labelled
    final_mapping = root_mappings.pop()
    while root_mappings:
        final_mapping = _replace_with_roots(root_mappings.pop(), "root", final_mapping)
    return _replace_with_roots(labelled, "component", final_mapping)


def _merge_local_components(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Map each edge endpoint (`member`) to a `root`: the lowest-ranked node that any task connects it to."""

    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches, edges_per_chunk):
            yield _label_batch_components(chunk)

    ranked = edges.withColumns(
        {f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(seed)) for endpoint in "ab"}
    )
    local_roots = ranked.mapInArrow(
        label_chunks, "member string, root string, rank long"
    )
    return local_roots.groupBy("member").agg(
        F.min(F.struct("rank", "root"))["root"].alias("root")
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            buffer.append(batch.slice(start, chunk_size))
            num_rows += buffer[-1].num_rows
            if num_rows >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer, num_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _label_batch_components(edges: pa.Table) -> pa.RecordBatch:
    encoded = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    endpoints = encoded.indices.to_numpy()
    ranks = np.empty(len(encoded.dictionary), np.int64)
    ranks[endpoints] = np.concatenate(
        [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    a, b = np.argsort(rank_order)[endpoints].reshape(2, -1)

    root = np.arange(len(ranks))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]

    node_ids = encoded.dictionary.take(rank_order)
    return pa.record_batch(
        {
            "member": node_ids,
            "root": node_ids.take(root),
            "rank": ranks[rank_order][root],
        }
    )


def _replace_with_roots(
    df: DataFrame, column: str, root_mapping: DataFrame
) -> DataFrame:
    """Replace each node ID in `column` with its root, leaving unmapped IDs unchanged."""
    roots = root_mapping.select(
        F.col("member").alias("_member"), F.col("root").alias("_root")
    )
    joined = df.join(roots, F.col(column) == F.col("_member"), "left")
    return joined.withColumn(column, F.coalesce("_root", column)).drop(
        "_member", "_root"
    )
