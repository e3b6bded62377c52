"""Check whether two groups of sites are within a given distance, without an all-pairs comparison.

A cell pair is accepted using one representative site per cell, or pruned using the cells' bounding boxes. Only
unresolved pairs are split into smaller cells, and groups already known to be within range are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import AXES, arc_to_chord
from skyledger.operators.grid import DISTANCE_TOLERANCE_M, grid_cell_hash, site_distance
from skyledger.operators.grouping import union_all
from skyledger.operators.joins import join_lookup, semi_join, anti_join
from skyledger.scratch import materialize

# Cells with at most this many sites are split into individual sites.
_SMALL_CELL_THRESHOLD = 12


def filter_pairs_within_radius(
    sites: DataFrame, candidates: DataFrame, radius_m: float
) -> DataFrame:
    """Return the candidate node pairs that have sites within the radius. The result may contain duplicates.

    `candidates` must have distinct (`a`, `b`) rows, and `sites` distinct (`node`, `site`) rows.
    """
    return union_all(
        pairs.filter("is_near").select("a", "b")
        for pairs in iter_cell_comparisons(sites, candidates, radius_m)
    )


def iter_cell_comparisons(
    sites: DataFrame, candidates: DataFrame, radius_m: float
) -> Iterator[DataFrame]:
    """Yield the cell pairs compared at each level, flagged `is_near` (within range) and `is_open` (can be refined)."""
    sites = sites.select(
        F.lit(0).alias("parent"), F.xxhash64("node").alias("cell"), "site"
    )
    pairs = candidates.select(
        "a", "b", *(F.xxhash64(side).alias(f"{side}_key") for side in "ab")
    )
    cell_size, join_key = radius_m / 2, "cell"
    while True:
        cells = materialize(_aggregate_cells(sites), "cells")
        comparisons = materialize(
            _compare_cell_pairs(pairs, cells, join_key, radius_m), "cell-pairs"
        )
        yield comparisons
        pairs = anti_join(
            comparisons.filter("is_open"),
            comparisons.filter("is_near").select("a", "b"),
        )
        if pairs.isEmpty():
            return
        unresolved_keys = pairs.select(
            F.explode(F.array("a_key", "b_key")).alias("cell")
        )
        unresolved_cells = semi_join(cells.select("cell", "size"), unresolved_keys)
        cell_size, join_key = cell_size / 2, "parent"
        is_final_split = (F.col("size") <= _SMALL_CELL_THRESHOLD) | F.lit(
            cell_size < DISTANCE_TOLERANCE_M
        )
        child_key = F.when(is_final_split, F.xxhash64("site")).otherwise(
            grid_cell_hash(F.col("site"), cell_size)
        )
        child_sites = join_lookup(sites, unresolved_cells, ["cell"]).select(
            "cell", F.xxhash64("cell", child_key), "site"
        )
        sites = materialize(child_sites.toDF("parent", "cell", "site"), "sites")


def _aggregate_cells(sites: DataFrame) -> DataFrame:
    bbox_min, bbox_max = (
        F.struct(*(agg_fn(f"site.{axis}").alias(axis) for axis in AXES))
        for agg_fn in (F.min, F.max)
    )
    return sites.groupBy("parent", "cell").agg(
        F.count("*").alias("size"),
        F.min("site").alias("site"),
        bbox_min.alias("low"),
        bbox_max.alias("high"),
    )


def _compare_cell_pairs(
    pairs: DataFrame, cells: DataFrame, join_key: str, radius_m: float
) -> DataFrame:
    """Join cells to both sides of each pair on `join_key` and compare their representative sites and bounding boxes."""
    for side in "ab":
        keyed_cells = cells.select(
            F.col(join_key).alias(f"{side}_key"), F.struct("*").alias(f"{side}_cell")
        )
        pairs = pairs.join(keyed_cells, f"{side}_key")
    a, b = F.col("a_cell"), F.col("b_cell")
    gaps = (
        F.greatest(
            a["low"][axis] - b["high"][axis],
            b["low"][axis] - a["high"][axis],
            F.lit(0.0),
        )
        for axis in AXES
    )
    bboxes_in_range = (
        F.sqrt(sum(gap * gap for gap in gaps))
        <= arc_to_chord(radius_m) + DISTANCE_TOLERANCE_M
    )
    return pairs.select(
        "a",
        "b",
        a["cell"].alias("a_key"),
        b["cell"].alias("b_key"),
        (site_distance(a["site"], b["site"]) <= radius_m).alias("is_near"),
        (bboxes_in_range & (a["size"] + b["size"] > 2)).alias("is_open"),
    )
