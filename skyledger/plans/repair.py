"""Audit silver and gold against bronze, and repair any differences.

Upserts never delete rows, so replacing or renaming a day's raw rows can leave orphaned rows in the derived tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.lake import Lake
from skyledger.operators.changes import audit_rows
from skyledger.operators.grouping import union_with_label
from skyledger.parallel import run_concurrently
from skyledger.plans.derived import GOLD, SILVER, Derivation
from skyledger.scratch import materialize

# A day's coordinates come from an arbitrary input row, so they may differ between two correct roll-ups.
_DIFF_EXCLUDED_COLUMNS = ("latitude", "longitude")


def repair_layers(lake: Lake, dry_run: bool = False) -> DataFrame:
    """Repair the four silver tables and gold to match a full rebuild, changing only the rows that differ.

    Returns the `table_name`, `city`, `period` and `finding` (`missing`, `orphaned` or `stale`) of each such row.
    Expected rows are derived from bronze, so a rerun completes an interrupted run. `dry_run` audits without repairing.
    """

    def compute_expected_rows(derivation: Derivation) -> DataFrame:
        return materialize(
            derivation.transform(
                *(lake.read("bronze", name) for name in derivation.inputs)
            ),
            "due",
        )

    def repair_table(derivation: Derivation) -> DataFrame:
        table = lake.table(derivation.target)
        key = derivation.target.key
        findings = materialize(
            audit_rows(
                table.read_or_empty(),
                expected[table.spec.name],
                key,
                _DIFF_EXCLUDED_COLUMNS,
            ),
            "findings",
        )
        if not dry_run:
            keys_to_delete = findings.filter(F.col("finding") != "missing").select(*key)
            table.delete(
                keys_to_delete,
                then_insert=findings.filter(F.isnotnull("due")).select("due.*"),
            )
        period = F.col("date") if "date" in key else F.format_string("%02d", "hour")
        return findings.select("city", period.alias("period"), "finding")

    rollups = run_concurrently(
        lake.spark,
        [partial(compute_expected_rows, derivation) for derivation in SILVER],
    )
    expected = {
        derivation.target.name: df
        for derivation, df in zip(SILVER, rollups, strict=True)
    }
    expected[GOLD.target.name] = GOLD.transform(
        *(expected[name] for name in GOLD.inputs)
    )
    findings = run_concurrently(
        lake.spark,
        [partial(repair_table, derivation) for derivation in (*SILVER, GOLD)],
    )
    return union_with_label(dict(zip(expected, findings, strict=True)), "table_name")
