"""Refresh derived tables incrementally, recomputing only what changed.

After the initial full refresh, every write to an input records the cities and dates of its inserted and deleted rows
in a small change-tracking table. Those keys are recomputed from all their rows, so the result matches a full refresh.
The keys are cleared last, so a rerun completes an interrupted refresh. A refresh must not overlap writes to its inputs.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import bitsets
from skyledger.functions.times import to_epoch_days
from skyledger.lake import Lake, Table, TableSpec, WriteResult, tables
from skyledger.operators.grouping import union_all
from skyledger.operators.joins import hint_hash_join, join_lookup, semi_join
from skyledger.operators.quality import faulty_hours
from skyledger.parallel import run_concurrently
from skyledger.plans.derived import GOLD, SILVER, Derivation
from skyledger.scratch import materialize

# Maximum number of date and city range predicates pushed down to a scan. Together they cover all stale days.
_SCAN_RANGES = 32


def refresh_layers_incrementally(lake: Lake) -> list[WriteResult]:
    """Incrementally refresh all outputs of `refresh_silver` and `refresh_gold`. Returns the silver and gold writes."""
    rollup_jobs = [partial(catch_up, lake, derivation) for derivation in SILVER]
    quarantine_jobs = [
        partial(_refresh_quarantine_incrementally, lake, spec)
        for spec in tables.HOURLY_BRONZE
    ]
    return [
        *run_concurrently(lake.spark, [*rollup_jobs, *quarantine_jobs])[
            : len(rollup_jobs)
        ],
        catch_up(lake, GOLD),
    ]


def catch_up(lake: Lake, derivation: Derivation) -> WriteResult:
    """Upsert the rows affected by input changes since the last call. The first call runs a full refresh."""
    target = lake.table(derivation.target)
    sources = [lake.open(derivation.source_layer, name) for name in derivation.inputs]
    with _consume_pending_keys(sources, target) as stale_keys:
        if stale_keys is None:
            inputs = [source.read() for source in sources]
        elif derivation.by_day:
            inputs = _read_rows_for_days(
                sources, stale_keys.select("date", "city").dropna()
            )
        else:
            inputs = [
                semi_join(
                    source.read(stale_keys.select("city")), stale_keys.select("city")
                )
                for source in sources
            ]
        return target.upsert(derivation.transform(*inputs))


def _refresh_quarantine_incrementally(lake: Lake, spec: TableSpec) -> WriteResult:
    bronze = lake.table(spec)
    quarantine = lake.table(tables.UNPLACED_HOURS[spec.name])
    with _consume_pending_keys([bronze], quarantine) as stale_keys:
        if stale_keys is None:
            return quarantine.overwrite(faulty_hours(bronze.read(), check_values=False))
        snapshots = stale_keys.drop("date").distinct()
        return quarantine.delete(
            snapshots, faulty_hours(bronze.read_matching(snapshots), check_values=False)
        )


@contextmanager
def _consume_pending_keys(
    sources: list[Table], target: Table
) -> Iterator[DataFrame | None]:
    """Yield the target's unprocessed keys, or `None` on the first run, and clear them if the block succeeds."""
    tracking_tables = [
        source.stale_keys_for(f"{target.spec.layer}_{target.spec.name}")
        for source in sources
    ]
    stale_keys = union_all(table.read_or_empty() for table in tracking_tables)
    yield (
        stale_keys
        if all(table.exists() for table in (target, *tracking_tables))
        else None
    )
    for table in tracking_tables:
        table.overwrite(stale_keys.limit(0))


def _read_rows_for_days(sources: list[Table], day_keys: DataFrame) -> list[DataFrame]:
    """Read the rows for the given dates and cities, pushing down monthly range predicates for file skipping.

    Dates are joined as bitmaps of 64 days per row, which keeps the number of join keys small and avoids a sort.
    """
    bounds = (
        F.min("date"),
        F.concat(F.max("date"), F.lit("T23:59")),
        F.min("city"),
        F.max("city"),
    )
    month_bounds = sorted(
        row[1:]
        for row in day_keys.groupBy(F.substring("date", 1, 7)).agg(*bounds).collect()
    )
    ranges = [
        tuple(zip(*batch))
        for batch in batched(
            month_bounds, math.ceil(len(month_bounds) / _SCAN_RANGES) or 1
        )
    ]
    day = _parse_day_number(F.col("date"))
    bitmaps = day_keys.groupBy("city", bitsets.bitmap_bucket(day).alias("_block")).agg(
        bitsets.bitmap_agg(day).alias("_days")
    )
    bitmap_lookup = hint_hash_join(materialize(bitmaps, "stale-days"))

    def filter_to_days(df: DataFrame) -> DataFrame:
        time_col = F.col("date" if "date" in df.columns else "time")
        range_predicates = (
            time_col.between(min(starts), max(ends))
            & F.col("city").between(min(min_cities), max(max_cities))
            for starts, ends, min_cities, max_cities in ranges
        )
        in_range = df.filter(reduce(operator.or_, range_predicates, F.lit(False)))
        keyed = in_range.withColumn("_day", _parse_day_number(time_col)).withColumn(
            "_block", bitsets.bitmap_bucket(F.col("_day"))
        )
        joined = join_lookup(keyed, bitmap_lookup, ["city", "_block"])
        return joined.filter(bitsets.holds(F.col("_days"), F.col("_day"))).select(
            *df.columns
        )

    return [filter_to_days(source.read(day_keys.select("city"))) for source in sources]


def _parse_day_number(time_col: Column) -> Column:
    """Parse a string's date prefix into epoch days. Unparseable values map to 0, so they are recomputed together."""
    return F.coalesce(
        to_epoch_days(F.substring(time_col, 1, 10).try_cast("date")), F.lit(0)
    )
