"""Tests for the accuracy of approximate statistics and for exact statistics across many partitions."""

from __future__ import annotations

from itertools import zip_longest

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.operators.grouping import with_global_offset
from skyledger.operators.profiling import describe
from skyledger.queries import audits
from skyledger.queries.common_sql import (
    HOURLY_TABLES,
    valid_time_rows,
    union,
    plausible_or_null,
)
from tests.support.compare import run_sql, collect_sorted
from tests.support.rows import NAN, make_df


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_partitions(spark):
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


def sorted_values(data_dir: str, table: str, key: str) -> dict[tuple, np.ndarray]:
    """Return the sorted valid values for each measure and key."""
    statement = union(
        f"""SELECT '{measure}' AS measure, {key} AS key, list({measure}) AS found FROM {table}
            WHERE {plausible_or_null(measure)} IS NOT NULL GROUP BY {key}"""
        for measure in HOURLY_TABLES[table]
    )
    return {
        (row["measure"], row["key"]): np.sort(row["found"])
        for row in run_sql(statement, data_dir).to_pylist()
    }


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    exact = sorted_values(data_dir, "air_quality", "city")
    result = audits.approx_pollutant_quantiles(spark, data_dir).collect()
    assert sorted((row.measure, row.city) for row in result) == sorted(exact)
    for row in result:
        values = exact[row.measure, row.city]
        assert (row.value_count, row.max_value) == (len(values), values[-1])
        assert row.p50 <= row.p95 <= row.p99
        for quantile, estimate in [(0.5, row.p50), (0.95, row.p95), (0.99, row.p99)]:
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.005
            assert (values <= estimate).mean() >= quantile - 0.005


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    statement = union(
        f"""SELECT '{table}', period, count(*), count(DISTINCT city), count(DISTINCT (city, time))
            FROM (SELECT *, unnest([date_retrieved, date_retrieved[:7], 'all']) AS period FROM {valid_time_rows(table)})
            GROUP BY period"""
        for table in HOURLY_TABLES
    )
    exact = sorted(
        tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()
    )
    for actual, expected in zip(
        collect_sorted(audits.approx_distinct_coverage(spark, data_dir)),
        exact,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def test_drift_is_close_to_exact_ks_statistic(spark, data_dir):
    expected = []
    for table in sorted(HOURLY_TABLES):
        daily_values = sorted(sorted_values(data_dir, table, "date_retrieved").items())
        for ((previous_measure, previous_day), previous_values), (
            (measure, day),
            current_values,
        ) in zip(daily_values, daily_values[1:], strict=False):
            if measure == previous_measure:
                cdfs = [
                    np.searchsorted(
                        values, np.union1d(previous_values, current_values), "right"
                    )
                    / len(values)
                    for values in (previous_values, current_values)
                ]
                drift = pytest.approx(np.abs(cdfs[0] - cdfs[1]).max(), abs=0.01)
                expected.append(
                    (
                        table,
                        measure,
                        day,
                        previous_day,
                        len(current_values),
                        len(previous_values),
                        drift,
                    )
                )
    assert (
        collect_sorted(audits.measure_distribution_drift(spark, data_dir)) == expected
    )


def test_global_offsets_accumulate_across_range_partitions(spark, many_partitions):
    weighted_df = spark.range(500).withColumn("weight", F.col("id") % 3)
    offsets = collect_sorted(
        with_global_offset(weighted_df, [F.desc("id")], "weight"), "id", "rows_before"
    )
    assert offsets == [
        (row_id, sum(higher_id % 3 for higher_id in range(row_id + 1, 500)))
        for row_id in range(500)
    ]


def test_quartiles_are_exact_with_ties_and_few_values(spark, many_partitions):
    large_sample = [
        *np.random.default_rng(5).normal(1e6, 1, 401).tolist(),
        *[1e6] * 203,
    ]
    samples = {
        "many": [*large_sample, None, NAN],
        "none": [None],
        "one": [4.0],
        "two": [1.0, 2.0],
    }
    df = make_df(
        spark,
        zip_longest(*samples.values()),
        ", ".join(f"{name} double" for name in samples),
    )
    large_sample_stats, *small_sample_stats = collect_sorted(
        describe(df, list(samples))
    )
    quartiles = np.percentile(large_sample, [0, 25, 50, 75, 100])
    assert large_sample_stats[1:] == pytest.approx(
        (604, np.mean(large_sample), np.std(large_sample, ddof=1), *quartiles),
        rel=1e-12,
    )
    assert small_sample_stats == [
        ("none", 0, *[None] * 7),
        ("one", 1, 4.0, None, *[4.0] * 5),
        ("two", 2, 1.5, pytest.approx(0.5**0.5), 1.0, 1.25, 1.5, 1.75, 2.0),
    ]
