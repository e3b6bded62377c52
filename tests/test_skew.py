"""Tests that a skewed join key is split across tasks when neither side can be broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger.operators.joins import join_lookup, semi_join, anti_join
from skyledger.operators.selection import select_cities
from tests.support.compare import collect_sorted
from tests.support.rows import make_df

ROW_COUNT = 60_000


@pytest.fixture(scope="module")
def crowded(spark):
    """Return a skewed DataFrame (half its rows in city 0) in a session with broadcasts off and AQE thresholds scaled to match."""
    session = spark.newSession()
    for config_key, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.advisoryPartitionSizeInBytes": "16k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "adaptive.skewJoin.skewedPartitionFactor": "3",
    }.items():
        session.conf.set(f"spark.sql.{config_key}", value)
    city = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000).cast("string")
    return session.range(ROW_COUNT, numPartitions=8).select(
        F.xxhash64("id").alias("value"), city.alias("city")
    )


def with_city_maximum(rows):
    return join_lookup(
        rows, rows.groupBy("city").agg(F.max("value").alias("highest")), ["city"]
    )


JOINS = {
    "an aggregate joined back": with_city_maximum,
    "a table of cities": lambda rows: select_cities(rows, rows),
    "all but some cities": lambda rows: anti_join(
        rows, rows.select(F.concat("city", F.lit("x")).alias("city"))
    ),
}


@pytest.mark.parametrize("join", JOINS)
def test_skew_join_applies_between_aggregations_on_join_key(crowded, capsys, join):
    totals_df = (
        JOINS[join](crowded)
        .groupBy("city")
        .agg(F.count("*").alias("rows"), F.min("value"))
    )
    assert sum(row.rows for row in totals_df.collect()) == ROW_COUNT
    totals_df.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out


def test_null_keys_do_not_match_and_duplicate_keys_do_not_fan_out(spark):
    df = make_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (3, None)], "value int, city string"
    )
    keys_df = make_df(spark, [("a",), ("a",), (None,)], "city string")
    assert collect_sorted(semi_join(df, keys_df)) == [(1, "a"), (1, "a")]
    assert collect_sorted(anti_join(df, keys_df)) == [(2, "b"), (3, None)]
    lookup_df = make_df(spark, [("a", 7)], "city string, size int")
    assert collect_sorted(join_lookup(df, lookup_df, ["city"], "left")) == [
        (1, "a", 7),
        (1, "a", 7),
        (2, "b", None),
        (3, None, None),
    ]
