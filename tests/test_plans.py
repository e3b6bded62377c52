"""Tests for physical plan properties that determine query performance at scale."""

from __future__ import annotations

import re
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skyledger.lake import tables
from skyledger.queries import audits, daily, hourly
from skyledger.queries.index import all_queries
from skyledger.schemas import HOURLY_WEATHER
from skyledger.scratch import CHECKPOINT_SETTING, materialize, get_shared_dir
from skyledger.sources.datasets import read_dataset
from skyledger.sources.feeds import STANDARD_FEEDS
from skyledger.sources.payloads import check_responses, get_latest_responses
from tests.support.rows import make_df, make_hourly_row

ANALYTICS_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ in (daily.__name__, hourly.__name__, audits.__name__)
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", ANALYTICS_QUERIES)
def test_analytics_avoid_python_udfs_and_use_equi_joins(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(ANALYTICS_QUERIES[query](spark, sample_dir))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )


# Exclude describe_measures: its plan scans a materialized intermediate result rather than raw rows.
@pytest.mark.parametrize(
    "query", sorted(ANALYTICS_QUERIES.keys() - {"describe_measures"})
)
def test_raw_rows_are_aggregated_before_any_sort_or_shuffle(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(ANALYTICS_QUERIES[query](spark, sample_dir), "simple")
    operators = re.findall(r"\b(\w+Aggregate|Sort|Exchange|FileScan)\b", plan)
    scan_consumers = {
        downstream
        for downstream, upstream in pairwise(operators)
        if upstream == "FileScan"
    }
    assert scan_consumers and scan_consumers.isdisjoint({"Sort", "Exchange"})


def test_daily_rollup_uses_one_shuffle_between_two_hash_aggregations(
    spark, sample_dir, plan_of
):
    plan = plan_of(daily.weather_summary(spark, sample_dir), "simple")
    assert re.findall(r"\w+Aggregate|Exchange", plan) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


@pytest.mark.parametrize(
    "query", [hourly.rain_events, hourly.stuck_sensor_runs, hourly.rolling_air_quality]
)
def test_series_is_aggregated_before_partitioning_by_city(
    spark, sample_dir, plan_of, query
):
    last_shuffle_keys, first_shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)",
        plan_of(query(spark, sample_dir), "simple"),
    )
    assert re.findall(r"(\w+)#", first_shuffle_keys) == ["city", "block", "retrieved"]
    assert re.findall(r"(\w+)#", last_shuffle_keys) == ["city"]


def test_scan_prunes_unused_columns(spark, sample_dir, plan_of):
    (read_schema,) = re.findall(
        "ReadSchema: struct<(.*)>", plan_of(hourly.rain_events(spark, sample_dir))
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "time",
        "precipitation",
        "date_retrieved",
        "city",
    ]


def test_city_filter_is_pushed_down_through_rollup(spark, sample_dir, plan_of):
    assert "EqualTo(city,rosario)" in plan_of(
        daily.morning_profile(spark, sample_dir, "rosario")
    )


def test_date_filter_prunes_bronze_partitions(spark, lake, plan_of):
    lake.table(tables.FORECAST).append(
        make_df(spark, [make_hourly_row(0)], HOURLY_WEATHER)
    )
    plan = plan_of(
        lake.read("bronze", "forecast").where(F.col("date_retrieved") == "2025-12-01")
    )
    assert re.search(r"PartitionFilters: \[.*date_retrieved.*2025-12-01", plan)


def test_response_body_is_parsed_once_per_feed(spark, sample_dir, plan_of):
    plan = plan_of(
        check_responses(read_dataset(spark, sample_dir, "responses"), STANDARD_FEEDS)
    )
    assert plan.count("from_json(") == len(STANDARD_FEEDS)


@pytest.mark.parametrize("feed", STANDARD_FEEDS, ids=lambda feed: feed.name)
def test_payload_is_not_copied_to_exploded_rows(spark, sample_dir, plan_of, feed):
    responses_df = get_latest_responses(
        check_responses(read_dataset(spark, sample_dir, "responses"), [feed]), feed
    )
    plan = plan_of(feed.to_rows(responses_df), "simple")
    (passthrough_columns,) = re.findall(r"Generate .*\), \[(.*?)\], false", plan)
    assert "payload" not in passthrough_columns


def test_materialize_writes_to_session_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialize(spark.range(3), "ids").inputFiles()
    )


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
