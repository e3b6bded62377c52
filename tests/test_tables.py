"""Tests for table write modes and the guarantees that hold when a write fails."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.files import HadoopFileSystem
from skyledger.lake import TableSpec, by_bucket, by_day
from skyledger.lake.versions import VersionLog
from skyledger.schemas import HOURLY_AIR, INT, TEXT, columns
from tests.support.compare import collect_sorted
from tests.support.rows import make_df, write_parquet

SCHEMA = columns(date=TEXT, city=TEXT, value=INT)
INITIAL_ROWS = [("d1", "a", 1), ("d1", "b", 3), ("d2", "a", 2)]
PARTITION_LAYOUTS = {
    "flat": [],
    "by city": ["city"],
    "by day and bucket": [by_day("date"), by_bucket("city", 2)],
}


@pytest.fixture
def batch(spark):
    return lambda *rows: make_df(spark, rows, SCHEMA)


def make_table(lake, partition_by):
    return lake.table(
        TableSpec("silver", "example", SCHEMA, ["date", "city"], partition_by)
    )


@pytest.fixture
def table(lake, batch):
    return make_table(lake, ["city"]).append(batch(*INITIAL_ROWS)).table


@pytest.fixture(params=PARTITION_LAYOUTS)
def any_table(request, lake, batch):
    return (
        make_table(lake, PARTITION_LAYOUTS[request.param])
        .append(batch(*INITIAL_ROWS))
        .table
    )


def test_upsert_updates_and_inserts_idempotently(any_table, batch):
    for _ in range(2):
        any_table.upsert(batch(("d2", "a", None), ("d3", "a", 30), (None, "a", 5)))
        expected = [
            (None, "a", 5),
            ("d1", "a", 1),
            ("d1", "b", 3),
            ("d2", "a", None),
            ("d3", "a", 30),
        ]
        assert collect_sorted(any_table.read()) == expected


def test_replace_removes_matching_rows_across_partitions(any_table, batch):
    any_table.replace(batch(("d1", "a", 9), ("d1", "a", 9)), ["date"])
    assert collect_sorted(any_table.read()) == [
        ("d1", "a", 9),
        ("d1", "a", 9),
        ("d2", "a", 2),
    ]
    any_table.replace(batch(("d3", "a", 7)), ["city"])
    assert collect_sorted(any_table.read()) == [("d3", "a", 7)]


def test_insert_new_skips_existing_keys_without_rewriting_files(any_table, batch):
    original_files = set(any_table.read().inputFiles())
    for _ in range(2):
        any_table.insert_new(batch(("d1", "a", 9), ("d3", "a", 4)))
    assert collect_sorted(any_table.read()) == [*INITIAL_ROWS, ("d3", "a", 4)]
    assert original_files < set(any_table.read().inputFiles())
    assert any_table.current().number == 2


def test_empty_batch_is_noop(any_table, batch):
    any_table.insert_new(batch())
    any_table.overwrite_partitions(batch())
    any_table.upsert(batch())
    any_table.replace(batch(), ["city"])
    any_table.delete(batch().select("city"))
    assert any_table.current().number == 1


def test_upsert_with_custom_merge_condition(table, batch):
    table.upsert(
        batch(("d1", "B", 30)),
        condition="tgt.date = src.date AND tgt.city = lower(src.city)",
    )
    assert collect_sorted(table.read()) == [
        ("d1", "B", 30),
        ("d1", "a", 1),
        ("d2", "a", 2),
    ]


@pytest.mark.parametrize("on", [["town"], ["date", "city", "value"], [], "city"])
def test_replace_rejects_invalid_snapshot_columns(table, batch, on):
    with pytest.raises(ValueError):
        table.replace(batch(("d1", "a", 9)), on)


def test_upsert_rejects_schema_mismatch(table, batch):
    df = batch(("d1", "a", 9))
    for invalid_df in (
        df.drop("city"),
        df.withColumn("more", F.lit(1)),
        df.withColumn("value", F.lit("9")),
    ):
        with pytest.raises(ValueError, match="differ"):
            table.upsert(invalid_df)


def test_changing_partitioning_requires_overwrite(lake, batch):
    original_table = (
        make_table(lake, [by_bucket("city", 2)]).append(batch(*INITIAL_ROWS)).table
    )
    rebucketed_table = make_table(lake, [by_bucket("city", 3)])
    for operation in (
        rebucketed_table.read,
        lambda: rebucketed_table.upsert(batch(("d1", "a", 9))),
    ):
        with pytest.raises(ValueError, match="is partitioned by"):
            operation()
    rebucketed_table.overwrite(original_table.read())
    assert collect_sorted(rebucketed_table.read()) == INITIAL_ROWS


def test_failed_write_raises_and_preserves_existing_rows(table, batch):
    error_expr = F.raise_error("disk on fire")
    with pytest.raises(PySparkException, match="disk on fire"):
        table.upsert(
            batch(("d1", "a", 9))
            .repartition(2)
            .withColumn("value", error_expr.cast("int"))
        )
    with pytest.raises(PySparkException, match="disk on fire"):
        table.upsert(
            batch(("d1", "a", 9)),
            condition=F.expr("tgt.city = src.city") & error_expr.cast("boolean"),
        )
    assert collect_sorted(table.read()) == INITIAL_ROWS


def test_partitions_without_matches_are_not_rewritten(table, batch):
    city_b_files = {
        path for path in table.read().inputFiles() if "city_value=b" in path
    }
    table.upsert(batch(("d1", "a", 9), ("d2", "b", 4)))
    table.update({"value": F.when(F.col("city") == "a", 0).otherwise(F.col("value"))})
    assert city_b_files and city_b_files <= set(table.read().inputFiles())
    assert collect_sorted(table.read(), "value") == [(0,), (0,), (3,), (4,)]


def test_previous_version_stays_readable_after_overwrite(table, batch):
    previous_df = table.read()
    write_result = table.overwrite(batch(("d5", "c", 5)))
    assert (
        collect_sorted(previous_df)
        == collect_sorted(write_result.rows_before())
        == INITIAL_ROWS
    )
    assert (
        collect_sorted(table.read())
        == collect_sorted(write_result.rows_written())
        == [("d5", "c", 5)]
    )


def test_version_log_finds_latest_version_and_rejects_conflicting_commit(
    spark, tmp_path
):
    version_log = VersionLog(HadoopFileSystem(spark, str(tmp_path)), str(tmp_path))
    for version_number in range(20):
        latest_version = version_log.newest()
        assert latest_version.number == version_number
        version_log.publish(latest_version)
    with pytest.raises(FileExistsError):
        version_log.publish(latest_version)


def test_unused_folders_lists_superseded_data(spark, table, batch):
    assert table.unused_folders() == []
    table.replace(batch(("d5", "a", 5)), ["city"])
    (unused_folder,) = table.unused_folders()
    assert collect_sorted(spark.read.parquet(unused_folder)) == [
        ("d1", "a", 1),
        ("d2", "a", 2),
    ]


def test_arbitrary_string_partition_values_round_trip(lake, batch):
    cities = [
        "",
        " ",
        "a",
        "A",
        "a ",
        "l'été",
        "../up",
        "a=b%20",
        "007",
        "x" * 400,
        None,
    ]
    table = make_table(lake, ["city"])
    table.replace(batch(*(("d1", city, 1) for city in cities)), ["city"])
    table.replace(batch(("d1", "a", 2), ("d1", "", 2)), ["city"])
    assert dict(collect_sorted(table.read(), "city", "value")) == dict.fromkeys(
        cities, 1
    ) | {"a": 2, "": 2}


@pytest.fixture
def extract(tmp_path):
    write_parquet(
        tmp_path / "extract.parquet",
        [*INITIAL_ROWS, (None, "b", 0), (None, "c", 0)],
        SCHEMA,
    )
    return tmp_path / "extract.parquet"


@pytest.mark.parametrize("layout", [*PARTITION_LAYOUTS.values(), [by_day("date")]])
def test_attached_data_is_read_in_place_and_never_modified(
    lake, batch, extract, layout
):
    original_bytes = extract.read_bytes()
    table = make_table(lake, layout).attach(str(extract))
    table.append(batch(("d3", "b", 4)))
    table.upsert(batch(("d2", "a", 20)))
    table.replace(batch(("d4", "b", 5)), ["city"])
    assert collect_sorted(table.read()) == [
        (None, "c", 0),
        ("d1", "a", 1),
        ("d2", "a", 20),
        ("d4", "b", 5),
    ]
    assert extract.read_bytes() == original_bytes
    with pytest.raises(FileExistsError):
        table.attach(str(extract))


def test_partition_overwrite_preserves_other_attached_and_managed_partitions(
    lake, batch, extract
):
    table = make_table(lake, [by_day("date")]).attach(str(extract))
    table.overwrite_partitions(batch(("d1", "z", 7), (None, "z", 8)))
    table.overwrite_partitions(batch(("d1", "y", 9)))
    assert collect_sorted(table.read()) == [
        (None, "z", 8),
        ("d1", "y", 9),
        ("d2", "a", 2),
    ]


def test_upsert_copies_only_changed_partitions_of_attached_data(
    spark, lake, batch, extract
):
    table = make_table(lake, [by_day("date")]).attach(str(extract))
    table.upsert(batch(("d1", "a", 10)))
    assert collect_sorted(spark.read.parquet(table.path), *SCHEMA.names) == [
        ("d1", "a", 10),
        ("d1", "b", 3),
    ]


def test_read_by_key_prunes_partitions(table, batch):
    matching_df = table.read_matching(batch(("d1", "a", 0)).select("date", "city"))
    assert collect_sorted(matching_df) == [("d1", "a", 1)]
    assert not any("city_value=b" in path for path in matching_df.inputFiles())
