"""Tests for the memory, shuffle and scan footprint of jobs."""

from __future__ import annotations

import threading

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from skyledger.lake import tables
from skyledger.operators.quality import faulty_hours
from skyledger.operators.rollups import daily_weather, hour_of_day_profile
from skyledger.parallel import run_concurrently
from skyledger.plans.bronze import load_responses
from skyledger.schemas import HOURLY_WEATHER, RESPONSES, SNAPSHOT_KEY
from skyledger.sources import feeds
from skyledger.writing import MAX_WRITERS_CONF_KEY, write_unsorted
from tests.support.compare import collect_sorted
from tests.support.rows import make_df, make_hourly_row, make_response, write_parquet


def test_load_responses_writes_rows_sorted_by_city(spark, lake, tmp_path):
    responses = [
        make_response(response_id, city=city)
        for response_id, city in enumerate("dbeac")
    ]
    load_responses(lake, make_df(spark, responses, RESPONSES), [feeds.FORECAST])
    (file,) = tmp_path.glob("*/bronze/**/*.parquet")
    assert "".join(pq.ParquetFile(file).read()["city"].to_pylist()) == "aabbccddee"


def test_max_writers_conf_is_restored_only_after_last_concurrent_write(
    spark, monkeypatch
):
    session = spark.newSession()
    start_barrier = threading.Barrier(2)
    first_write_done = threading.Event()
    max_writers_values = []

    def fake_parquet(_, path):
        start_barrier.wait(60)
        if path == "second":
            first_write_done.wait(60)
            max_writers_values.append(int(session.conf.get(MAX_WRITERS_CONF_KEY)))
            raise OSError("disk on fire")

    def write(path):
        write_unsorted(session.range(1), path, ["id"])
        first_write_done.set()

    monkeypatch.setattr(DataFrameWriter, "parquet", fake_parquet)
    with pytest.raises(OSError, match="disk on fire"):
        run_concurrently(session, [lambda: write("first"), lambda: write("second")])
    assert max_writers_values[0] > 1 and session.conf.get(MAX_WRITERS_CONF_KEY) == "0"


@pytest.mark.parametrize("operator", [daily_weather, hour_of_day_profile, faulty_hours])
def test_full_scan_operators_avoid_timestamp_conversion(
    spark, tmp_path, capsys, operator
):
    write_parquet(
        tmp_path / "hours.parquet",
        [make_hourly_row(0), make_hourly_row("2025-12-01T24:00")],
        HOURLY_WEATHER,
    )
    result = operator(spark.read.parquet(str(tmp_path / "hours.parquet")))
    result.explain()
    assert "timestamp_ntz" not in capsys.readouterr().out
    assert result.count() == 1


def test_attached_data_is_not_scanned_once_fully_copied(spark, lake, tmp_path):
    days = "2025-12-01", "2025-12-02"
    rows = [make_hourly_row(0, city, day) for city in "ab" for day in days]
    write_parquet(tmp_path / "extract.parquet", rows, HOURLY_WEATHER)
    table = lake.table(tables.HISTORICAL).attach(str(tmp_path / "extract.parquet"))
    for day, is_scanned in zip(days, (True, False), strict=True):
        table.replace(
            make_df(spark, [make_hourly_row(1, "a", day)], HOURLY_WEATHER), SNAPSHOT_KEY
        )
        assert (
            any(name.endswith("extract.parquet") for name in table.read().inputFiles())
            == is_scanned
        )
        assert table.read().count() == len(rows)
