"""Test the CLI using a response log as input."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger import cli, commands
from skyledger.lake import Lake
from skyledger.schemas import HOURLY_WEATHER, RESPONSES, RUN_REQUESTS
from tests.support.compare import collect_sorted
from tests.support.rows import (
    BASE_TIME,
    make_response_body,
    make_df,
    make_hourly_row,
    make_response,
    write_extracts,
    write_parquet,
)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cli")
    data_dir = write_extracts(
        base_dir / "extracts",
        run_requests=[{"request_id": 1, "requested_at": BASE_TIME, "city": "salta"}],
        responses=[
            make_response(i, feed, [20.0] * 12, city="salta")
            for i, feed in enumerate(commands.FEEDS)
        ],
    )
    root_args = ["--root", str(base_dir / "lake")]
    input_args = [
        "--requests",
        f"{data_dir}/run_requests.parquet",
        "--responses",
        f"{data_dir}/responses.parquet",
    ]
    for args in (["bronze", *input_args], ["silver"], ["gold", "--city", "salta"]):
        cli.main([*args, *root_args], spark)
    return root_args


@pytest.fixture
def shown(spark, capsys):
    def run_cli(*args) -> str:
        capsys.readouterr()
        cli.main(args, spark)
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


@pytest.mark.parametrize("report", commands.REPORTS)
def test_every_report_has_rows(shown, root, report):
    assert shown("report", report, *root).count("\n|") >= 2


def test_table_inspection_and_maintenance_commands(shown, root):
    assert "|gold|forecast_combined|1|1|19|" in shown("tables", *root)
    assert "|bronze|forecast|12|1|8|" in shown("compact", "bronze", "forecast", *root)
    assert "|archive|forecast|0|0|8|" in shown("archive", "forecast", *root)
    assert "HIGH_ALERT" in shown(
        "show", "gold", "forecast_combined", "--city", "salta", *root
    )
    assert "HIGH_ALERT" not in shown(
        "show", "gold", "forecast_combined", "--city", "rosario", *root
    )


def test_unused_lists_partitions_superseded_by_catch_up(shown, root):
    assert "|gold|forecast_combined|1|1|19|" in shown("catch-up", *root)
    assert (
        shown("unused", "gold", "forecast_combined", *root).count("date_month=2025-12")
        == 1
    )


def test_queries_do_not_modify_lake(shown, root):
    paths_before = set(Path(root[1]).rglob("*"))
    assert "|12|240.0|20.0|" in shown("query", "rain_events", root[1])
    assert "|2025-12-01|salta|live|12|" in shown(
        "query", "archive_old_snapshots", root[1]
    )
    assert set(Path(root[1]).rglob("*")) == paths_before


def test_attaches_data_partitioned_by_date_and_city(spark, shown, tmp_path):
    df = make_df(spark, [make_hourly_row(0, "007")], HOURLY_WEATHER)
    df.write.partitionBy("date_retrieved", "city").parquet(str(tmp_path / "old"))
    with pytest.raises(FileNotFoundError):
        shown(
            "attach",
            "bronze",
            "forecast",
            str(tmp_path / "misspelt"),
            "--root",
            str(tmp_path),
        )
    shown(
        "attach", "bronze", "forecast", str(tmp_path / "old"), "--root", str(tmp_path)
    )
    assert collect_sorted(
        Lake(spark, tmp_path).read("bronze", "forecast")
    ) == collect_sorted(df)


def test_stream_processes_backlog_and_output_can_be_shown(shown, tmp_path):
    request = {"request_id": 1, "requested_at": BASE_TIME, "city": "salta"}
    write_parquet(tmp_path / "run_requests" / "0.parquet", [request], RUN_REQUESTS)
    write_parquet(tmp_path / "responses" / "0.parquet", [make_response(1)], RESPONSES)
    root_args = ["--root", str(tmp_path / "lake")]
    assert "|gold|call_status|4|1|6|" in shown(
        "stream", "overdue", "--landing", str(tmp_path), *root_args
    )
    assert shown("show", "gold", "call_status", *root_args).count("|false|") == 3


def test_missing_table_exits_with_error_message(shown, tmp_path):
    with pytest.raises(
        SystemExit, match="there is no table at .*gold/forecast_combined"
    ):
        shown("report", "cities", "--root", str(tmp_path))


def test_query_writes_result_to_output_path(spark, sample_dir, tmp_path):
    cli.main(
        ["query", "best_outdoor_days", sample_dir, "--output", str(tmp_path / "best")],
        spark,
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "best")), "position") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


@pytest.mark.parametrize(
    ("status", "expected"), [(200, "|pm2_5|3|double|2|2|"), (503, "|http_error|")]
)
def test_probe_profiles_response_or_reports_error(shown, monkeypatch, status, expected):
    response_cols = {
        "response_id": F.col("request_id"),
        "fetched_at": F.col("requested_at"),
        "status": F.lit(status),
        "body": F.lit(make_response_body("air_quality")),
    }
    monkeypatch.setattr(
        commands,
        "_live_transport",
        lambda: lambda calls: calls.withColumns(response_cols).to(RESPONSES),
    )
    assert expected in shown(
        "probe", "air_quality", "--latitude", "-34.6", "--longitude", "-58.4"
    )
