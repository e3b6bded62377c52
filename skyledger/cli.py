"""CLI argument parsing. The commands are implemented in `skyledger.commands`."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger import commands
from skyledger.lake import TableNotFoundError
from skyledger.plans.maintenance import RETENTION_DAYS
from skyledger.queries.index import all_queries
from skyledger.session import build_session

Command = Callable[[SparkSession, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and show its result or write it as Parquet."""
    options = build_arg_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        result_df = options.command(spark or build_session(), options)
    except TableNotFoundError as error:
        raise SystemExit(f"skyledger: {error}") from error
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def build_arg_parser() -> ArgumentParser:
    """Build the CLI parser. Parsing stores the selected subcommand's handler in `command`."""
    parser = ArgumentParser(
        prog="skyledger", description="A weather and air-quality data lake on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in (*option_groups, _add_output_options):
            add_options(subparser)
        return subparser

    add_command(
        "run",
        commands.run,
        _add_root_option,
        _add_city_option,
        _add_catalogue_option,
        _add_extraction_options,
    )
    add_command(
        "bronze",
        commands.bronze,
        _add_root_option,
        _add_city_option,
        _add_catalogue_option,
        _add_extraction_options,
    )
    add_command("silver", commands.silver, _add_root_option, _add_city_option)
    add_command("gold", commands.gold, _add_root_option, _add_city_option)
    add_command("catch-up", commands.catch_up, _add_root_option)

    stream_parser = add_command(
        "stream", commands.stream, _add_root_option, _add_catalogue_option
    )
    stream_parser.add_argument("job", choices=commands.STREAMS)
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="holds a folder per input, such as responses or forecast",
    )
    stream_parser.add_argument(
        "--every", help="an interval such as '1 minute' (default: catch up and stop)"
    )

    add_command(
        "report", commands.report, _add_root_option, _add_city_option
    ).add_argument("report", choices=commands.REPORTS)
    add_command("tables", commands.list_tables, _add_root_option)
    add_command(
        "show", commands.show, _add_root_option, _add_table_arguments, _add_city_option
    )

    add_command(
        "attach", commands.attach, _add_root_option, _add_table_arguments
    ).add_argument("path")
    add_command("compact", commands.compact, _add_root_option, _add_table_arguments)
    add_command("unused", commands.unused, _add_root_option, _add_table_arguments)
    add_command("regroup", commands.regroup, _add_root_option).add_argument(
        "--city-groups", type=int, required=True
    )
    add_command("repair", commands.repair, _add_root_option).add_argument(
        "--dry-run", action="store_true", help="only audit"
    )
    recover_parser = add_command("recover", commands.recover, _add_root_option)
    recover_parser.add_argument(
        "--renamed",
        nargs=2,
        action="append",
        required=True,
        metavar=("NEW_NAME", "EXPECTED_NAME"),
    )
    recover_parser.add_argument(
        "--responses",
        help="Parquet log that the lake was loaded from, in place of its own",
    )
    archive_parser = add_command("archive", commands.archive, _add_root_option)
    archive_parser.add_argument("feed", choices=commands.FEEDS)
    archive_parser.add_argument(
        "--live-days",
        type=int,
        default=RETENTION_DAYS,
        help="days that stay (default: %(default)s)",
    )

    probe_parser = add_command("probe", commands.probe)
    probe_parser.add_argument("feed", choices=commands.FEEDS)
    probe_parser.add_argument("--latitude", type=float, required=True)
    probe_parser.add_argument("--longitude", type=float, required=True)
    probe_parser.add_argument(
        "--lookback-days", type=int, help="archive days before today (default: 7)"
    )

    query_parser = add_command("query", commands.query)
    query_parser.add_argument(
        "query", choices=all_queries(), metavar="QUERY", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "data_dir", help="a lake's root, or a folder of <name>.parquet extracts"
    )
    return parser


def _add_root_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--root", required=True, help="the lake's folder: a local path or a Hadoop URI"
    )


def _add_city_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--city", action="append", dest="cities", metavar="CITY", help="may be repeated"
    )


def _add_catalogue_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--catalogue", help="Parquet city catalogue, in place of the built-in one"
    )


def _add_table_arguments(options: ArgumentParser) -> None:
    options.add_argument("layer")
    options.add_argument("table")


def _add_extraction_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--lookback-days",
        type=int,
        help="archive days before the end date (default: 7)",
    )
    options.add_argument(
        "--end-date",
        type=date.fromisoformat,
        help="the last archive day (default: today)",
    )
    options.add_argument(
        "--requested-at",
        type=datetime.fromisoformat,
        help="name the same GMT time again to continue a run",
    )
    options.add_argument(
        "--requests", help="Parquet run requests, in place of the city and date options"
    )
    options.add_argument(
        "--responses",
        help="Parquet response log to load, in place of calling the services",
    )
    options.add_argument(
        "--parallel-calls",
        type=int,
        default=8,
        help="calls under way at once (default: 8)",
    )
    options.add_argument(
        "--calls-per-second",
        type=float,
        default=10,
        help="the services' quota (default: 10)",
    )


def _add_output_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--rows", type=int, default=20, help="how many rows to show (default: 20)"
    )
    options.add_argument("--output", help="a new folder to write the whole result to")
