"""The command line. A command exits with 1 if its data failed a check and with 2 if it couldn't run."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tillhouse import commands
from tillhouse.analytics.directory import ANALYSES
from tillhouse.functions.dates import GRAINS
from tillhouse.incremental.marts import LIVE_MARTS
from tillhouse.metrics.registry import METRICS
from tillhouse.plans.build import MART_SCHEMA
from tillhouse.plans.elt import STAGES
from tillhouse.quality.alerts import MONITORS
from tillhouse.session import build_session
from tillhouse.settings import INACTIVE_DAYS, REVENUE_STATUSES
from tillhouse.sources.landing import FILE_FORMATS
from tillhouse.sources.tables import RawTables

type Parser = argparse.ArgumentParser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        return args.run(spark or build_session(args.master, dict(args.conf)), args) or 0
    except (LookupError, OSError, RuntimeError, ValueError, PySparkException) as error:
        print(f"tillhouse {args.command}: {error}", file=sys.stderr)
        return 2


def build_parser() -> Parser:
    """The parser of all commands. Each takes its name and help text from its function."""
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="override a session default",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(run: Callable, *option_groups: Callable[[Parser], None]) -> Parser:
        sub = subparsers.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for add_options in option_groups:
            add_options(sub)
        return sub

    fetch = command(commands.fetch, _pages)
    fetch.add_argument("url", help="the API's base URL")
    fetch.add_argument("entities", nargs="*", default=RawTables._fields)
    fetch.add_argument(
        "--api-key-env",
        metavar="NAME",
        help="environment variable that holds the API key",
    )
    fetch.add_argument(
        "--lost",
        action="store_true",
        help="complete all failed batches instead of starting new ones",
    )
    fetch.add_argument("--page-size", type=int, default=100)
    fetch.add_argument(
        "--connections", type=int, default=4, help="requests open at a time"
    )

    command(commands.inspect_pages, _pages, _output).add_argument(
        "what", choices=commands.PAGE_INSPECTIONS
    )
    extract = command(commands.extract, _pages, _zone, _entities)
    extract.add_argument(
        "--output",
        help="write the batches' report to this new Parquet folder instead of printing it",
    )
    inspect = command(commands.inspect_zone, _zone, _output)
    inspect.add_argument("what", choices=commands.ZONE_INSPECTIONS)
    inspect.add_argument("--entities", nargs="+", help="default: all")

    load = command(commands.load, _zone, _warehouse, _entities)
    load.add_argument(
        "--archive", help="the warehouse that holds the archive, if it isn't this one"
    )
    how = load.add_mutually_exclusive_group()
    how.add_argument(
        "--replace",
        action="store_true",
        help="reload from all files instead of appending new ones",
    )
    how.add_argument(
        "--day", type=date.fromisoformat, help="reload only this ingestion date"
    )
    how.add_argument(
        "--infer",
        action="store_true",
        help="reload with inferred schemas, into raw_inferred",
    )
    how.add_argument("--bson", action="store_true", help="append the *.bson files")
    how.add_argument(
        "--archived",
        action="store_true",
        help="append the archived files that the tables lack",
    )

    command(commands.adopt, _warehouse, _data)
    command(commands.load_errors, _warehouse, _output)
    command(commands.archive, _zone, _warehouse).add_argument(
        "--before", type=date.fromisoformat, required=True
    )

    command(commands.lineage, _selection)
    command(commands.build, _warehouse, _settings, _selection, _exposure)

    run = command(commands.run, _pages, _zone, _warehouse, _settings, _exposure)
    run.add_argument(
        "--full-refresh",
        action="store_true",
        help="replace the raw tables from all landed files",
    )
    run.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    command(commands.run_landed, _zone, _warehouse, _settings)
    command(commands.build_carts, _zone, _warehouse)

    command(commands.test, _warehouse, _settings).add_argument(
        "tests", nargs="*", help="default: all"
    )
    command(commands.monitor, _warehouse, _settings, _output).add_argument(
        "name", choices=MONITORS
    )
    command(commands.count_rows, _warehouse, _settings, _output)
    command(commands.publish, _warehouse, _settings).add_argument(
        "what", choices=commands.PUBLISHERS
    )
    command(commands.report, _warehouse)

    refresh = command(commands.refresh, _warehouse, _settings, _live_marts)
    refresh.add_argument(
        "--history",
        action="store_true",
        help="start keeping the type 2 customer history",
    )
    command(commands.stream, _zone, _warehouse, _settings, _live_marts, _interval)
    command(commands.watch, _data, _warehouse, _interval).add_argument(
        "table", choices=commands.STREAM_MONITORS
    )

    metric = command(commands.metric, _warehouse, _settings, _date_range, _output)
    metric.add_argument("name", choices=METRICS)
    metric.add_argument("--grain", choices=GRAINS)
    metric.add_argument("--by", nargs="+", default=(), metavar="DIMENSION")
    metric.add_argument(
        "--where",
        nargs="+",
        action="append",
        default=[],
        metavar=("DIMENSION", "VALUE"),
    )

    command(commands.analyze, _warehouse, _settings, _output).add_argument(
        "name", choices=ANALYSES
    )
    command(commands.sql, _warehouse, _settings, _output).add_argument("statement")
    command(commands.show, _warehouse, _output).add_argument(
        "table", nargs="?", help="leave out to list the tables"
    )
    command(commands.compact, _warehouse).add_argument("table")
    expired = command(commands.expired, _warehouse)
    expired.add_argument("--keep", type=int, default=10, help="releases to keep")
    expired.add_argument(
        "--longest-job",
        type=float,
        default=48,
        help="hours after which a job is taken to be dead",
    )
    command(commands.query, _data, _output).add_argument(
        "name", nargs="?", help="leave out to list the queries"
    )
    return parser


def _pages(parser: Parser) -> None:
    parser.add_argument("--pages", required=True, help="Parquet table of API responses")


def _zone(parser: Parser) -> None:
    parser.add_argument("--zone", required=True, help="root folder of the landing zone")
    parser.add_argument(
        "--format",
        choices=FILE_FORMATS,
        default="json",
        help="format of the landed files",
    )


def _warehouse(parser: Parser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    parser.add_argument(
        "--schema", type=str.strip, default=MART_SCHEMA, help="schema of the marts"
    )


def _data(parser: Parser) -> None:
    parser.add_argument(
        "--data", default=".", help="folder of input tables named <table>.parquet"
    )


def _entities(parser: Parser) -> None:
    parser.add_argument("entities", nargs="*", help="default: all")


def _selection(parser: Parser) -> None:
    parser.add_argument(
        "--select",
        nargs="+",
        help="models or layers; NAME+ adds descendants, +NAME ancestors",
    )


def _exposure(parser: Parser) -> None:
    parser.add_argument(
        "--expose",
        action="store_true",
        help="point views in Spark's catalog at the new marts",
    )


def _settings(parser: Parser) -> None:
    usual = "default: as in the warehouse's last build, at first"
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="default: today",
    )
    parser.add_argument("--inactive-days", type=int, help=f"{usual} {INACTIVE_DAYS}")
    parser.add_argument(
        "--revenue-statuses", nargs="+", help=f"{usual} {' '.join(REVENUE_STATUSES)}"
    )


def _live_marts(parser: Parser) -> None:
    parser.add_argument(
        "--marts",
        nargs="+",
        choices=LIVE_MARTS,
        default=(),
        help="live marts to start keeping",
    )


def _interval(parser: Parser) -> None:
    parser.add_argument(
        "--every",
        help="keep running, with a micro-batch at this interval, such as '1 minute'",
    )


def _date_range(parser: Parser) -> None:
    parser.add_argument(
        "--start", type=date.fromisoformat, help="first date, inclusive"
    )
    parser.add_argument("--end", type=date.fromisoformat, help="last date, inclusive")


def _output(parser: Parser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="without --output, print this many rows"
    )
