"""The jobs and plans as commands. Master, memory and other settings are left to `spark-submit`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from embergrid.grid import NEW_YORK, Envelope, Grid
from embergrid.jobs.hotspot_files import backfill_months, write_hotspots
from embergrid.jobs.ingest import PickupIngest
from embergrid.layers import DateSteps, DayOfMonth
from embergrid.operators.gi_star import TOP_K
from embergrid.operators.quality import summarize_line_quality
from embergrid.plans.catalog import discover_plans
from embergrid.sources.trip_files import read_lines, stream_lines
from embergrid.streaming.hotspots import LiveHotspots

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. Errors are not caught."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is hotspots and args.step_days is not None and not args.period:
        parser.error("--step-days needs --period")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return (
        args.command(SparkSession.builder.appName("embergrid").getOrCreate(), args) or 0
    )


def hotspots(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the strongest hot spots of the input as one CSV file."""
    step_days = 1 if args.step_days is None else args.step_days
    layers = DateSteps(*args.period, step_days) if args.period else DayOfMonth()
    write_hotspots(
        spark,
        args.input,
        args.output,
        _grid_from_args(args).with_layers(layers),
        args.top,
        args.strict,
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one CSV file of hot spots per calendar month, keeping those that are already there."""
    backfill_months(
        spark, args.input, args.output, _grid_from_args(args), args.top, args.redo
    )


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep hotspots.csv in the output folder current as files land in the input folder."""
    trigger = {"availableNow": True} if args.once else {"processingTime": "10 seconds"}
    job = LiveHotspots(spark, args.output, _grid_from_args(args), args.top)
    job.start(stream_lines(spark, args.input), **trigger).awaitTermination()


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add new input files to a typed table of pickups, quarantining malformed lines."""
    PickupIngest(spark, args.output).load(args.input)


def validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Print what becomes of each file's lines; exit with 1 if a strict run would refuse a file."""
    report = summarize_line_quality(read_lines(spark, args.input)).orderBy("file_name")
    print(*report.columns, sep="\t")
    status = 0
    for file in report.toLocalIterator():
        print(*file, sep="\t")
        status |= not file.accepted
    return status


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made analysis on a folder of tables and write its result as Parquet."""
    discover_plans()[args.name](spark, args.tables).write.parquet(args.output)


def _grid_from_args(args: argparse.Namespace) -> Grid:
    return Grid(Envelope(*args.envelope) if args.envelope else NEW_YORK, args.cell_size)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "embergrid", description="Space-time hot spots of trip files."
    )
    commands = parser.add_subparsers(required=True)

    def add(
        command: Command, output: str | None = None, ranks: bool = False
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        options.add_argument("input", help="raw trip files")
        if output:
            options.add_argument("output", help=output)
        if ranks:
            options.add_argument(
                "--envelope",
                nargs=4,
                type=float,
                metavar=("SOUTH", "NORTH", "WEST", "EAST"),
            )
            options.add_argument(
                "--cell-size", type=float, default=Grid().cell_size, help="in degrees"
            )
            options.add_argument(
                "--top", type=int, default=TOP_K, help="length of the list"
            )
        return options

    options = add(hotspots, "the CSV file to write or replace", ranks=True)
    options.add_argument(
        "--strict",
        action="store_true",
        help="fail on a malformed line instead of dropping it",
    )
    options.add_argument(
        "--period",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="use dates, not days of the month",
    )
    options.add_argument(
        "--step-days", type=int, help="width of a layer within --period; 1 by default"
    )
    options = add(backfill, "the folder of monthly files", ranks=True)
    options.add_argument(
        "--redo",
        nargs="+",
        default=(),
        metavar="YYYY-MM",
        help="months to compute again",
    )
    options = add(watch, "the job's own folder", ranks=True)
    options.add_argument(
        "--once", action="store_true", help="stop after the files that are there now"
    )
    add(ingest, "the table's folder")
    add(validate)

    options = commands.add_parser("run", help=run.__doc__, description=run.__doc__)
    names = options.add_subparsers(dest="name", required=True, metavar="ANALYSIS")
    for name, plan in discover_plans().items():
        options = names.add_parser(
            name, help=plan.__doc__.splitlines()[0], description=plan.__doc__
        )
        options.set_defaults(command=run)
        options.add_argument("tables", help="the folder of input tables")
        options.add_argument("output", help="a new folder for the result")
    return parser
