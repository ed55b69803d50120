"""Command-line interface. Under ``spark-submit``, it uses the cluster-configured Spark session."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from slot_planner.drive import REMAINDER_MODES, DEFAULT_DRIVE, Drive
from slot_planner.operators.census import count_by_group
from slot_planner.operators.rows import DEFAULT_COPIES, preview
from slot_planner.plans.run import export_schedule, report_serial_drive, run_drive
from slot_planner.queries import (
    clinics,
    models,
    progress,
    reports,
    requests,
    roster,
    rows,
    schedules,
    streams,
)
from slot_planner.roster.validation import validate_roster
from slot_planner.sources.csv_output import list_previous_outputs
from slot_planner.sources.roster_csv import (
    load_roster_csv,
    read_lines,
    read_roster_csv,
    stream_roster_csv,
)
from slot_planner.sources.stored_table import StoredTable
from slot_planner.sources.tables import ROSTER_COLUMNS, read_table, stream_table
from slot_planner.streaming.bookings import LiveRequestBookings
from slot_planner.streaming.cities import LiveCityDensity, LiveSerialReport
from slot_planner.streaming.doses import LiveDailyDoses
from slot_planner.streaming.roster import LiveRoster
from slot_planner.streaming.slots import LiveSlotAssignment

QUERY_MODULES = (
    schedules,
    reports,
    clinics,
    requests,
    progress,
    roster,
    rows,
    models,
    streams,
)
# Job name -> (job class, source tables). A job with no source tables streams CSV files instead.
STREAMING_JOBS = {
    "city_density": (LiveCityDensity, []),
    "serial_report": (LiveSerialReport, ["employees"]),
    "roster": (LiveRoster, ["roster_changes"]),
    "slots": (LiveSlotAssignment, ["slot_requests"]),
    "doses": (LiveDailyDoses, ["visits"]),
    "bookings": (LiveRequestBookings, ["slot_requests", "visits"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except ValueError as error:
        parser.error(str(error))


def get_standard_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument("roster", help="a roster CSV file, or a folder of them")
    io_parser.add_argument("output", help="the folder to write to")
    drive_parser = argparse.ArgumentParser(add_help=False)
    drive_parser.add_argument(
        "--capacity",
        type=int,
        default=DEFAULT_DRIVE.capacity,
        help="slots a day (%(default)s)",
    )
    drive_parser.add_argument(
        "--start",
        default=f"{DEFAULT_DRIVE.start:%d/%m/%Y}",
        help="day/month/year (%(default)s)",
    )
    csv_parser = argparse.ArgumentParser(add_help=False)
    csv_parser.add_argument(
        "--by-header",
        action="store_true",
        help="find CSV columns by each header, not by position",
    )
    report_parser = argparse.ArgumentParser(add_help=False)
    report_parser.add_argument(
        "--remainder",
        choices=REMAINDER_MODES,
        default="keep",
        help="a partly filled last serial day",
    )
    report_parser.add_argument(
        "--single-file",
        action="store_true",
        help="save a report as one CSV file, not as a folder",
    )

    parser = argparse.ArgumentParser(
        prog="slot_planner", description="Plan a drive with a limited daily capacity."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command(
        "run", _run, io_parser, drive_parser, csv_parser, report_parser
    )
    run_parser.add_argument(
        "--copies",
        type=int,
        default=DEFAULT_COPIES,
        help="times each record counts (%(default)s)",
    )
    add_command("report", _report, io_parser, drive_parser, report_parser)
    add_command("export", _export, io_parser, drive_parser, csv_parser)
    add_command("load", _load, io_parser, csv_parser)
    add_command("validate", _validate, io_parser)
    add_command("outdated", _list_outdated).add_argument(
        "output", help="a saved report, folder of lists or stored table"
    )

    follow_parser = add_command("follow", _follow, csv_parser)
    follow_parser.add_argument("job", choices=STREAMING_JOBS)
    follow_parser.add_argument(
        "source",
        help="the folder of input tables; for city_density, of roster CSV files",
    )
    follow_parser.add_argument(
        "folder", help="the job's own folder, for its tables and its progress"
    )
    follow_parser.add_argument(
        "--every",
        help="keep running at an interval like '1 minute', instead of just catching up",
    )

    add_command("queries", _list_queries)
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=get_standard_queries(),
        metavar="name",
        help="as listed by 'queries'",
    )
    query_parser.add_argument(
        "tables", help="the folder with employees.parquet and the other tables"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, some rows are shown",
    )
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("slot_planner").getOrCreate()


def _run(arguments: argparse.Namespace) -> None:
    """Schedule a roster both ways and save the two city reports."""
    columns = None if arguments.by_header else ROSTER_COLUMNS
    options = {
        name: getattr(arguments, name)
        for name in ("copies", "capacity", "start", "remainder", "single_file")
    }
    report_df = run_drive(
        _get_spark_session(),
        arguments.roster,
        arguments.output,
        columns=columns,
        **options,
    )
    preview(report_df.filter("queue_mode = 'serial'"), "first_day").show(truncate=False)


def _report(arguments: argparse.Namespace) -> None:
    """Save the serial city report for CSV files of any layout, reading each by its header."""
    drive = Drive(arguments.start, arguments.capacity)
    report_df = report_serial_drive(
        _get_spark_session(),
        arguments.roster,
        arguments.output,
        drive,
        arguments.remainder,
        arguments.single_file,
    )
    preview(report_df, "idx").show(truncate=False)


def _export(arguments: argparse.Namespace) -> None:
    """Publish a roster's parallel schedule as CSV lists, one folder per state."""
    drive = Drive(arguments.start, arguments.capacity)
    roster_df = read_roster_csv(
        _get_spark_session(), arguments.roster, by_header=arguments.by_header
    )
    export_schedule(roster_df, arguments.output, drive)


def _load(arguments: argparse.Namespace) -> None:
    """Store all records of a roster as a table."""
    roster_df = load_roster_csv(
        arguments.roster,
        StoredTable(_get_spark_session(), arguments.output),
        arguments.by_header,
    )
    print(f"stored {roster_df.count()} records at {arguments.output}")


def _validate(arguments: argparse.Namespace) -> None:
    """Store a roster's valid lines and quarantine the invalid ones."""
    spark = _get_spark_session()
    validation_df = validate_roster(
        read_lines(spark, arguments.roster),
        roster=StoredTable(spark, f"{arguments.output}/roster"),
        quarantine=StoredTable(spark, f"{arguments.output}/quarantine"),
    )
    count_by_group(validation_df, "verdict", "lines").orderBy("verdict").show()


def _list_outdated(arguments: argparse.Namespace) -> None:
    """List the earlier versions of an output, which can be removed to free their space."""
    spark = _get_spark_session()
    for path in (
        list_previous_outputs(spark, arguments.output)
        + StoredTable(spark, arguments.output).outdated_folders()
    ):
        print(path)


def _follow(arguments: argparse.Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    spark = _get_spark_session()
    source = arguments.source
    job_class, tables = STREAMING_JOBS[arguments.job]
    options = (
        {"initial_roster": read_table(spark, source, "employees")}
        if job_class is LiveRoster
        else {}
    )
    job = job_class(spark, arguments.folder, **options)
    input_streams = [stream_table(spark, source, table) for table in tables]
    input_streams = input_streams or [
        stream_roster_csv(spark, source, by_header=arguments.by_header)
    ]
    job.start(*input_streams, every=arguments.every).awaitTermination()
    job.read().show()


def _query(arguments: argparse.Namespace) -> None:
    """Run a standard query on a folder of input tables."""
    result_df = get_standard_queries()[arguments.name](
        _get_spark_session(), arguments.tables
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def _list_queries(_: argparse.Namespace) -> None:
    """List the standard queries."""
    for name, function in get_standard_queries().items():
        print(f"{name}: {inspect.getdoc(function).replace('``', '')}")
