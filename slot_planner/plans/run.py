"""End-to-end jobs that write city reports from roster files and export schedules as CSV."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from slot_planner.arguments import require_choice, require_columns, require_integer
from slot_planner.drive import REMAINDER_MODES, DEFAULT_DRIVE, Drive
from slot_planner.functions.columns import quote_identifiers
from slot_planner.functions.dates import format_date, formattable_date_or_null
from slot_planner.operators.census import GroupCounts
from slot_planner.operators.rows import DEFAULT_COPIES, replicate, union_all
from slot_planner.plans.priority import plan_columns
from slot_planner.plans.reports import (
    build_parallel_report_from_counts,
    serial_report,
    build_serial_report_from_counts,
)
from slot_planner.plans.schedules import parallel_schedule, with_queue_slots
from slot_planner.scratch import stage_to_parquet
from slot_planner.sources.csv_output import (
    read_output,
    require_replaceable,
    save_report,
    write_lists,
)
from slot_planner.sources.roster_csv import CSV_SUFFIX, read_roster_csv
from slot_planner.sources.tables import ROSTER_COLUMNS
from slot_planner.views import register_temp_view

QUEUE_MODES = ("serial", "parallel")
ROSTER_VIEW = "replicated_roster"


def run_drive(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    copies: int = DEFAULT_COPIES,
    capacity: int = DEFAULT_DRIVE.capacity,
    start: date | str = DEFAULT_DRIVE.start,
    columns: Sequence[str] | None = ROSTER_COLUMNS,
    remainder: str = "keep",
    single_file: bool = False,
) -> DataFrame:
    """Read a CSV roster, replicate it, schedule it in both queue modes, and save both city reports.

    ``columns`` lists the input columns and must include ``city``; pass ``None`` to use each file's
    header. With ``remainder="drop"``, the serial drive omits a partially filled last day. Reports
    overwrite ``serial_report`` and ``parallel_report`` in ``output_folder``, each as a directory or,
    with ``single_file``, as one file. Returns the union of the saved reports, labeled by
    ``queue_mode``. Dates after the year 9999 are set to null.

    Registers the temp views ``replicated_roster``, ``serial_schedule`` and ``parallel_schedule``.
    Reports are computed from row counts, so rows are only replicated when those views are queried.
    Invalid arguments raise ``ValueError`` before anything is written.
    """
    drive = Drive(start, capacity)
    require_integer(copies, "copies", minimum=1)
    require_choice(remainder, "remainder", REMAINDER_MODES)
    if not input_path or not output_folder:
        raise ValueError("an input path and an output folder are required")
    paths = {
        mode: f"{output_folder}/{mode}_report{CSV_SUFFIX if single_file else ''}"
        for mode in QUEUE_MODES
    }
    for path in paths.values():
        require_replaceable(spark, path)

    roster = read_roster_csv(spark, input_path, columns)
    require_columns(roster, present=["city"])
    roster = stage_to_parquet(roster, "roster")
    city_counts = GroupCounts.of(roster)
    replicated_counts = city_counts.times(copies)

    replicate(roster, copies, view=ROSTER_VIEW)
    queued = _replicate_with_slots(roster, city_counts, copies)
    serial_rows = queued.filter(
        col("_serial") < drive.slots_for(replicated_counts.named_rows, remainder)
    )
    for mode, df in (("serial", serial_rows), ("parallel", queued)):
        slot_day = drive.date_of_slot(f"_{mode}").alias("slot_day")
        register_temp_view(
            df.select(*plan_columns(roster, ["city"]), "copy_id", slot_day),
            f"{mode}_schedule",
        )

    def save_city_report(mode: str, report: DataFrame) -> DataFrame:
        report = report.drop("population").withColumns(
            {
                column: formattable_date_or_null(column)
                for column in ("first_day", "last_day")
            }
        )
        saved = save_report(report, paths[mode], single_file=single_file)
        return saved.select(
            lit(mode).alias("queue_mode"), "city", "first_day", "last_day", "time_taken"
        )

    saved_serial_report = save_city_report(
        "serial", build_serial_report_from_counts(replicated_counts, drive, remainder)
    )
    return union_all(
        saved_serial_report,
        save_city_report(
            "parallel", build_parallel_report_from_counts(replicated_counts, drive)
        ),
    )


def report_serial_drive(
    spark: SparkSession,
    input_path: str,
    report_path: str,
    drive: Drive = DEFAULT_DRIVE,
    remainder: str = "keep",
    single_file: bool = False,
) -> DataFrame:
    """Save the serial city report for CSV files with arbitrary schemas, and return the saved report.

    Each file is parsed using its own header, and only ``city`` is used. A missing ``city`` column
    or an invalid argument raises ``ValueError`` before any existing report is modified.
    """
    require_choice(remainder, "remainder", REMAINDER_MODES)
    require_replaceable(spark, report_path)
    report = serial_report(
        read_roster_csv(spark, input_path, ["city"], by_header=True),
        drive,
        remainder=remainder,
    )
    return save_report(report.drop("population"), report_path, single_file=single_file)


def export_schedule(
    roster: DataFrame, path: str, drive: Drive = DEFAULT_DRIVE
) -> DataFrame:
    """Write the parallel schedule as CSV partitioned by state, and return the saved rows.

    Each row has the roster columns plus ``day_text``, the slot date formatted as day/month/year.
    """
    require_columns(roster, present=["state"])
    day_text = format_date("slot_day").alias("day_text")
    schedule = parallel_schedule(roster, drive).select(
        *quote_identifiers(roster.columns), day_text
    )
    write_lists(schedule, path, per="state")
    return read_output(roster.sparkSession, path, schedule.schema)


def _replicate_with_slots(
    roster: DataFrame, city_counts: GroupCounts, copies: int
) -> DataFrame:
    """Replicate each record and add each copy's ``_serial`` and ``_parallel`` queue slots.

    Copies of a record occupy consecutive slots, so slots are assigned before replication. Each
    record is then shuffled once instead of ``copies`` times.
    """
    queued = with_queue_slots(roster, city_counts)
    return queued.withColumn(
        "copy_id", expr(f"explode(sequence(0L, {copies - 1}))")
    ).withColumns(
        {
            "population": col("population") * copies,
            "_serial": expr(f"_slot * {copies} + copy_id"),
            "_parallel": expr(f"(_number - 1) * {copies} + copy_id"),
        }
    )
