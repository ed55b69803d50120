"""Reports on when each city is served.

A city's date range depends only on group counts, so these reports read only the roster's ``by``
columns and never assign row numbers to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from slot_planner.arguments import ColumnNames, to_column_names
from slot_planner.drive import DEFAULT_DRIVE, Drive
from slot_planner.functions.columns import quote_identifier, quote_identifiers
from slot_planner.functions.dates import format_elapsed_days, format_date_span
from slot_planner.operators.census import GroupCounts, count_by_group
from slot_planner.operators.density import assign_queue_positions, build_size_tiers

LAST_SLOT_EXPR = "first_slot + population - 1"


def serial_report(
    roster: DataFrame,
    drive: Drive = DEFAULT_DRIVE,
    by: ColumnNames = "city",
    remainder: str = "keep",
) -> DataFrame:
    """Return each city's ``population``, ``first_day``, ``last_day`` and ``time_taken`` in the shared queue.

    ``idx`` is the city's 0-based queue position. ``remainder="drop"`` drops a partially filled last
    day, along with any city that would be served only on that day.
    """
    return build_serial_report_from_counts(GroupCounts.of(roster, by), drive, remainder)


def build_serial_report_from_counts(
    group_counts: GroupCounts, drive: Drive = DEFAULT_DRIVE, remainder: str = "keep"
) -> DataFrame:
    """Build ``serial_report`` from precomputed group counts."""
    total_slots = drive.slots_for(group_counts.named_rows, remainder)
    last_day = drive.day_of_slot(expr(f"least({LAST_SLOT_EXPR}, {total_slots - 1})"))
    scheduled = assign_queue_positions(group_counts).filter(
        col("first_slot") < total_slots
    )
    return _select_report_columns(
        scheduled,
        group_counts.by,
        build_date_range_columns(drive, drive.day_of_slot("first_slot"), last_day),
    )


def parallel_report(
    roster: DataFrame, drive: Drive = DEFAULT_DRIVE, by: ColumnNames = "city"
) -> DataFrame:
    """Return the same columns and ``idx`` as ``serial_report``, using a separate queue per city."""
    return build_parallel_report_from_counts(GroupCounts.of(roster, by), drive)


def build_parallel_report_from_counts(
    group_counts: GroupCounts, drive: Drive = DEFAULT_DRIVE
) -> DataFrame:
    """Build ``parallel_report`` from precomputed group counts."""
    return _select_report_columns(
        assign_queue_positions(group_counts),
        group_counts.by,
        build_date_range_columns(drive, lit(0), drive.days_needed("population") - 1),
    )


def schedule_report(
    schedule: DataFrame, by: ColumnNames = "city", date_column: str = "slot_day"
) -> DataFrame:
    """Return each group's ``first_day``, ``last_day`` and ``time_taken`` for any DataFrame with a date column."""
    bounds = schedule.groupBy(*quote_identifiers(to_column_names(by))).agg(
        F.min(quote_identifier(date_column)).alias("first_day"),
        F.max(quote_identifier(date_column)).alias("last_day"),
    )
    return bounds.withColumn("time_taken", format_date_span("first_day", "last_day"))


def density_tiers(
    roster: DataFrame, drive: Drive = DEFAULT_DRIVE, by: ColumnNames = "city"
) -> DataFrame:
    """Summarize the serial drive by tier of equal-sized cities. Tier dates do not depend on tie-breaking."""
    tiers = build_size_tiers(count_by_group(roster, by), by).filter("groups > 0")
    return tiers.select(
        "population",
        col("groups").alias("cities"),
        "sequence",
        drive.date_of_slot("first_slot").alias("first_day"),
        drive.date_of_slot(expr("first_slot + groups * population - 1")).alias(
            "last_day"
        ),
    )


def compare_schedules(
    roster: DataFrame, drive: Drive = DEFAULT_DRIVE, by: ColumnNames = "city"
) -> DataFrame:
    """Compare each city's last day and mean wait under the serial and parallel schedules."""
    group_counts = GroupCounts.of(roster, by)
    serial_last_day = drive.day_of_slot(expr(LAST_SLOT_EXPR))
    parallel_last_day = drive.day_of_slot(expr("population - 1"))
    return assign_queue_positions(group_counts).select(
        *quote_identifiers(group_counts.by),
        "population",
        drive.date_of_day(serial_last_day).alias("serial_last_day"),
        drive.date_of_day(parallel_last_day).alias("parallel_last_day"),
        (serial_last_day - parallel_last_day).alias("days_saved"),
        _mean_wait_days("first_slot", drive.capacity).alias("serial_mean_wait"),
        _mean_wait_days("0", drive.capacity).alias("parallel_mean_wait"),
    )


def build_date_range_columns(
    drive: Drive, first_day: Column, last_day: Column
) -> list[Column]:
    """Build the report columns for a date range given as day offsets from the drive's start."""
    return [
        drive.date_of_day(first_day).alias("first_day"),
        drive.date_of_day(last_day).alias("last_day"),
        format_elapsed_days(last_day - first_day).alias("time_taken"),
    ]


def _select_report_columns(
    queue: DataFrame, by: list[str], date_range_columns: list[Column]
) -> DataFrame:
    return queue.select(
        col("place").alias("idx"),
        *quote_identifiers(by),
        "population",
        *date_range_columns,
    )


def _mean_wait_days(first_slot: str, capacity: int) -> Column:
    """Compute the mean day offset of ``population`` consecutive slots using an arithmetic series.

    Measured from the start of the first slot's day, the range splits into full days and a remainder.
    """
    end_offset = f"({first_slot} % {capacity} + population)"
    full_days = f"double({end_offset} div {capacity})"
    remaining_slots = f"({end_offset} % {capacity})"
    wait_until_first_day = f"double({first_slot} div {capacity}) * population"
    wait_from_first_day = f"{capacity} * {full_days} * ({full_days} - 1) / 2 + {full_days} * {remaining_slots}"
    return expr(f"({wait_until_first_day} + {wait_from_first_day}) / population")
