"""Capacity-limited scheduling on Spark: assign people to a limited number of daily slots.

This module exports the main API for planning a drive. See the subpackages for everything else.
"""

from slot_planner.drive import Drive
from slot_planner.functions.dates import register_functions, slot_date, slot_date_text
from slot_planner.operators.density import group_density
from slot_planner.operators.numbering import (
    positional_join,
    with_batches,
    with_group_index,
    with_row_index,
)
from slot_planner.operators.rows import preview, replicate, union_all
from slot_planner.operators.shuffling import shuffle_rows
from slot_planner.plans.priority import drive_plan
from slot_planner.plans.reports import parallel_report, schedule_report, serial_report
from slot_planner.plans.run import report_serial_drive, run_drive
from slot_planner.plans.schedules import (
    parallel_schedule,
    serial_schedule,
    slot_calendar,
)
from slot_planner.sources.csv_output import write_lists, write_report
from slot_planner.views import register_views, run_sql

__all__ = [
    "Drive",
    "drive_plan",
    "group_density",
    "parallel_report",
    "parallel_schedule",
    "positional_join",
    "preview",
    "register_functions",
    "register_views",
    "replicate",
    "report_serial_drive",
    "run_drive",
    "run_sql",
    "schedule_report",
    "serial_report",
    "serial_schedule",
    "shuffle_rows",
    "slot_calendar",
    "slot_date",
    "slot_date_text",
    "union_all",
    "with_batches",
    "with_group_index",
    "with_row_index",
    "write_lists",
    "write_report",
]
