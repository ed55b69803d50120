"""Apply roster changes incrementally to a published parallel schedule, without rescheduling anyone else."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from slot_planner.drive import DEFAULT_DRIVE, Drive
from slot_planner.functions.identity import person_key
from slot_planner.operators.joins import lookup_join
from slot_planner.operators.rows import get_first_per_key, union_all
from slot_planner.operators.waiting import fill_free_slots
from slot_planner.roster.changes import (
    CHANGE_ORDER,
    IS_ACTIVE,
    RECORD_COLUMNS,
    get_latest_changes,
)
from slot_planner.scratch import checkpoint_table
from slot_planner.sources.stored_table import StoredTable
from slot_planner.sources.tables import ROSTER_COLUMNS


def publish_schedule(schedule: DataFrame, table: StoredTable) -> None:
    """Overwrite ``table`` with a baseline schedule for incremental updates, setting ``change_id`` to null."""
    table.replace(
        schedule.select(
            *ROSTER_COLUMNS, "slot_day", lit(None).cast("long").alias("change_id")
        )
    )


def top_up_schedule(
    table: StoredTable,
    roster: DataFrame,
    changes: DataFrame,
    drive: Drive = DEFAULT_DRIVE,
) -> DataFrame:
    """Append hires missing from ``roster`` to the stored schedule, and return all rows appended so far.

    In hire order, each person gets their city's first free slot after their hire date. Free slots
    are derived from the stored schedule, including earlier appends. Existing rows are unchanged,
    and people who are already scheduled are skipped.
    """
    schedule = table.read()
    new_hires = checkpoint_table(
        _get_new_hires(changes, roster.select("email").union(schedule.select("email")))
    )
    if not new_hires.isEmpty():
        table.append(_assign_free_slots(new_hires, schedule, drive))
    return table.read().filter("change_id IS NOT NULL")


def amend_schedule(
    schedule: DataFrame, changes: DataFrame, drive: Drive = DEFAULT_DRIVE
) -> DataFrame:
    """Return the schedule with hires, updates and departures applied, and ``change_id`` set on changed rows.

    A full recompute would shift most people's dates. Instead, a changed person who stays in their
    city keeps their earliest slot there, and all other slots of changed people are released.
    People who are new to a city then get its first free slot after their change date, in change
    order.
    """
    latest_changes = checkpoint_table(
        get_latest_changes(changes.select(*RECORD_COLUMNS))
    )
    slots = schedule.withColumn("person", person_key())
    flagged_slots = lookup_join(
        slots,
        latest_changes.selectExpr("person", "true AS touched"),
        "person",
        "left",
        reused=True,
    )
    earliest_slots = (
        flagged_slots.filter("touched")
        .groupBy("person", "city")
        .agg(F.min("slot_day").alias("slot_day"))
    )
    changed_rows = checkpoint_table(
        latest_changes.filter(f"{IS_ACTIVE} AND city IS NOT NULL").join(
            earliest_slots, ["person", "city"], "left"
        )
    )

    unchanged_rows = flagged_slots.filter("touched IS NULL").select(schedule.columns)
    retained_slots = union_all(
        unchanged_rows,
        changed_rows.filter("slot_day IS NOT NULL").select(schedule.columns),
    )
    return union_all(
        retained_slots,
        _assign_free_slots(
            changed_rows.filter("slot_day IS NULL"), retained_slots, drive
        ),
    )


def _assign_free_slots(
    people: DataFrame, schedule: DataFrame, drive: Drive
) -> DataFrame:
    """Return new schedule rows that assign each person their city's first free slot after their change date."""
    arrivals = people.withColumn("day", drive.day_after("changed_at"))
    bookings = schedule.select(
        "city", drive.day_of_date("slot_day").alias("day")
    ).dropna()
    assignments = fill_free_slots(
        arrivals, bookings, "city", CHANGE_ORDER, drive.capacity
    )
    return assignments.withColumn("slot_day", drive.date_of_day("day")).select(
        schedule.columns
    )


def _get_new_hires(changes: DataFrame, existing_people: DataFrame) -> DataFrame:
    hires = changes.filter("change_type = 'hire' AND city IS NOT NULL")
    hires = hires.select(
        person_key().alias("person"), *CHANGE_ORDER, *ROSTER_COLUMNS
    ).filter("person IS NOT NULL")
    # There are usually few hires, so use them as the lookup side to avoid shuffling the larger table.
    existing_hires = lookup_join(
        existing_people.select(person_key().alias("person")),
        hires.select("person").distinct(),
        "person",
    )
    return (
        get_first_per_key(hires, "person", CHANGE_ORDER)
        .join(existing_hires.distinct(), "person", "anti")
        .drop("person")
    )
