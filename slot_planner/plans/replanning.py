"""Compare plans before and after roster changes, per city and per person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from slot_planner.drive import DEFAULT_DRIVE, Drive
from slot_planner.functions.identity import person_key
from slot_planner.operators.census import GroupCounts
from slot_planner.operators.density import assign_queue_positions
from slot_planner.operators.joins import lookup_join
from slot_planner.operators.rows import union_all
from slot_planner.roster.changes import CHANGE_ORDER, IS_ACTIVE, get_latest_changes
from slot_planner.scratch import checkpoint_table


def replan_after_changes(
    roster: DataFrame, changes: DataFrame, drive: Drive = DEFAULT_DRIVE
) -> DataFrame:
    """Return each city's population and first serial day before and after the changes, and the shift in days.

    Both populations are computed in a single pass over the roster's city and email columns.
    """
    latest_changes = checkpoint_table(
        get_latest_changes(
            changes.select("email", *CHANGE_ORDER, "change_type", "city")
        )
    )
    person_cities = roster.select("city", person_key().alias("person"))
    old_rows = lookup_join(
        person_cities, latest_changes.select("person", "change_id"), "person", "left"
    )
    flagged_rows = union_all(
        old_rows.selectExpr("city", "true AS old", "change_id IS NULL AS new"),
        latest_changes.filter(IS_ACTIVE).selectExpr("city", "false", "true"),
    )
    counts = checkpoint_table(
        flagged_rows.groupBy("city").agg(
            count_if("old").alias("old"), count_if("new").alias("new")
        )
    )

    def compute_start_days(version: str) -> DataFrame:
        city_counts = GroupCounts.of_counts(
            counts.selectExpr("city", f"{version} AS population").filter(
                "population > 0"
            )
        )
        first_day = drive.date_of_slot("first_slot").alias(f"{version}_first_day")
        return assign_queue_positions(city_counts).select(
            "city", col("population").alias(f"{version}_population"), first_day
        )

    return (
        compute_start_days("old")
        .join(compute_start_days("new"), "city", "full")
        .selectExpr(
            "city",
            "coalesce(old_population, 0) AS old_population",
            "coalesce(new_population, 0) AS new_population",
            "old_first_day",
            "new_first_day",
            "bigint(datediff(new_first_day, old_first_day)) AS shift_days",
        )
    )


def change_notices(old_schedule: DataFrame, new_schedule: DataFrame) -> DataFrame:
    """Return the old and new slot for each ``person`` whose appointment is ``added``, ``cancelled`` or ``moved``.

    The earliest slot is used for a person with multiple rows. Rows without an email are dropped
    because they cannot be notified. The schedules are unioned and aggregated rather than joined,
    so partial aggregation collapses heavily duplicated keys before the shuffle.
    """

    def select_slots(schedule: DataFrame, alias: str) -> DataFrame:
        return schedule.select(
            person_key().alias("person"), struct("slot_day", "city").alias(alias)
        )

    return (
        select_slots(old_schedule, "old")
        .unionByName(select_slots(new_schedule, "new"), allowMissingColumns=True)
        .filter("person IS NOT NULL")
        .groupBy("person")
        .agg(F.min("old").alias("old"), F.min("new").alias("new"))
        .filter("NOT old <=> new")
        .selectExpr(
            "person",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'cancelled' ELSE 'moved' END AS notice",
            "old.city AS old_city",
            "old.slot_day AS old_day",
            "new.city AS new_city",
            "new.slot_day AS new_day",
        )
    )
