"""Audit two-dose course records and schedule missing second doses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    datediff,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from slot_planner.arguments import to_date_value, require_integer
from slot_planner.drive import Drive
from slot_planner.functions.identity import person_key
from slot_planner.operators.rows import deduplicate_feed
from slot_planner.operators.waiting import fill_free_slots
from slot_planner.scratch import checkpoint_table

DAYS_BETWEEN_DOSES = 21


def audit_courses(
    visits: DataFrame, today: date | str, gap_days: int = DAYS_BETWEEN_DOSES
) -> DataFrame:
    """Return one row per dosed ``person`` with dose dates, a ``repeated_doses`` count and a ``status``.

    Valid courses are ``complete``, ``waiting`` or ``overdue``. Records that need review are flagged
    ``no_first_dose``, or ``too_soon`` or ``out_of_order`` based on the date of the second dose.
    """
    require_integer(gap_days, "gap_days", minimum=0)
    today = to_date_value(today, "today")
    doses = _with_person_key(visits).filter(
        "given_at IS NOT NULL AND dose_no IN (1, 2)"
    )
    courses = (
        deduplicate_feed(doses, "visit_id", "person", "dose_no", "given_at")
        .groupBy("person")
        .agg(
            expr("min(date(given_at)) FILTER (WHERE dose_no = 1) AS first_dose_day"),
            expr("min(date(given_at)) FILTER (WHERE dose_no = 2) AS second_dose_day"),
            expr("count(*) - if(min(dose_no) = max(dose_no), 1, 2) AS repeated_doses"),
        )
    )
    actual_gap_days = datediff("second_dose_day", "first_dose_day")
    status = (
        when(isnull("first_dose_day"), "no_first_dose")
        .when(actual_gap_days < 0, "out_of_order")
        .when(actual_gap_days < gap_days, "too_soon")
        .when(actual_gap_days.isNotNull(), "complete")
        .when(date_add("first_dose_day", gap_days) < today, "overdue")
        .otherwise("waiting")
    )
    return courses.withColumn("status", status)


def second_dose_schedule(
    visits: DataFrame, drive: Drive, gap_days: int = DAYS_BETWEEN_DOSES
) -> DataFrame:
    """Assign a ``slot_day`` to each person with a first dose and no given or upcoming second dose.

    ``due_day`` is ``gap_days`` after the earliest first dose, or the drive's start if later.
    People are scheduled in the city of that dose, in first-dose order, using the capacity left
    after active bookings. ``slot_day`` is null when the city is null.
    """
    require_integer(gap_days, "gap_days", minimum=0)
    is_active_booking = (col("booked_day") >= drive.start) & expr(
        "NOT outcome <=> 'cancelled'"
    )
    is_given = isnotnull("given_at")
    dose_no = col("dose_no")
    pending = (
        _with_person_key(visits)
        .groupBy("person")
        .agg(
            F.min(
                when((dose_no == 1) & is_given, struct("given_at", "visit_id", "city"))
            ).alias("first_dose"),
            count_if((dose_no == 2) & (is_given | is_active_booking)).alias(
                "second_doses"
            ),
        )
        .filter("first_dose IS NOT NULL AND second_doses = 0")
        .select("first_dose.*", "person")
    )
    due_offset = greatest(drive.day_of_date(to_date("given_at")) + gap_days, lit(0))
    pending = checkpoint_table(pending.withColumn("due", due_offset))

    active_bookings = deduplicate_feed(
        visits.filter(is_active_booking), "visit_id", "city", "booked_day"
    )
    scheduled = fill_free_slots(
        pending.filter("city IS NOT NULL").withColumn("day", col("due")),
        active_bookings.withColumn("day", drive.day_of_date("booked_day")),
        by="city",
        order_by=["given_at", "visit_id"],
        capacity=drive.capacity,
    )
    return scheduled.unionByName(
        pending.filter("city IS NULL"), allowMissingColumns=True
    ).select(
        "person",
        "city",
        to_date("given_at").alias("first_dose_day"),
        drive.date_of_day("due").alias("due_day"),
        drive.date_of_day("day").alias("slot_day"),
    )


def _with_person_key(visits: DataFrame) -> DataFrame:
    return visits.withColumn("person", person_key()).filter("person IS NOT NULL")
