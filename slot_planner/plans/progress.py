"""Progress reports that compare recorded doses with the roster and the plan.

A dose is any visit with a non-null ``given_at``, regardless of its recorded outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, greatest, least, lit, to_date

from slot_planner.drive import DEFAULT_DRIVE, Drive
from slot_planner.functions.columns import quote_identifiers
from slot_planner.functions.dates import duration_seconds, format_date_span
from slot_planner.functions.identity import person_key
from slot_planner.operators.census import count_by_group
from slot_planner.operators.joins import lookup_join
from slot_planner.operators.ranges import expand_range
from slot_planner.operators.rows import deduplicate_feed
from slot_planner.plans.schedules import serial_schedule


def dose_span_report(visits: DataFrame) -> DataFrame:
    """Return each city's first and last dose timestamps, and the duration in seconds and as text."""
    bounds = (
        visits.filter("given_at IS NOT NULL")
        .groupBy("city")
        .agg(F.min("given_at").alias("first_at"), F.max("given_at").alias("last_at"))
    )
    return bounds.withColumns(
        {
            "span_s": duration_seconds("first_at", "last_at"),
            "time_taken": format_date_span("first_at", "last_at"),
        }
    )


def dosed_people(visits: DataFrame) -> DataFrame:
    """Return one row per dosed ``person``, with a flag for whether they have ``completed`` the course."""
    doses = visits.filter("given_at IS NOT NULL").select(
        person_key().alias("person"), "dose_no"
    )
    return (
        doses.filter("person IS NOT NULL")
        .groupBy("person")
        .agg(expr("bool_or(dose_no <=> 2) AS completed"))
    )


def city_coverage(roster: DataFrame, visits: DataFrame) -> DataFrame:
    """Count each city's distinct ``people``, and those with any dose or a second dose, wherever given."""
    person_cities = roster.select("city", person_key().alias("person")).dropna()
    dose_status = lookup_join(
        person_cities, dosed_people(visits), "person", "left"
    ).distinct()
    city_counts = dose_status.groupBy("city").agg(
        count("*").alias("people"),
        count("completed").alias("covered"),
        count_if("completed").alias("completed"),
    )
    return city_counts.withColumn("coverage", expr("covered / people"))


def catch_up_schedule(roster: DataFrame, visits: DataFrame, drive: Drive) -> DataFrame:
    """Build a serial schedule for rows with no recorded dose; ``remaining`` is their count per city."""
    keyed_roster = roster.filter("city IS NOT NULL").withColumn("person", person_key())
    undosed = lookup_join(
        keyed_roster,
        dosed_people(visits).select("person"),
        "person",
        "anti",
        reused=True,
    )
    schedule = serial_schedule(undosed.drop("person"), drive)
    return schedule.selectExpr(
        *quote_identifiers(roster.columns), "population AS remaining", "slot_day"
    )


def plan_vs_actual(
    roster: DataFrame, visits: DataFrame, drive: Drive = DEFAULT_DRIVE
) -> DataFrame:
    """Compare first doses ``planned`` by the parallel schedule with those ``given``, per city and day.

    ``behind`` is the cumulative shortfall. The planned running total has a closed form, so the only
    window runs over each city's start day and dose days. The planned days in between, whose number
    grows with the roster, are generated afterwards.
    """
    first_doses = visits.filter(
        "dose_no = 1 AND city IS NOT NULL AND given_at IS NOT NULL"
    )
    dose_days = deduplicate_feed(first_doses, "visit_id", "city", "given_at").select(
        "city", drive.day_of_date(to_date("given_at")).alias("day"), lit(0), lit(1)
    )
    start_rows = count_by_group(roster.filter("city IS NOT NULL")).selectExpr(
        "city", "0L AS day", "population", "0 AS given"
    )
    daily_counts = (
        start_rows.union(dose_days)
        .groupBy("city", "day")
        .agg(F.sum("population").alias("population"), F.sum("given").alias("given"))
    )
    day_ranges = daily_counts.selectExpr(
        "city",
        "day AS first_day",
        "given",
        "sum(population) OVER (PARTITION BY city ORDER BY day) AS population",
        "sum(given) OVER (PARTITION BY city ORDER BY day) AS given_so_far",
        "lead(day) OVER (PARTITION BY city ORDER BY day) AS next_day",
    )
    last_day = greatest(
        "first_day", least("next_day", drive.days_needed("population")) - 1
    )

    def planned_before_sql(day: str) -> str:
        return f"least(greatest({day}, 0) * {drive.capacity}, population)"

    daily_progress = expand_range(day_ranges, "first_day", last_day, "day").select(
        "city",
        drive.date_of_day("day").alias("slot_day"),
        expr(
            f"{planned_before_sql('day + 1')} - {planned_before_sql('day')} AS planned"
        ),
        expr("if(day = first_day, given, 0) AS given"),
        expr(f"{planned_before_sql('day + 1')} - given_so_far AS behind"),
    )
    return daily_progress.filter("planned > 0 OR given > 0")
