"""Queries for drive priority order and employee schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slot_planner.operators.density import group_density
from slot_planner.plans import households, priority, run, schedules
from slot_planner.queries.shared_sql import (
    QUEUE_CTE,
    ROSTER_COLUMNS_SQL,
    ROSTER_ORDER_SQL,
    START_DATE_EXPR,
)
from slot_planner.scratch import new_scratch_path
from slot_planner.sources.tables import read_table

LOTTERY_SEED = 42
PLAN = f"{ROSTER_COLUMNS_SQL}, city_name, population, sequence"
WHOLE_DAYS = "row_idx <= (SELECT count(*) // 100 * 100 FROM queue)"

CITY_DENSITY_SQL = f"WITH {QUEUE_CTE} SELECT * FROM density"


def city_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees per city and rank the cities, largest first."""
    return group_density(read_table(spark, data_dir, "employees")).withColumnRenamed(
        "city", "city_name"
    )


DRIVE_PLAN_SQL = f"WITH {QUEUE_CTE} SELECT {PLAN} FROM queue ORDER BY sequence"


def drive_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with their city's headcount and rank, ordered by rank."""
    return priority.drive_plan(read_table(spark, data_dir, "employees"))


DRIVE_PLAN_PREVIEW_SQL = (
    f"WITH {QUEUE_CTE} SELECT {PLAN} FROM queue ORDER BY row_idx LIMIT 20"
)


def drive_plan_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 employees in the serial queue."""
    return priority.drive_plan_preview(read_table(spark, data_dir, "employees"))


SERIAL_SCHEDULE_SQL = (
    f"WITH {QUEUE_CTE} SELECT {PLAN}, serial_day AS slot_day FROM queue"
)


def serial_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule employees in one queue shared by all cities and register the ``serial_schedule`` view."""
    return schedules.serial_schedule(
        read_table(spark, data_dir, "employees"), view="serial_schedule"
    )


SERIAL_SCHEDULE_FULL_DAYS_SQL = f"{SERIAL_SCHEDULE_SQL} WHERE {WHOLE_DAYS}"


def serial_schedule_full_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serial schedule, dropping the last day if it is only partially filled."""
    return schedules.serial_schedule(
        read_table(spark, data_dir, "employees"), remainder="drop"
    )


UNSCHEDULED_ROWS_SQL = f"""
WITH {QUEUE_CTE}
SELECT {ROSTER_COLUMNS_SQL}, 'no_city' AS reason FROM employees WHERE city IS NULL
UNION ALL
SELECT {ROSTER_COLUMNS_SQL}, 'partial_day' FROM queue WHERE NOT {WHOLE_DAYS}"""


def unscheduled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows excluded from a serial schedule of full days, with the reason for each."""
    return schedules.find_unscheduled_rows(read_table(spark, data_dir, "employees"))


SLOT_CALENDAR_SQL = f"WITH {QUEUE_CTE} SELECT serial_day AS slot_day, row_idx FROM queue WHERE {WHOLE_DAYS}"


def slot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate numbered slots for as many full days as the roster can fill."""
    headcount = (
        read_table(spark, data_dir, "employees").filter("city IS NOT NULL").count()
    )
    return schedules.slot_calendar(spark, headcount, remainder="drop")


PARALLEL_SCHEDULE_SQL = (
    f"WITH {QUEUE_CTE} SELECT {PLAN}, parallel_day AS slot_day FROM queue"
)


def parallel_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule employees in one queue per city and register the ``parallel_schedule`` view."""
    return schedules.parallel_schedule(
        read_table(spark, data_dir, "employees"), view="parallel_schedule"
    )


def lottery_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the parallel schedule with a seeded random order within each city."""
    return schedules.lottery_schedule(
        read_table(spark, data_dir, "employees"), LOTTERY_SEED
    )


def household_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the parallel schedule, assigning employees who share an address to the same day."""
    return households.household_schedule(read_table(spark, data_dir, "employees"))


STATE_QUEUE_SCHEDULE_SQL = f"""
WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY state, city) AS population
    FROM employees WHERE state IS NOT NULL AND city IS NOT NULL)
SELECT *, {START_DATE_EXPR} + ((row_number() OVER in_state - 1) // 100)::INT AS slot_day
FROM placed
WINDOW in_state AS (PARTITION BY state ORDER BY population DESC, city, {ROSTER_ORDER_SQL})"""


def state_queue_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule employees with states running in parallel and each state's cities served sequentially."""
    return schedules.build_regional_schedule(read_table(spark, data_dir, "employees"))


SCHEDULE_CSV_EXPORT_SQL = f"WITH {QUEUE_CTE} SELECT {ROSTER_COLUMNS_SQL}, strftime(parallel_day, '%d/%m/%Y') AS day_text FROM queue"


def schedule_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the parallel schedule as CSV partitioned by state and read it back."""
    return run.export_schedule(
        read_table(spark, data_dir, "employees"),
        new_scratch_path(spark, "schedule-lists"),
    )
