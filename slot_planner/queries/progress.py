"""Drive progress queries: administered doses, unmet need and late hires."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slot_planner.drive import Drive
from slot_planner.functions.identity import person_key
from slot_planner.plans import courses, eligibility, progress, supply, top_up
from slot_planner.plans.schedules import parallel_schedule
from slot_planner.queries.shared_sql import (
    PERSON_KEY_EXPR,
    QUEUE_CTE,
    ROSTER_COLUMNS_SQL,
    START_DATE_EXPR,
    TIME_TAKEN_EXPR,
    build_queue_cte,
    seconds_between_sql,
)
from slot_planner.scratch import new_scratch_path
from slot_planner.sources.stored_table import StoredTable
from slot_planner.sources.tables import read_table

CATCH_UP_DRIVE = Drive(start=date(2022, 1, 1))
DOSED = f"dosed AS (SELECT {PERSON_KEY_EXPR} AS person, dose_no FROM visits WHERE given_at IS NOT NULL AND person IS NOT NULL)"

DOSE_SPAN_REPORT_SQL = f"""
WITH bounds AS (
    SELECT city, min(given_at) AS first_at, max(given_at) AS last_at,
           min(given_at::DATE) AS first_day, max(given_at::DATE) AS last_day
    FROM visits WHERE given_at IS NOT NULL GROUP BY city)
SELECT city, first_at, last_at, {seconds_between_sql("first_at", "last_at")} AS span_s, {TIME_TAKEN_EXPR} FROM bounds"""


def dose_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's first and last dose timestamps and the time between them."""
    return progress.dose_span_report(read_table(spark, data_dir, "visits"))


CITY_COVERAGE_SQL = f"""
WITH {DOSED},
people AS (SELECT DISTINCT city, {PERSON_KEY_EXPR} AS person FROM employees WHERE city IS NOT NULL AND person IS NOT NULL)
SELECT city, count(*) AS people,
       count(*) FILTER (person IN (SELECT person FROM dosed)) AS covered,
       count(*) FILTER (person IN (SELECT person FROM dosed WHERE dose_no = 2)) AS completed,
       avg((person IN (SELECT person FROM dosed))::INT) AS coverage
FROM people GROUP BY city"""


def city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of people on each city's roster who have received a dose."""
    return progress.city_coverage(*_read_roster_and_visits(spark, data_dir))


PLAN_VS_ACTUAL_SQL = f"""
WITH {QUEUE_CTE},
events AS (
    SELECT city, parallel_day AS slot_day, 1 AS change FROM queue
    UNION ALL
    SELECT city, given_at::DATE, -1 FROM (SELECT DISTINCT * FROM visits)
    WHERE dose_no = 1 AND city IS NOT NULL AND given_at IS NOT NULL)
SELECT city, slot_day, count(*) FILTER (change = 1) AS planned, count(*) FILTER (change = -1) AS given,
       (sum(sum(change)) OVER (PARTITION BY city ORDER BY slot_day))::BIGINT AS behind
FROM events GROUP BY city, slot_day"""


def plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative shortfall of first doses against the parallel schedule, per city and day."""
    return progress.plan_vs_actual(*_read_roster_and_visits(spark, data_dir))


CATCH_UP_SCHEDULE_SQL = f"""
WITH {DOSED},
undosed AS (SELECT * FROM employees WHERE {PERSON_KEY_EXPR} IS NULL OR {PERSON_KEY_EXPR} NOT IN (SELECT person FROM dosed)),
{build_queue_cte("undosed")}
SELECT {ROSTER_COLUMNS_SQL}, population AS remaining, DATE '2022-01-01' + ((row_idx - 1) // 100)::INT AS slot_day FROM queue"""


def catch_up_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule a second serial drive, starting 2022-01-01, for everyone without a recorded dose."""
    return progress.catch_up_schedule(
        *_read_roster_and_visits(spark, data_dir), CATCH_UP_DRIVE
    )


SUPPLY_ALLOCATION_SQL = f"""
WITH {DOSED},
needs AS (
    SELECT city, count(*) AS need, sum(count(*)) OVER () AS total FROM employees
    WHERE city IS NOT NULL AND ({PERSON_KEY_EXPR} IS NULL OR {PERSON_KEY_EXPR} NOT IN (SELECT person FROM dosed)) GROUP BY city),
shares AS (SELECT *, total * 3 // 10 AS supply, supply * need // total AS whole FROM needs)
SELECT city, need,
       (whole + (row_number() OVER (ORDER BY supply * need % total DESC, need DESC, city)
                 <= supply - sum(whole) OVER ())::INT)::BIGINT AS doses
FROM shares"""


def supply_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate a supply covering 30% of total unmet need across cities, in proportion to their need."""
    needs = supply.compute_unmet_need(*_read_roster_and_visits(spark, data_dir))
    return supply.allocate_supply(needs, needs.rows * 3 // 10)


DOSE_ELIGIBILITY_AUDIT_SQL = f"""
WITH doses AS (SELECT DISTINCT visit_id, {PERSON_KEY_EXPR} AS person, city, given_at FROM visits WHERE given_at IS NOT NULL),
changes AS (SELECT *, {PERSON_KEY_EXPR} AS person FROM roster_changes WHERE change_type IN ('hire', 'update', 'leave')),
listed AS (SELECT {PERSON_KEY_EXPR} AS person, list(DISTINCT city) AS cities FROM employees GROUP BY ALL),
latest AS (
    SELECT doses.*, change_id, change_type, if(change_id IS NULL, cities, [changes.city]) AS cities
    FROM doses LEFT JOIN changes ON changes.person = doses.person AND changed_at <= given_at
               LEFT JOIN listed ON listed.person = doses.person
    QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT visit_id, person, city, change_id,
       CASE WHEN person IS NULL THEN 'no_person'
            WHEN change_type = 'leave' THEN 'left'
            WHEN cities IS NULL THEN 'not_listed'
            WHEN city IS NULL OR list_count(cities) = 0 THEN 'no_city'
            WHEN list_contains(cities, city) THEN 'ok'
            ELSE 'other_city' END AS verdict
FROM latest"""


def dose_eligibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag doses given to former employees, unlisted people or another city's staff, using the roster as of each dose."""
    roster, visits = _read_roster_and_visits(spark, data_dir)
    return eligibility.dose_eligibility_audit(
        visits, roster, read_table(spark, data_dir, "roster_changes")
    )


DOSE_COURSE_AUDIT_SQL = f"""
WITH doses AS (
    SELECT DISTINCT visit_id, {PERSON_KEY_EXPR} AS person, dose_no, given_at::DATE AS day FROM visits
    WHERE given_at IS NOT NULL AND dose_no IN (1, 2) AND person IS NOT NULL),
people AS (
    SELECT person, min(day) FILTER (dose_no = 1) AS first_dose_day, min(day) FILTER (dose_no = 2) AS second_dose_day,
           count(*) - count(DISTINCT dose_no) AS repeated_doses
    FROM doses GROUP BY person)
SELECT *, CASE WHEN first_dose_day IS NULL THEN 'no_first_dose'
               WHEN second_dose_day < first_dose_day THEN 'out_of_order'
               WHEN second_dose_day < first_dose_day + 21 THEN 'too_soon'
               WHEN second_dose_day IS NOT NULL THEN 'complete'
               WHEN first_dose_day + 21 < DATE '2022-01-01' THEN 'overdue'
               ELSE 'waiting' END AS status
FROM people"""


def dose_course_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dosed person's two-dose course status as of 2022-01-01, including any record anomalies."""
    return courses.audit_courses(
        read_table(spark, data_dir, "visits"), CATCH_UP_DRIVE.start
    )


def second_dose_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign unbooked second doses to free slots on or after 2022-01-01."""
    return courses.second_dose_schedule(
        read_table(spark, data_dir, "visits"), CATCH_UP_DRIVE
    )


LATE_HIRE_TOP_UP_SQL = f"""
WITH listed AS (SELECT city, {PERSON_KEY_EXPR} AS person FROM employees),
newcomers AS (
    SELECT * FROM (SELECT {PERSON_KEY_EXPR} AS person, * FROM roster_changes) ANTI JOIN listed USING (person)
    WHERE change_type = 'hire' AND city IS NOT NULL AND person IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person ORDER BY changed_at, change_id) = 1),
turns AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY changed_at, change_id) AS turn,
           greatest((changed_at::DATE + 1 - {START_DATE_EXPR}) * 100, population, 0) AS earliest_slot
    FROM newcomers LEFT JOIN (SELECT city, count(*) AS population FROM listed GROUP BY city) USING (city))
SELECT person, change_id, city,
       {START_DATE_EXPR} + ((turn + max(earliest_slot - turn) OVER (PARTITION BY city ORDER BY turn)) // 100)::INT AS slot_day
FROM turns"""


def late_hire_top_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the parallel schedule, then assign new hires to its free slots without rescheduling anyone."""
    roster = read_table(spark, data_dir, "employees")
    appended_rows = top_up.top_up_schedule(
        _publish_parallel_schedule(roster),
        roster,
        read_table(spark, data_dir, "roster_changes"),
    )
    return appended_rows.select(
        person_key().alias("person"), "change_id", "city", "slot_day"
    )


def amended_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the parallel schedule, then reassign vacated slots to hires and transfers without rescheduling anyone else."""
    published = _publish_parallel_schedule(read_table(spark, data_dir, "employees"))
    return top_up.amend_schedule(
        published.read(), read_table(spark, data_dir, "roster_changes")
    )


def _publish_parallel_schedule(roster: DataFrame) -> StoredTable:
    table = StoredTable(
        roster.sparkSession, new_scratch_path(roster.sparkSession, "published-schedule")
    )
    top_up.publish_schedule(parallel_schedule(roster), table)
    return table


def _read_roster_and_visits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "employees"), read_table(
        spark, data_dir, "visits"
    )
