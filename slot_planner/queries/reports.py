"""Reports on city schedules and resource demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slot_planner.plans import demand, employers, reports, scenarios, teams
from slot_planner.queries.shared_sql import (
    QUEUE_CTE,
    START_DATE_EXPR,
    TIME_TAKEN_EXPR,
    parse_date_sql,
)
from slot_planner.scratch import new_scratch_path
from slot_planner.sources.csv_output import save_report
from slot_planner.sources.stored_table import StoredTable
from slot_planner.sources.tables import read_table

TEAMS = 16
CITY_DAYS = """
city_days AS (
    SELECT row_number() OVER (ORDER BY min(row_idx)) - 1 AS idx, city,
           min({day}) AS first_day, max({day}) AS last_day
    FROM queue GROUP BY city)"""

SERIAL_REPORT_SQL = f"WITH {QUEUE_CTE}, {CITY_DAYS.format(day='serial_day')} SELECT *, {TIME_TAKEN_EXPR} FROM city_days"


def serial_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each city's first day, last day and elapsed time in the serial drive as CSV."""
    report = reports.serial_report(read_table(spark, data_dir, "employees"))
    return save_report(
        report.drop("population"), new_scratch_path(spark, "serial-report")
    )


PARALLEL_REPORT_SQL = f"WITH {QUEUE_CTE}, {CITY_DAYS.format(day='parallel_day')} SELECT *, {TIME_TAKEN_EXPR} FROM city_days"


def parallel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each city's first day, last day and elapsed time in the parallel drive as CSV."""
    report = reports.parallel_report(read_table(spark, data_dir, "employees"))
    return save_report(
        report.drop("population"), new_scratch_path(spark, "parallel-report")
    )


STATE_CITY_REPORT_SQL = f"""
WITH placed AS (
    SELECT state, city, count(*) OVER (PARTITION BY state, city) AS population
    FROM employees WHERE state IS NOT NULL AND city IS NOT NULL),
served AS (
    SELECT *, {START_DATE_EXPR} + ((row_number() OVER (ORDER BY population DESC, state, city) - 1) // 100)::INT AS day
    FROM placed)
SELECT *, {TIME_TAKEN_EXPR}
FROM (SELECT state, city, population, min(day) AS first_day, max(day) AS last_day FROM served GROUP BY ALL)"""


def state_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serial report by state and city to distinguish cities with the same name."""
    return reports.serial_report(
        read_table(spark, data_dir, "employees"), by=["state", "city"]
    ).drop("idx")


DENSITY_TIERS_SQL = f"""
WITH {QUEUE_CTE}
SELECT population, count(DISTINCT city) AS cities, sequence,
       min(serial_day) AS first_day, max(serial_day) AS last_day
FROM queue GROUP BY population, sequence"""


def density_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the serial schedule by tiers of cities with equal population."""
    return reports.density_tiers(read_table(spark, data_dir, "employees"))


SERIAL_VS_PARALLEL_SQL = f"""
WITH {QUEUE_CTE}
SELECT city, population, max(serial_day) AS serial_last_day, max(parallel_day) AS parallel_last_day,
       max(serial_day) - max(parallel_day) AS days_saved,
       avg(serial_day - {START_DATE_EXPR}) AS serial_mean_wait, avg(parallel_day - {START_DATE_EXPR}) AS parallel_mean_wait
FROM queue GROUP BY city, population"""


def serial_vs_parallel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's completion date and mean wait between the serial and parallel schedules."""
    return reports.compare_schedules(read_table(spark, data_dir, "employees"))


DAILY_DOSE_DEMAND_SQL = f"""
WITH {QUEUE_CTE},
served AS (
    SELECT 'serial' AS queue_mode, serial_day AS slot_day, city FROM queue
    UNION ALL
    SELECT 'parallel', parallel_day, city FROM queue)
SELECT queue_mode, slot_day, count(*) AS doses, count(DISTINCT city) AS cities,
       (sum(count(*)) OVER (PARTITION BY queue_mode ORDER BY slot_day))::BIGINT AS doses_so_far
FROM served GROUP BY queue_mode, slot_day"""


def daily_dose_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the doses required and cities served per day for each schedule."""
    return demand.daily_dose_demand(read_table(spark, data_dir, "employees"))


SERIAL_DELIVERY_PLAN_SQL = f"""
WITH {QUEUE_CTE}
SELECT serial_day AS slot_day, city,
       row_number() OVER (PARTITION BY serial_day ORDER BY min(row_idx)) AS stop_no,
       count(*) AS doses,
       (population - sum(count(*)) OVER (PARTITION BY city ORDER BY serial_day))::BIGINT AS remaining
FROM queue GROUP BY serial_day, city, population"""


def serial_delivery_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the doses to deliver per city and day in the serial drive."""
    return demand.serial_delivery_plan(read_table(spark, data_dir, "employees"))


EMPLOYER_REPORT_SQL = f"""
WITH {QUEUE_CTE},
staff AS (SELECT *, count(*) OVER (PARTITION BY company_name, parallel_day) AS away FROM queue)
SELECT company_name, count(*) AS people, count(DISTINCT city) AS cities,
       min(parallel_day) AS first_day, max(parallel_day) AS last_day,
       first(parallel_day ORDER BY away DESC, parallel_day) AS peak_day, max(away) AS peak_people
FROM staff GROUP BY company_name"""


def employer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each employer's appointment date range and peak absence day in the parallel drive."""
    return employers.employer_report(read_table(spark, data_dir, "employees"))


SCENARIO_SWEEP_SQL = f"""
WITH {QUEUE_CTE},
cities AS (SELECT city, population, min(row_idx) - 1 AS ahead FROM queue GROUP BY city, population),
valid AS (
    SELECT scenario_id, queue_mode, {parse_date_sql("start_day")} AS start, capacity, coalesce(copies, 100) AS times
    FROM drive_scenarios
    WHERE queue_mode IN ('serial', 'parallel') AND capacity >= 1 AND times >= 1 AND start IS NOT NULL),
runs AS (SELECT *, unnest((SELECT list(valid) FROM valid), recursive := true) FROM cities),
days AS (
    SELECT scenario_id, city, start, if(queue_mode = 'serial', ahead, 0) * times AS slots_before,
           slots_before // capacity + 1 AS first_day_no,
           (slots_before + population * times - 1) // capacity + 1 AS last_day_no
    FROM runs)
SELECT scenario_id, city, first_day_no, last_day_no,
       if(first_day_no - 1 <= DATE '9999-12-31' - start, start + (first_day_no - 1)::INT, NULL) AS first_day,
       if(last_day_no - 1 <= DATE '9999-12-31' - start, start + (last_day_no - 1)::INT, NULL) AS last_day
FROM days"""


def scenario_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city report for each valid what-if scenario and quarantine invalid scenarios."""
    return scenarios.sweep_scenarios(
        read_table(spark, data_dir, "employees"),
        read_table(spark, data_dir, "drive_scenarios"),
        quarantine=StoredTable(spark, new_scratch_path(spark, "invalid-scenarios")),
    )


def team_schedule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's team and dates when cities are assigned greedily to 16 teams, largest first."""
    return teams.team_schedule_report(read_table(spark, data_dir, "employees"), TEAMS)
