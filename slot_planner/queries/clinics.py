"""Schedules and audits that use per-city clinic settings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slot_planner.plans import clinics
from slot_planner.queries.shared_sql import (
    QUEUE_CTE,
    ROSTER_COLUMNS_SQL,
    START_DATE_EXPR,
)
from slot_planner.sources.tables import read_table

DEADLINE = date(2021, 9, 30)
CITIES = "cities AS (SELECT city, count(*) AS population FROM employees WHERE city IS NOT NULL GROUP BY city)"
IS_OPEN = "NOT coalesce(day < opening_day, false) AND NOT coalesce(list_contains(closed_days, day), false)"

CLINIC_CALENDAR_SCHEDULE_SQL = f"""
WITH {QUEUE_CTE}, {CITIES},
settings AS (SELECT *, coalesce(daily_capacity, 100) AS capacity FROM cities LEFT JOIN clinics USING (city)),
days AS (
    SELECT *, greatest({START_DATE_EXPR}, opening_day) + unnest(range(population + coalesce(len(closed_days), 0)))::INT AS day
    FROM settings),
open_days AS (
    SELECT city, day AS slot_day, row_number() OVER (PARTITION BY city ORDER BY day) - 1 AS open_day
    FROM days WHERE {IS_OPEN}),
waiting AS (
    SELECT {ROSTER_COLUMNS_SQL}, if(capacity >= 1, (row_num - 1) // capacity, NULL) AS open_day
    FROM queue JOIN settings USING (city))
SELECT {ROSTER_COLUMNS_SQL}, slot_day FROM waiting LEFT JOIN open_days USING (city, open_day)"""


def clinic_calendar_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the parallel schedule using each city's capacity, opening day and closed days."""
    return clinics.clinic_calendar_schedule(*_read_roster_and_clinics(spark, data_dir))


DEADLINE_CAPACITY_SQL = f"""
WITH {CITIES},
days AS (
    SELECT *, {START_DATE_EXPR} + unnest(range(DATE '{DEADLINE}' - {START_DATE_EXPR} + 1))::INT AS day
    FROM cities LEFT JOIN clinics USING (city)),
needs AS (
    SELECT city, population, greatest(coalesce(daily_capacity, 100), 0) AS capacity,
           count(*) FILTER ({IS_OPEN}) AS open_days
    FROM days GROUP BY ALL)
SELECT city, population, open_days,
       if(open_days > 0, ceil(population / open_days)::BIGINT, NULL) AS needed_capacity,
       if(open_days > 0, greatest(needed_capacity - capacity, 0), NULL) AS extra_capacity
FROM needs"""


def deadline_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum daily capacity each city needs to finish by 2021-09-30."""
    return clinics.deadline_capacity(
        *_read_roster_and_clinics(spark, data_dir), DEADLINE
    )


CAPACITY_AUDIT_SQL = f"""
WITH days AS (
    SELECT city, booked_day AS day, count(DISTINCT visit_id) AS booked FROM visits
    WHERE city IS NOT NULL AND booked_day IS NOT NULL AND outcome IS DISTINCT FROM 'cancelled'
    GROUP BY ALL)
SELECT city, day AS booked_day, booked,
       if({IS_OPEN}, greatest(coalesce(daily_capacity, 100), 0), 0)::BIGINT AS capacity,
       greatest(booked - capacity, 0) AS excess
FROM days LEFT JOIN clinics USING (city)"""


def capacity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check manual bookings against each city's daily capacity and calendar."""
    return clinics.capacity_audit(
        read_table(spark, data_dir, "visits"), read_table(spark, data_dir, "clinics")
    )


CLINIC_REFERRAL_REPORT_SQL = f"""
WITH RECURSIVE {CITIES},
referrals AS (SELECT city AS stop, refers_to FROM clinics WHERE refers_to IS NOT NULL),
walk AS (
    SELECT city, city AS stop, [city] AS seen FROM cities
    UNION ALL
    SELECT city, refers_to, list_append(seen, refers_to) FROM walk JOIN referrals USING (stop)
    WHERE NOT list_contains(seen, refers_to)),
ends AS (
    SELECT city, stop AS clinic_city, (len(seen) - 1)::INT AS hops FROM walk
    WHERE stop NOT IN (SELECT stop FROM referrals)),
queued AS (
    SELECT *, sum(population) OVER (PARTITION BY clinic_city ORDER BY population DESC, city) AS served,
           if(clinic_city IS NULL OR daily_capacity < 1, NULL, coalesce(daily_capacity, 100)) AS capacity
    FROM cities LEFT JOIN ends USING (city)
    LEFT JOIN (SELECT city AS clinic_city, daily_capacity FROM clinics) USING (clinic_city))
SELECT city, population, clinic_city, hops,
       {START_DATE_EXPR} + ((served - population) // capacity)::INT AS first_day,
       {START_DATE_EXPR} + ((served - 1) // capacity)::INT AS last_day
FROM queued"""


def clinic_referral_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each city's referral chain to its final clinic, and report the city's date range there."""
    return clinics.referral_report(*_read_roster_and_clinics(spark, data_dir))


def _read_roster_and_clinics(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "employees"), read_table(
        spark, data_dir, "clinics"
    )
