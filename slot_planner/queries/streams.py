"""Streaming queries that run each job until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slot_planner.queries.shared_sql import (
    UPDATED_ROSTER_CTE,
    QUEUE_CTE,
    START_DATE_EXPR,
    TIME_TAKEN_EXPR,
    seconds_between_sql,
)
from slot_planner.scratch import new_scratch_path
from slot_planner.sources.tables import read_table, stream_table
from slot_planner.streaming.bookings import LiveRequestBookings
from slot_planner.streaming.cities import LiveSerialReport
from slot_planner.streaming.doses import LiveDailyDoses
from slot_planner.streaming.roster import LiveRoster
from slot_planner.streaming.slots import LiveSlotAssignment

STREAM_SERIAL_REPORT_SQL = f"""
WITH {QUEUE_CTE}
SELECT *, {TIME_TAKEN_EXPR}
FROM (SELECT city, population, min(serial_day) AS first_day, max(serial_day) AS last_day FROM queue GROUP BY ALL)"""


def stream_serial_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the serial city report as roster rows arrive."""
    job = LiveSerialReport(spark, new_scratch_path(spark, "live-serial-report"))
    return job.catch_up(stream_table(spark, data_dir, "employees"))


STREAM_ROSTER_UPSERT_SQL = f"WITH {UPDATED_ROSTER_CTE} SELECT * FROM changed_roster"


def stream_roster_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of personnel changes into the stored roster."""
    job = LiveRoster(
        spark,
        new_scratch_path(spark, "live-roster"),
        read_table(spark, data_dir, "employees"),
    )
    return job.catch_up(stream_table(spark, data_dir, "roster_changes"))


# Expected result when all requests arrive in a single micro-batch.
STREAM_SLOT_ASSIGNMENT_SQL = f"""
SELECT request_id, city, row_number() OVER (PARTITION BY city ORDER BY received_at, request_id) AS queue_no,
       {START_DATE_EXPR} + ((queue_no - 1) // 100)::INT AS slot_day
FROM (SELECT DISTINCT * FROM slot_requests) WHERE city IS NOT NULL"""


def stream_slot_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming request the next available slot in its city. Assignments never change."""
    job = LiveSlotAssignment(spark, new_scratch_path(spark, "live-slots"))
    return job.catch_up(stream_table(spark, data_dir, "slot_requests"))


STREAM_DAILY_DOSES_SQL = """
SELECT city, given_at::DATE AS dose_day, count(*) AS doses, count(*) FILTER (dose_no = 1) AS first_doses,
       min(given_at) AS first_at, max(given_at) AS last_at
FROM (SELECT DISTINCT * FROM visits) WHERE given_at IS NOT NULL GROUP BY ALL"""


def stream_daily_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts of administered doses per city and day, handling late and duplicate records."""
    job = LiveDailyDoses(spark, new_scratch_path(spark, "live-doses"))
    return job.catch_up(stream_table(spark, data_dir, "visits"))


STREAM_REQUEST_BOOKINGS_SQL = f"""
SELECT requests.request_id, visit_id, requests.city, booked_day,
       {seconds_between_sql("requested_at", "booked_at")} AS wait_s
FROM (SELECT DISTINCT * FROM slot_requests) AS requests
LEFT JOIN (SELECT DISTINCT * FROM visits) AS bookings
  ON bookings.request_id = requests.request_id
 AND booked_at BETWEEN requested_at AND requested_at + INTERVAL 168 HOURS"""


def stream_request_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the request and booking streams to show which requests were booked within a week."""
    job = LiveRequestBookings(spark, new_scratch_path(spark, "live-bookings"))
    return job.catch_up(
        stream_table(spark, data_dir, "slot_requests"),
        stream_table(spark, data_dir, "visits"),
    )
