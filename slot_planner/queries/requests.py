"""Slot request queries: date parsing, queue scheduling and preferred-day matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slot_planner.drive import DEFAULT_DRIVE
from slot_planner.functions import dates
from slot_planner.operators.rows import deduplicate_feed
from slot_planner.plans import preferences, requests
from slot_planner.queries.shared_sql import START_DATE_EXPR, parse_date_sql
from slot_planner.sources.tables import read_table
from slot_planner.views import register_views, run_sql

DAY_TEXT_CONVERSION_SQL = f"""
SELECT DISTINCT request_id, {parse_date_sql("earliest_day")} AS parsed_day,
       strftime(parsed_day, '%d/%m/%Y') AS day_text, epoch(parsed_day)::BIGINT AS epoch_s,
       strftime(parsed_day, '%Y-%m-%d 00:00:00') AS ts_text
FROM slot_requests"""


def day_text_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each request's raw ``earliest_day`` to a date, zero-padded string, epoch seconds and timestamp string."""
    requests_df = deduplicate_feed(
        read_table(spark, data_dir, "slot_requests"), "request_id", "earliest_day"
    )
    epoch_seconds = dates.to_epoch_seconds("parsed_day")
    return requests_df.select(
        "request_id", dates.parse_date("earliest_day").alias("parsed_day")
    ).withColumns(
        {
            "day_text": dates.format_date("parsed_day"),
            "epoch_s": epoch_seconds,
            "ts_text": dates.from_epoch_seconds(epoch_seconds),
        }
    )


SLOT_DATE_FUNCTION_SQL = f"""
WITH wishes AS (
    SELECT request_id, generate_subscripts(wanted_days, 1)::INT AS choice_no, unnest(wanted_days) AS day_no
    FROM (SELECT DISTINCT * FROM slot_requests))
SELECT *,
       if(day_no::BIGINT - 1 BETWEEN DATE '1000-01-01' - {START_DATE_EXPR} AND DATE '9999-12-31' - {START_DATE_EXPR},
          {START_DATE_EXPR} + (day_no::BIGINT - 1)::INT, NULL) AS slot_day,
       strftime(slot_day, '%d/%m/%Y') AS day_text
FROM wishes"""


def slot_date_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert preferred day numbers to dates and day/month/year strings using the registered SQL functions."""
    dates.register_functions(spark)
    register_views(
        wish_lists=deduplicate_feed(
            read_table(spark, data_dir, "slot_requests"), "request_id", "wanted_days"
        )
    )
    statement = """
        SELECT request_id, position + 1 AS choice_no, day_no,
               slot_date(:start, day_no) AS slot_day, slot_date_text(:start, day_no) AS day_text
        FROM wish_lists LATERAL VIEW posexplode(wanted_days) AS position, day_no"""
    return run_sql(spark, statement, {"start": DEFAULT_DRIVE.start})


REQUEST_QUEUE_SCHEDULE_SQL = f"""
WITH ready AS (
    SELECT DISTINCT request_id, requested_at, city,
           greatest({START_DATE_EXPR}, requested_at::DATE + 1, {parse_date_sql("earliest_day")}) AS ready_day
    FROM slot_requests WHERE city IS NOT NULL),
turns AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY ready_day, requested_at, request_id) AS turn FROM ready),
slots AS (
    SELECT *, turn + max((ready_day - {START_DATE_EXPR}) * 100 - turn) OVER (PARTITION BY city ORDER BY turn) AS slot
    FROM turns)
SELECT request_id, city, ready_day, {START_DATE_EXPR} + (slot // 100)::INT AS slot_day FROM slots"""


def request_queue_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request the first available slot in its city on or after its earliest eligible date."""
    return requests.schedule_requests(read_table(spark, data_dir, "slot_requests"))


REQUEST_BACKLOG_SQL = f"""
WITH due AS (SELECT DISTINCT request_id, greatest({START_DATE_EXPR}, requested_at::DATE + 1) AS due_day FROM slot_requests),
turns AS (SELECT *, row_number() OVER (ORDER BY due_day) AS turn FROM due),
slots AS (SELECT *, turn + max((due_day - {START_DATE_EXPR}) * 100 - turn) OVER (ORDER BY turn) AS slot FROM turns),
events AS (
    SELECT due_day AS slot_day, 1 AS change FROM slots
    UNION ALL
    SELECT {START_DATE_EXPR} + (slot // 100)::INT, -1 FROM slots)
SELECT slot_day, count(*) FILTER (change = 1) AS arrived, count(*) FILTER (change = -1) AS served,
       (sum(sum(change)) OVER (ORDER BY slot_day))::BIGINT AS backlog
FROM events GROUP BY slot_day"""


def request_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog when all requests share one daily capacity."""
    return requests.compute_request_backlog(
        read_table(spark, data_dir, "slot_requests")
    )


STANDBY_POSITIONAL_JOIN_SQL = """
WITH waiting AS (
    SELECT request_id, row_number() OVER (ORDER BY requested_at, request_id) AS row_idx
    FROM (SELECT DISTINCT * FROM slot_requests) ANTI JOIN visits USING (request_id)),
freed AS (
    SELECT visit_id, booked_day, row_number() OVER (ORDER BY booked_day, visit_id) AS row_idx
    FROM (SELECT DISTINCT * FROM visits) WHERE outcome = 'cancelled' AND booked_day IS NOT NULL)
SELECT row_idx, request_id, visit_id, booked_day AS slot_day FROM waiting JOIN freed USING (row_idx)"""


def standby_positional_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join pending requests to cancelled appointments by row position."""
    return requests.match_standby_requests(
        read_table(spark, data_dir, "slot_requests"),
        read_table(spark, data_dir, "visits"),
    )


def preferred_day_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request its most preferred day with remaining capacity, first come, first served."""
    return preferences.match_preferred_days(
        read_table(spark, data_dir, "slot_requests")
    )
