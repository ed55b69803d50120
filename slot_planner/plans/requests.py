"""Schedule sign-up requests in order of availability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least

from slot_planner.drive import DEFAULT_DRIVE, Drive
from slot_planner.functions.dates import parse_date
from slot_planner.operators.census import GroupCounts, count_by_group
from slot_planner.operators.numbering import (
    number_rows_and_join_groups,
    positional_join,
)
from slot_planner.operators.ranges import expand_range
from slot_planner.operators.rows import deduplicate_feed
from slot_planner.operators.waiting import with_backlog
from slot_planner.scratch import checkpoint_table


def schedule_requests(requests: DataFrame, drive: Drive = DEFAULT_DRIVE) -> DataFrame:
    """Assign each request the first free slot in its city on or after its ``ready_day``.

    ``ready_day`` is the latest of the drive's start date, the day after the request was made, and
    ``earliest_day`` if it parses as a date. Within each city, requests are ordered by ready day and
    then by request time.
    """
    ready_day = greatest(
        drive.day_after("requested_at"), drive.day_of_date(parse_date("earliest_day"))
    )
    valid_requests = deduplicate_feed(
        requests.filter("city IS NOT NULL"),
        "request_id",
        "requested_at",
        "city",
        "earliest_day",
    )
    queue = checkpoint_table(
        valid_requests.select(
            "requested_at", "request_id", "city", ready_day.alias("day")
        )
    )
    arrival_counts = GroupCounts.of(queue, ["city", "day"], size_column="arrived")
    numbered = number_rows_and_join_groups(
        queue,
        arrival_counts.with_table(
            with_backlog(arrival_counts.table, "city", drive.capacity)
        ),
    )
    days_waited = drive.day_of_slot(expr("waiting - arrived + row_num - 1"))
    return numbered.select(
        "request_id",
        "city",
        drive.date_of_day("day").alias("ready_day"),
        drive.date_of_day(col("day") + days_waited).alias("slot_day"),
    )


def compute_request_backlog(
    requests: DataFrame, drive: Drive = DEFAULT_DRIVE
) -> DataFrame:
    """Compute the backlog of a single shared queue, with one row per day on which requests are served."""
    arrivals = deduplicate_feed(requests, "request_id", "requested_at").select(
        drive.day_after("requested_at").alias("day")
    )
    daily_backlog = with_backlog(
        count_by_group(arrivals, "day", "arrived"), (), drive.capacity
    )
    # Expand each arrival day into daily rows until the backlog is cleared or more requests arrive.
    last_offset = least(
        drive.day_of_slot(expr("waiting - 1")), expr("next_day - day - 1")
    )
    remaining_expr = f"(waiting - offset * {drive.capacity})"
    return expand_range(daily_backlog, 0, last_offset, "offset").select(
        drive.date_of_day(expr("day + offset")).alias("slot_day"),
        expr("if(offset = 0, arrived, 0) AS arrived"),
        expr(f"least({remaining_expr}, {drive.capacity}) AS served"),
        expr(f"greatest({remaining_expr} - {drive.capacity}, 0) AS backlog"),
    )


def match_standby_requests(requests: DataFrame, visits: DataFrame) -> DataFrame:
    """Match the n-th request without a visit to the n-th cancelled appointment, both ordered earliest first."""
    booked_request_ids = (
        visits.filter("request_id IS NOT NULL").select("request_id").distinct()
    )
    pending_requests = deduplicate_feed(requests, "requested_at", "request_id").join(
        booked_request_ids, "request_id", "anti"
    )
    cancelled_visits = deduplicate_feed(
        visits.filter("outcome = 'cancelled' AND booked_day IS NOT NULL"),
        "booked_day",
        "visit_id",
    )
    matches = positional_join(
        checkpoint_table(pending_requests),
        checkpoint_table(cancelled_visits),
        ["requested_at", "request_id"],
        ["booked_day", "visit_id"],
    )
    return matches.selectExpr(
        "row_idx", "request_id", "visit_id", "booked_day AS slot_day"
    )
