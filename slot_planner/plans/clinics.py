"""Schedules and reports that use each city's capacity, opening day, closed days and referrals.

``clinics`` has at most one row per ``city``. A missing row or null setting falls back to the drive
defaults: the drive's capacity, open every day from the drive's start date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    nullifzero,
    sort_array,
    transform,
    when,
)

from slot_planner.arguments import ColumnNames, to_date_value
from slot_planner.drive import DEFAULT_DRIVE, Drive
from slot_planner.functions.columns import quote_identifiers
from slot_planner.functions.numbers import ceil_div
from slot_planner.operators.census import GroupCounts, count_by_group
from slot_planner.operators.density import assign_queue_positions
from slot_planner.operators.graphs import resolve_roots
from slot_planner.operators.numbering import number_rows_and_join_groups
from slot_planner.operators.ranges import search_sorted
from slot_planner.operators.rows import deduplicate_feed


def clinic_calendar_schedule(
    roster: DataFrame,
    clinics: DataFrame,
    drive: Drive = DEFAULT_DRIVE,
    order_by: ColumnNames = (),
) -> DataFrame:
    """Add a ``slot_day`` to the roster, using each city's own open days and capacity.

    ``slot_day`` is null for cities with zero capacity. The calendar is never materialized: a city's
    n-th open day is its opening day plus n, plus one per closed day preceded by at most n open days.
    """
    city_counts = GroupCounts.of(roster, "city")
    cities = _with_clinic_calendar(city_counts.table, clinics, drive).selectExpr(
        "city",
        "population",
        "capacity AS _capacity",
        "opens AS _opens",
        "transform(closed, (day, earlier) -> day - opens - earlier) AS _open_days_before",
    )
    numbered = number_rows_and_join_groups(
        roster, city_counts.with_table(cities), order_by, "_number"
    )
    with_open_day = numbered.withColumn(
        "_open_day", expr("(_number - 1) div nullif(_capacity, 0)")
    )
    max_closed_days = clinics.agg(F.max(array_size("closed_days"))).first()[0] or 0
    with_skipped_days = search_sorted(
        with_open_day,
        col("_open_days_before"),
        max_closed_days,
        lambda days: days <= col("_open_day"),
        "_skipped",
    )
    slot_day = drive.date_of_day(expr("_opens + _open_day + _skipped"))
    return with_skipped_days.select(
        *quote_identifiers(roster.columns), slot_day.alias("slot_day")
    )


def deadline_capacity(
    roster: DataFrame,
    clinics: DataFrame,
    deadline: date | str,
    drive: Drive = DEFAULT_DRIVE,
) -> DataFrame:
    """Return the minimum daily capacity each city needs to finish by ``deadline``, and its shortfall.

    Both are null for a city with no open day on or before the deadline.
    """
    last_day = (to_date_value(deadline, "deadline") - drive.start).days
    open_days_sql = f"greatest({last_day} - opens + 1, 0) - size(filter(closed, day -> day <= {last_day}))"
    cities = _with_clinic_calendar(
        count_by_group(roster.filter("city IS NOT NULL")), clinics, drive
    )
    needed_capacity = ceil_div("population", nullifzero("open_days"))
    return cities.withColumn("open_days", expr(open_days_sql)).select(
        "city",
        "population",
        "open_days",
        needed_capacity.alias("needed_capacity"),
        (needed_capacity - least(needed_capacity, "capacity")).alias("extra_capacity"),
    )


def capacity_audit(
    visits: DataFrame, clinics: DataFrame, drive: Drive = DEFAULT_DRIVE
) -> DataFrame:
    """Return the ``booked`` visit count, ``capacity`` and ``excess`` per city and ``booked_day``."""
    active_bookings = visits.filter(
        "city IS NOT NULL AND booked_day IS NOT NULL AND NOT outcome <=> 'cancelled'"
    )
    daily_counts = count_by_group(
        deduplicate_feed(active_bookings, "visit_id", "city", "booked_day"),
        ["city", "booked_day"],
        "booked",
    )
    return with_day_capacity(daily_counts, clinics, drive).withColumn(
        "excess", expr("greatest(booked - capacity, 0)")
    )


def with_day_capacity(
    df: DataFrame, clinics: DataFrame, drive: Drive = DEFAULT_DRIVE
) -> DataFrame:
    """Add the ``capacity`` for each row's ``city`` and ``booked_day``, or 0 before opening and on closed days."""
    is_closed = expr(
        "booked_day < opening_day OR array_contains(closed_days, booked_day)"
    )
    capacity = (
        when(is_closed, 0).otherwise(_effective_capacity(drive)).alias("capacity")
    )
    return df.join(clinics, "city", "left").select(*df.columns, capacity)


def referral_report(
    roster: DataFrame, clinics: DataFrame, drive: Drive = DEFAULT_DRIVE
) -> DataFrame:
    """Resolve each city's referral chain to its final clinic and report the city's date range there.

    A clinic serves its cities sequentially, largest first, at its own capacity on every calendar
    day. The clinic and dates are null for a city whose referral chain reaches a cycle.
    """
    referrals = clinics.filter("refers_to IS NOT NULL").selectExpr(
        "city AS node", "refers_to AS target"
    )
    referral_roots = resolve_roots(referrals).selectExpr(
        "node AS city", "struct(target, hops) AS referral"
    )
    cities = (
        count_by_group(roster.filter("city IS NOT NULL"))
        .join(referral_roots, "city", "left")
        .selectExpr(
            "city",
            "population",
            "if(referral IS NULL, city, referral.target) AS clinic_city",
            "CAST(if(referral IS NULL, 0, referral.hops) AS INT) AS hops",
        )
    )
    city_counts = GroupCounts.of_counts(cities, ["clinic_city", "city"])
    scheduled = (
        assign_queue_positions(city_counts, within="clinic_city")
        .join(
            clinics.selectExpr("city AS clinic_city", "daily_capacity"),
            "clinic_city",
            "left",
        )
        .withColumn("capacity", nullifzero(_effective_capacity(drive)))
        .select(
            *cities.columns,
            drive.date_of_day(expr("first_slot div capacity")).alias("first_day"),
            drive.date_of_day(expr("(first_slot + population - 1) div capacity")).alias(
                "last_day"
            ),
        )
    )
    return scheduled.unionByName(
        city_counts.table.filter("clinic_city IS NULL"), allowMissingColumns=True
    )


def _effective_capacity(drive: Drive) -> Column:
    return expr(f"greatest(coalesce(daily_capacity, {drive.capacity}L), 0)")


def _with_clinic_calendar(
    cities: DataFrame, clinics: DataFrame, drive: Drive
) -> DataFrame:
    """Add ``capacity``, the opening day offset ``opens``, and the sorted ``closed`` day offsets from then on."""
    opening_offset = greatest(drive.day_of_date("opening_day"), lit(0))
    closed_offsets = F.filter(
        transform("closed_days", lambda day: drive.day_of_date(day)),
        lambda day: day >= opening_offset,
    )
    return cities.join(clinics, "city", "left").select(
        *cities.columns,
        _effective_capacity(drive).alias("capacity"),
        opening_offset.alias("opens"),
        coalesce(sort_array(array_distinct(closed_offsets)), array()).alias("closed"),
    )
