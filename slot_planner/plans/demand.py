"""Dose demand by day and city, computed from group counts rather than per-person schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, row_number

from slot_planner.arguments import ColumnNames, to_column_names
from slot_planner.drive import DEFAULT_DRIVE, Drive
from slot_planner.functions.columns import all_not_null, quote_identifiers
from slot_planner.operators.census import GroupCounts, count_by_group
from slot_planner.operators.density import assign_queue_positions, build_size_tiers
from slot_planner.operators.ranges import expand_range


def serial_delivery_plan(
    roster: DataFrame, drive: Drive = DEFAULT_DRIVE, by: ColumnNames = "city"
) -> DataFrame:
    """Return one row per day and city served in the serial drive.

    ``stop_no`` is the city's position within the day, ``doses`` its allocation, and ``remaining`` its
    unserved population at the end of the day. A day has at most as many stops as it has slots.
    """
    group_counts = GroupCounts.of(roster, by)
    stops = _split_into_days(
        assign_queue_positions(group_counts), "first_slot + population", drive
    )
    return stops.select(
        drive.date_of_day("day").alias("slot_day"),
        *quote_identifiers(group_counts.by),
        row_number()
        .over(Window.partitionBy("day").orderBy("place"))
        .cast("long")
        .alias("stop_no"),
        expr("to_slot - from_slot AS doses"),
        expr("first_slot + population - to_slot AS remaining"),
    )


def daily_dose_demand(
    roster: DataFrame, drive: Drive = DEFAULT_DRIVE, by: ColumnNames = "city"
) -> DataFrame:
    """Return ``doses``, ``cities`` served and cumulative ``doses_so_far`` per ``queue_mode`` and ``slot_day``.

    Cities of equal size have equal demand, so both modes are computed from size tiers.
    """
    tiers = build_size_tiers(
        count_by_group(roster.filter(all_not_null(to_column_names(by))), by), by=()
    )
    daily_demand = _serial_demand(tiers, drive).unionByName(
        _parallel_demand(tiers, drive)
    )
    return daily_demand.select(
        "queue_mode",
        drive.date_of_day("day").alias("slot_day"),
        "doses",
        "cities",
        "doses_so_far",
    )


def _split_into_days(slot_ranges: DataFrame, end_slot: str, drive: Drive) -> DataFrame:
    """Explode each range ``[first_slot, end_slot)`` into one row per ``day`` with ``from_slot`` and ``to_slot``."""
    last_day = drive.day_of_slot(expr(f"{end_slot} - 1"))
    return expand_range(
        slot_ranges, drive.day_of_slot("first_slot"), last_day, "day"
    ).selectExpr(
        "*",
        f"greatest(first_slot, day * {drive.capacity}) AS from_slot",
        f"least({end_slot}, (day + 1) * {drive.capacity}) AS to_slot",
    )


def _serial_demand(tiers: DataFrame, drive: Drive) -> DataFrame:
    first_city_index = "(from_slot - first_slot) div population"
    last_city_index = "(to_slot - 1 - first_slot) div population"
    return (
        _split_into_days(
            tiers.filter("groups > 0"), "first_slot + groups * population", drive
        )
        .groupBy("day")
        .agg(
            expr("sum(to_slot - from_slot) AS doses"),
            expr(f"sum({last_city_index} - {first_city_index} + 1) AS cities"),
            F.max("to_slot").alias("doses_so_far"),
        )
        .withColumn("queue_mode", lit("serial"))
    )


def _parallel_demand(tiers: DataFrame, drive: Drive) -> DataFrame:
    """Compute daily demand in phases that end when cities finish, since demand only changes then."""
    completions = tiers.groupBy(
        drive.day_of_slot(expr("population - 1")).alias("last_day")
    ).agg(
        F.sum("groups").alias("finishing"), expr("sum(groups * population) AS people")
    )
    phases = completions.selectExpr(
        "*",
        "coalesce(lag(last_day) OVER (ORDER BY last_day) + 1, 0) AS first_day",
        "sum(finishing) OVER (ORDER BY last_day DESC) AS cities",
        "sum(people) OVER (ORDER BY last_day) - people AS finished_people",
    )
    unused_slots = (
        f"if(day = last_day, finishing * (last_day + 1) * {drive.capacity} - people, 0)"
    )
    return expand_range(phases, "first_day", "last_day", "day").selectExpr(
        "'parallel' AS queue_mode",
        "day",
        f"cities * {drive.capacity} - {unused_slots} AS doses",
        "cities",
        f"finished_people + cities * (day + 1) * {drive.capacity} - {unused_slots} AS doses_so_far",
    )
