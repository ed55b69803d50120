"""Assign a slot date to each roster row.

A person's slot is their row number within the city, offset in a shared queue by the row count of
all preceding cities. Dividing by the daily capacity gives the day. Each schedule therefore shuffles
the roster once, with no calendar table and no single-partition sort of the roster.

Within a city, rows are ordered by ``order_by`` and then by the remaining columns in schema order.
``by`` may be a composite key; rows with a null in any key column are not scheduled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64

from slot_planner.arguments import (
    ColumnNames,
    to_column_names,
    require_choice,
    require_columns,
    require_integer,
)
from slot_planner.drive import REMAINDER_MODES, DEFAULT_DRIVE, Drive
from slot_planner.functions.columns import all_not_null, quote_identifiers
from slot_planner.operators.census import GroupCounts
from slot_planner.operators.density import assign_queue_positions, rank_groups
from slot_planner.operators.joins import lookup_join
from slot_planner.operators.numbering import number_rows_and_join_groups
from slot_planner.operators.shuffling import permute_numbers
from slot_planner.plans.priority import plan_columns
from slot_planner.roster.duplicates import deduplicate_people
from slot_planner.scratch import stage_to_parquet
from slot_planner.views import register_temp_view


def serial_schedule(
    roster: DataFrame,
    drive: Drive = DEFAULT_DRIVE,
    by: ColumnNames = "city",
    order_by: ColumnNames = (),
    remainder: str = "keep",
    view: str | None = None,
) -> DataFrame:
    """Return the drive plan with ``slot_day``, using one shared queue with the largest city first.

    A city may start on the day another ends. With ``remainder="drop"``, rows that fall on a
    partially filled last day are dropped.
    """
    require_choice(remainder, "remainder", REMAINDER_MODES)
    city_counts = _count_by_city(roster, by, order_by)
    queued = with_queue_slots(roster, city_counts, order_by)
    if remainder == "drop":
        queued = queued.filter(
            col("_slot") < drive.slots_for(city_counts.named_rows, remainder)
        )
    slot_day = drive.date_of_slot("_slot").alias("slot_day")
    return register_temp_view(
        queued.select(*plan_columns(roster, city_counts.by), slot_day), view
    )


def parallel_schedule(
    roster: DataFrame,
    drive: Drive = DEFAULT_DRIVE,
    by: ColumnNames = "city",
    order_by: ColumnNames = (),
    view: str | None = None,
) -> DataFrame:
    """Return the drive plan with ``slot_day``, using one queue per city, all starting on the same day."""
    city_counts = _count_by_city(roster, by, order_by)
    numbered = number_rows_and_join_groups(
        roster,
        city_counts.with_table(rank_groups(city_counts.table)),
        order_by,
        "_number",
    )
    slot_day = drive.date_of_slot(expr("_number - 1")).alias("slot_day")
    return register_temp_view(
        numbered.select(*plan_columns(roster, city_counts.by), slot_day), view
    )


def build_regional_schedule(
    roster: DataFrame,
    drive: Drive = DEFAULT_DRIVE,
    region: ColumnNames = "state",
    by: ColumnNames = "city",
    order_by: ColumnNames = (),
) -> DataFrame:
    """Return the roster with ``population`` and ``slot_day``, running a separate serial drive per region."""
    city_counts = _count_by_city(
        roster, [*to_column_names(region), *to_column_names(by)], order_by
    )
    queued = with_queue_slots(roster, city_counts, order_by, within=region)
    return queued.select(
        *quote_identifiers(roster.columns),
        "population",
        drive.date_of_slot("_slot").alias("slot_day"),
    )


def lottery_schedule(
    roster: DataFrame, seed: int, drive: Drive = DEFAULT_DRIVE, by: ColumnNames = "city"
) -> DataFrame:
    """Return the roster with ``slot_day``, using one randomly permuted queue per city.

    A city's permutation depends only on its rows and the seed. Duplicate rows are placed independently.
    """
    city_counts = _count_by_city(roster, by)
    numbered = number_rows_and_join_groups(roster, city_counts, name="_number")
    permuted = permute_numbers(
        numbered,
        "_number",
        "population",
        xxhash64(lit(seed), *quote_identifiers(city_counts.by)),
    )
    return permuted.select(
        *quote_identifiers(roster.columns),
        drive.date_of_slot(expr("_number - 1")).alias("slot_day"),
    )


def build_deduplicated_schedule(
    roster: DataFrame, drive: Drive = DEFAULT_DRIVE
) -> DataFrame:
    """Return the serial schedule with one slot per person; ``population`` counts distinct people per city."""
    people = stage_to_parquet(
        deduplicate_people(roster.filter("city IS NOT NULL")), "people"
    )
    return serial_schedule(people, drive).select(
        *quote_identifiers(roster.columns), "population", "slot_day"
    )


def find_unscheduled_rows(
    roster: DataFrame,
    drive: Drive = DEFAULT_DRIVE,
    by: ColumnNames = "city",
    order_by: ColumnNames = (),
) -> DataFrame:
    """Return the rows excluded from a serial schedule with ``remainder="drop"``, each with its ``reason``.

    ``no_city`` rows have a null grouping key; ``partial_day`` rows fall on the partially filled
    last day. Row numbers are only computed for cities with rows on that day.
    """
    city_counts = _count_by_city(roster, by, order_by)
    num_slots = drive.slots_for(city_counts.named_rows, "drop")
    available_slots = (num_slots - col("first_slot")).alias("_served")
    cities = assign_queue_positions(city_counts).select(
        *quote_identifiers(city_counts.by), "population", available_slots
    )
    overflow_cities = GroupCounts.of_counts(cities.filter("_served < population"), by)
    candidate_rows = lookup_join(roster, overflow_cities.table, by, "semi")
    partial_day_rows = number_rows_and_join_groups(
        candidate_rows, overflow_cities, order_by, "_number"
    ).filter("_number > _served")
    no_city_rows = roster.filter(~all_not_null(city_counts.by)).withColumn(
        "reason", lit("no_city")
    )
    return no_city_rows.union(
        partial_day_rows.select(*quote_identifiers(roster.columns), lit("partial_day"))
    )


def slot_calendar(
    spark: SparkSession,
    people: int,
    drive: Drive = DEFAULT_DRIVE,
    remainder: str = "keep",
) -> DataFrame:
    """Generate the slots for a single queue of size ``people``, with ``slot_day`` and a 1-based ``row_idx``."""
    require_integer(people, "people", minimum=0)
    slots = spark.range(drive.slots_for(people, remainder))
    return slots.select(
        drive.date_of_slot("id").alias("slot_day"), expr("id + 1 AS row_idx")
    )


def with_queue_slots(
    roster: DataFrame,
    city_counts: GroupCounts,
    order_by: ColumnNames = (),
    within: ColumnNames = (),
) -> DataFrame:
    """Assign each roster row a slot in a shared queue.

    Adds the city's ``population``, ``sequence`` and ``_place`` (0-based position among cities), and
    the row's ``_number`` (1-based within its city) and ``_slot`` (0-based within the whole queue).
    """
    city_positions = assign_queue_positions(city_counts, within).withColumnsRenamed(
        {"place": "_place", "first_slot": "_slot"}
    )
    numbered = number_rows_and_join_groups(
        roster, city_counts.with_table(city_positions), order_by, "_number"
    )
    return numbered.withColumn("_slot", expr("_slot + _number - 1"))


def _count_by_city(
    roster: DataFrame, by: ColumnNames, order_by: ColumnNames = ()
) -> GroupCounts:
    require_columns(
        roster,
        present=to_column_names(order_by),
        absent=["population", "sequence", "slot_day"],
    )
    return GroupCounts.of(roster, by)
