"""Scenario analysis: compute the city report for many parameter sets at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, when

from slot_planner.arguments import ColumnNames
from slot_planner.functions.columns import quote_identifiers
from slot_planner.functions.dates import parse_date, slot_date
from slot_planner.operators.census import GroupCounts
from slot_planner.operators.density import assign_queue_positions
from slot_planner.operators.joins import lookup_join
from slot_planner.operators.numbering import with_row_index
from slot_planner.operators.ranges import expand_range
from slot_planner.operators.rows import DEFAULT_COPIES
from slot_planner.sources.stored_table import StoredTable


def sweep_scenarios(
    roster: DataFrame,
    scenarios: DataFrame,
    quarantine: StoredTable,
    by: ColumnNames = "city",
) -> DataFrame:
    """Return each city's first and last day per valid scenario, as 1-based day numbers and as dates.

    A scenario specifies ``queue_mode``, ``start_day``, ``capacity`` and the number of ``copies`` of
    each roster row. ``quarantine`` is overwritten with the invalid scenarios and their ``reason``.
    Replication scales all counts equally, so cities are counted and ranked once for all scenarios.
    """
    checked_scenarios = scenarios.withColumn("reason", _validation_errors())
    quarantine.replace(checked_scenarios.filter("reason <> ''"))
    valid_scenarios = checked_scenarios.filter("reason = ''").select(
        "scenario_id",
        expr("queue_mode = 'serial' AS serial"),
        parse_date("start_day").alias("start"),
        "capacity",
        expr(f"coalesce(copies, {DEFAULT_COPIES}) AS copies"),
    )
    num_scenarios = valid_scenarios.count()

    city_counts = GroupCounts.of(roster, by)
    city_runs = expand_range(
        assign_queue_positions(city_counts), 1, num_scenarios, "run_no"
    )
    offset_expr = "if(serial, first_slot, 0)"
    day_ranges = lookup_join(
        city_runs,
        with_row_index(valid_scenarios, name="run_no", total=num_scenarios),
        "run_no",
    ).selectExpr(
        "scenario_id",
        *quote_identifiers(city_counts.by),
        f"({offset_expr} * copies) div capacity + 1 AS first_day_no",
        f"(({offset_expr} + population) * copies - 1) div capacity + 1 AS last_day_no",
        "start",
    )
    date_columns = {
        "first_day": slot_date("start", "first_day_no"),
        "last_day": slot_date("start", "last_day_no"),
    }
    return day_ranges.withColumns(date_columns).drop("start")


def _validation_errors() -> Column:
    """Return a scenario's validation errors joined by semicolons, or an empty string if it is valid."""
    rules = {
        "queue_mode is not serial or parallel": expr(
            "queue_mode IN ('serial', 'parallel')"
        ),
        "start_day is not a day/month/year date": parse_date("start_day").isNotNull(),
        "capacity is missing or below 1": expr("capacity >= 1"),
        "copies is below 1": expr("copies IS NULL OR copies >= 1"),
    }
    return concat_ws(
        "; ",
        *(when(is_valid, None).otherwise(reason) for reason, is_valid in rules.items()),
    )
