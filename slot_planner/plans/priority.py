"""The drive plan: roster rows enriched with their city's population and rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from slot_planner.arguments import ColumnNames, to_column_names, require_integer
from slot_planner.functions.columns import quote_identifier, quote_identifiers
from slot_planner.operators.census import GroupCounts
from slot_planner.operators.density import attach_density, assign_queue_positions
from slot_planner.operators.joins import repartition_key
from slot_planner.operators.rows import DEFAULT_PREVIEW_ROWS, preview
from slot_planner.views import register_temp_view


def plan_columns(roster: DataFrame, by: Sequence[str]) -> list[Column | str]:
    """Return the roster columns followed by the group's name (``city_name`` for ``city``), size and rank."""
    group_names = [col(quote_identifier(key)).alias(f"{key}_name") for key in by]
    return [*quote_identifiers(roster.columns), *group_names, "population", "sequence"]


def drive_plan(
    roster: DataFrame, by: ColumnNames = "city", view: str | None = None
) -> DataFrame:
    """Return the plan sorted by rank. Rows with a null city affect the ranking but are excluded."""
    # Sorting by rank alone would send a whole city to one task, so break ties with a hash to avoid skew.
    plan = attach_density(roster.withColumn("_scatter", repartition_key(roster)), by)
    return register_temp_view(
        plan.orderBy("sequence", "_scatter").select(
            plan_columns(roster, to_column_names(by))
        ),
        view,
    )


def drive_plan_preview(
    roster: DataFrame, by: ColumnNames = "city", n: int = DEFAULT_PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` rows of the plan in serial queue order.

    Only cities that start within the first ``n`` slots are joined, so at most ``n`` are broadcast.
    """
    require_integer(n, "n", minimum=0)
    by = to_column_names(by)
    top_groups = (
        assign_queue_positions(GroupCounts.of(roster, by))
        .filter(col("first_slot") < n)
        .drop("place", "first_slot")
    )
    plan = roster.join(broadcast(top_groups), by).select(plan_columns(roster, by))
    return preview(plan, ["sequence", *by], n)
