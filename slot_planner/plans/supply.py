"""Allocate a limited supply of doses across cities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slot_planner.arguments import require_integer
from slot_planner.functions.identity import person_key
from slot_planner.operators.census import GroupCounts
from slot_planner.operators.joins import lookup_join
from slot_planner.operators.numbering import with_row_index
from slot_planner.plans.progress import dosed_people


def compute_unmet_need(roster: DataFrame, visits: DataFrame) -> GroupCounts:
    """Count roster rows per city as ``need``, excluding people who have received a dose anywhere."""
    roster_people = roster.filter("city IS NOT NULL").select(
        "city", person_key().alias("person")
    )
    return GroupCounts.of(
        lookup_join(
            roster_people, dosed_people(visits).select("person"), "person", "anti"
        ),
        "city",
        "need",
    )


def allocate_supply(needs: GroupCounts, supply: int) -> DataFrame:
    """Allocate whole ``doses`` in proportion to each city's ``need``, using the largest remainder method.

    Each share is rounded down, and the remaining doses go one each to the cities with the largest
    remainders. Ties are broken by larger need and then by city. Supply is capped at the total need.
    The arithmetic is exact at any size.
    """
    require_integer(supply, "supply", minimum=0)
    supply = min(supply, needs.rows)
    total_need = max(needs.rows, 1)
    numerator_expr = f"CAST(need AS DECIMAL(19)) * {supply}BD"
    shares = needs.table.selectExpr(
        "*",
        f"{numerator_expr} div {total_need} AS doses",
        f"bigint({numerator_expr} % {total_need}) AS rest",
    )
    remaining_doses = supply - (shares.agg(F.sum("doses")).first()[0] or 0)
    ranked = with_row_index(
        shares,
        ["rest", "need", "city"],
        "turn",
        descending=["rest", "need"],
        total=needs.groups,
    )
    return ranked.selectExpr(
        "city", "need", f"doses + int(turn <= {remaining_doses}) AS doses"
    )
