"""Operators that rank groups by size and assign queue positions, largest first.

There may be too many groups to sort in one task, but the number of distinct sizes is small: k sizes
require at least 1 + 2 + ... + k rows, so N rows have fewer than sqrt(2N), about a million for half a
trillion rows. Ranks and cumulative sums are therefore computed over *tiers* of equal-sized groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    rank,
)

from slot_planner.arguments import ColumnNames, to_column_names, require_columns
from slot_planner.functions.columns import all_not_null, quote_identifiers
from slot_planner.operators.census import GroupCounts, count_by_group
from slot_planner.operators.joins import lookup_join
from slot_planner.operators.numbering import number_rows_and_join_groups
from slot_planner.tuning import small_summary_rows


def build_size_tiers(
    counts: DataFrame, by: ColumnNames = "city", within: ColumnNames = ()
) -> DataFrame:
    """Aggregate group counts to one row per distinct ``population``, optionally partitioned by ``within``.

    ``sequence`` is the rank, among all groups, shared by the tier's groups. The other counts exclude null keys:
    ``groups`` counts the tier's groups; ``place`` and ``first_slot`` count the groups and rows in larger tiers.
    """
    within = quote_identifiers(to_column_names(within))
    size_window = Window.partitionBy(*within).orderBy(desc("population"))
    tiers = counts.groupBy(*within, "population").agg(
        count("*").alias("ranked"),
        count_if(all_not_null(to_column_names(by))).alias("groups"),
    )
    return tiers.select(
        *within,
        "population",
        "groups",
        (_sum_preceding(col("ranked"), size_window) + 1).alias("sequence"),
        _sum_preceding(col("groups"), size_window).alias("place"),
        _sum_preceding(expr("groups * population"), size_window).alias("first_slot"),
    )


def rank_groups(counts: DataFrame) -> DataFrame:
    """Add each group's size rank as ``sequence``: 1 plus the number of larger groups, so ties share a rank."""
    ranks = build_size_tiers(counts, by=()).select("population", "sequence")
    return counts.join(broadcast(ranks), "population").select(
        *quote_identifiers(counts.columns), "sequence"
    )


def group_density(df: DataFrame, by: ColumnNames = "city") -> DataFrame:
    """Return each group's ``population`` and size rank (``sequence``), including groups with null keys."""
    return rank_groups(count_by_group(df, by))


def attach_density(df: DataFrame, by: ColumnNames = "city") -> DataFrame:
    """Join each row to its group's ``population`` and ``sequence``, dropping rows with null keys."""
    require_columns(df, absent=["population", "sequence"])
    return lookup_join(df, group_density(df, by), by)


def assign_queue_positions(
    group_counts: GroupCounts, within: ColumnNames = ()
) -> DataFrame:
    """Assign queue positions to groups with non-null keys, ordered by descending size and then by key.

    Adds ``sequence``, the group's size rank; ``place``, the number of preceding groups; and
    ``first_slot``, the number of preceding rows. Groups with null keys affect ranks but get no slots.
    ``within``, a subset of the grouping keys, partitions the groups into independent queues.
    """
    within = to_column_names(within)
    if group_counts.groups <= small_summary_rows(group_counts.table.sparkSession):
        queue = _queue_by_sorting(group_counts, within)
    else:
        queue = _queue_by_tiers(group_counts, within)
    return queue.select(
        *quote_identifiers(group_counts.table.columns),
        "sequence",
        "place",
        "first_slot",
    )


def _queue_by_sorting(group_counts: GroupCounts, within: list[str]) -> DataFrame:
    window = Window.partitionBy(*quote_identifiers(within))
    queue_window = window.orderBy(
        desc("population"), *quote_identifiers(group_counts.by)
    )
    ranked = group_counts.table.withColumn(
        "sequence", rank().over(window.orderBy(desc("population"))).cast("long")
    )
    return ranked.filter(all_not_null(group_counts.by)).withColumns(
        {
            "place": _sum_preceding(lit(1), queue_window),
            "first_slot": _sum_preceding(col("population"), queue_window),
        }
    )


def _queue_by_tiers(group_counts: GroupCounts, within: list[str]) -> DataFrame:
    tiers = GroupCounts.of_counts(
        build_size_tiers(group_counts.table, group_counts.by, within),
        [*within, "population"],
        "groups",
    )
    numbered = number_rows_and_join_groups(
        group_counts.table.filter(all_not_null(group_counts.by)),
        tiers,
        group_counts.by,
        "_in_tier",
    )
    return numbered.withColumns(
        {
            "place": expr("place + _in_tier - 1"),
            "first_slot": expr("first_slot + (_in_tier - 1) * population"),
        }
    )


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
