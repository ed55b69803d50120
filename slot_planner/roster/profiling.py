"""Profiling summaries of roster size and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, get, lit

from slot_planner.arguments import ColumnNames, to_column_names
from slot_planner.drive import DEFAULT_DRIVE, Drive
from slot_planner.functions.columns import quote_identifiers
from slot_planner.functions.identity import city_key
from slot_planner.operators.census import count_by_group
from slot_planner.operators.density import rank_groups


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null, blank and exact distinct counts, maximum length and most frequent value.

    Values are cast to strings. All columns share one scan and one shuffle of their distinct values.
    """
    cast_exprs = ", ".join(f"string({name})" for name in quote_identifiers(df.columns))
    unpivoted = df.selectExpr(f"posexplode(array({cast_exprs})) AS (position, value)")
    value_counts = count_by_group(unpivoted, ["position", "value"], "n")
    # Add a zero-count row per column so that every column is reported even if the input is empty.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id)", "NULL", "0"
    )
    column_stats = (
        value_counts.union(placeholders)
        .groupBy("position")
        .agg(
            expr("sum(if(value IS NULL, n, 0)) AS null_rows"),
            expr("sum(if(trim(value) = '', n, 0)) AS blank_rows"),
            expr("count(value) AS distinct_values"),
            expr("max(length(value)) AS max_length"),
            expr(
                "min(struct(-n AS rarity, value)) FILTER (WHERE value IS NOT NULL) AS top"
            ),
        )
    )
    return column_stats.select(
        get(lit(df.columns), "position").alias("column_name"),
        "null_rows",
        "blank_rows",
        "distinct_values",
        "max_length",
        expr("top.value AS top_value"),
        expr("-top.rarity AS top_rows"),
    )


def merge_city_spellings(roster: DataFrame) -> DataFrame:
    """Count and rank cities by ``city_key``, using the most frequent spelling as ``city_name``.

    Rows are pre-aggregated by spelling, so normalisation runs once per spelling rather than once per row.
    """
    spelling_counts = count_by_group(roster.filter("trim(city) <> ''"), "city", "n")
    cities = spelling_counts.groupBy(city_key().alias("city_key")).agg(
        expr("min(struct(-n, city)).city AS city_name"),
        count("*").alias("spellings"),
        F.sum("n").alias("population"),
    )
    return rank_groups(cities)


def rollup_headcounts(
    roster: DataFrame,
    drive: Drive = DEFAULT_DRIVE,
    levels: ColumnNames = ("state", "county", "city"),
) -> DataFrame:
    """Roll up ``population`` and ``days_needed``; ``depth`` is the number of ``levels`` a row is grouped by."""
    levels = to_column_names(levels)
    columns = quote_identifiers(levels)
    # Add a zero-count row so that the grand total is reported even if the roster is empty.
    placeholder = roster.sparkSession.range(1, numPartitions=1).selectExpr(
        *["NULL"] * len(levels), "0"
    )
    totals = (
        count_by_group(roster, levels, "n")
        .union(placeholder)
        .rollup(*columns)
        .agg(
            expr(f"{len(levels)} - bit_count(grouping_id()) AS depth"),
            F.sum("n").alias("population"),
        )
        .filter("population > 0 OR depth = 0")
    )
    return totals.select(
        "depth",
        *columns,
        "population",
        drive.days_needed("population").alias("days_needed"),
    )
