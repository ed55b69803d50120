"""Seeded, reproducible random ordering of rows.

Sorting by a row hash would keep duplicates adjacent, and ``rand()`` depends on the input's
partitioning. Instead, rows are numbered in a deterministic order and the numbers are then permuted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, shiftrightunsigned, xxhash64

from slot_planner.functions.columns import (
    as_column,
    comparable_columns,
    quote_identifier,
    quote_identifiers,
)
from slot_planner.functions.numbers import int_div
from slot_planner.operators.census import GroupCounts
from slot_planner.operators.numbering import number_rows_and_join_groups
from slot_planner.operators.ranges import with_pushdown_barrier_column
from slot_planner.tuning import MAX_SPLITS, shuffle_partitions

BUCKETS_PER_PARTITION = 16
MIXING_PASSES = 4


def shuffle_rows(df: DataFrame, seed: int, name: str = "row_idx") -> DataFrame:
    """Add a 1-based row number in a random order that depends only on the data and the seed.

    Rows are first numbered in hash order. Hashes split into balanced buckets without sampling,
    and sort faster than full rows. The permutation then separates duplicate rows.
    """
    num_buckets = min(
        BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession), MAX_SPLITS
    )
    row_hash = shiftrightunsigned(
        xxhash64(*quote_identifiers(comparable_columns(df.schema))), 1
    )
    hashed_df = df.withColumn("_hash", row_hash).withColumn(
        "_bucket", int_div("_hash", 2**63 // num_buckets + 1)
    )
    bucket_counts = GroupCounts.of(hashed_df, "_bucket", size_column="_rows")
    offsets = bucket_counts.table.selectExpr(
        "_bucket", "sum(_rows) OVER (ORDER BY _bucket) - _rows AS _offset"
    )
    numbered = number_rows_and_join_groups(
        hashed_df, bucket_counts.with_table(offsets), "_hash", name
    )
    numbered = numbered.withColumn(
        name, col(quote_identifier(name)) + col("_offset")
    ).drop("_hash", "_bucket", "_offset")
    return permute_numbers(numbered, name, max(bucket_counts.rows, 1), lit(seed))


def permute_numbers(
    df: DataFrame, name: str, size: Column | str | int, seed: Column
) -> DataFrame:
    """Apply a random permutation to the numbers 1 to ``size`` in column ``name``.

    The numbers are laid out on a square grid in row-major order. Each round rotates every grid row by
    its own random offset, then every grid column: a Feistel network whose domain is exactly the
    filled cells. Each step is a bijection computed from the record alone, so no shuffle is needed.
    """
    quoted_name = quote_identifier(name)
    grid = (
        df.withColumns({"_size": as_column(size).cast("long"), "_seed": seed})
        .withColumn("_width", expr("ceil(sqrt(_size))"))
        .selectExpr(
            "*",
            f"({quoted_name} - 1) % _width AS _x",
            f"({quoted_name} - 1) div _width AS _y",
        )
    )
    row_length = "least(_width, _size - _y * _width)"
    column_height = "(_size - 1 - _x) div _width + 1"
    for round_index in range(MIXING_PASSES):
        rotated_x = (
            f"pmod(_x + (xxhash64(_seed, {2 * round_index}, _y) >> 1), {row_length})"
        )
        rotated_y = f"pmod(_y + (xxhash64(_seed, {2 * round_index + 1}, _x) >> 1), {column_height})"
        grid = grid.withColumn("_x", expr(rotated_x)).withColumn("_y", expr(rotated_y))
    permuted = with_pushdown_barrier_column(grid, name, expr("_y * _width + _x + 1"))
    return permuted.drop("_size", "_seed", "_width", "_x", "_y")
