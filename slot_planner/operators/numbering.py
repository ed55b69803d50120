"""Consecutive, deterministic row numbers, without sorting a large group in a single task.

Groups that fit in one task are numbered with a regular window. A larger group, or a whole table, is
split into range buckets at sampled boundaries. Buckets are numbered in parallel, each offset by the
row count of the preceding buckets. Rows are shuffled once and never materialised, and a failed task
can simply be retried. This requires the input to return the same rows every time it is read.

Boundaries are sampled on the leading sort columns, so that sampling and counting scan less data,
and on all columns only if too many rows tie on those. Boundaries cannot separate duplicate rows, so
heavily duplicated rows are counted instead of sorted, then regenerated from that count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, struct

from slot_planner.arguments import ColumnNames, require_columns, require_integer
from slot_planner.functions.columns import (
    all_not_null,
    quote_identifier,
    quote_identifiers,
)
from slot_planner.functions.numbers import batch_number
from slot_planner.operators.census import GroupCounts
from slot_planner.operators.pieces import RangeBoundaries, RowOrder
from slot_planner.operators.ranges import expand_range
from slot_planner.scratch import checkpoint_table
from slot_planner.tuning import task_share

LEADING_COLUMNS = 3


def with_row_index(
    df: DataFrame,
    order_by: ColumnNames = (),
    name: str = "row_idx",
    descending: ColumnNames = (),
    total: int | None = None,
) -> DataFrame:
    """Add a 1-based row number across the whole DataFrame.

    Rows are sorted by ``order_by`` and then by the remaining columns in schema order, so the numbers
    do not depend on input order or partitioning. Columns sort ascending with nulls first, except
    those in ``descending``. Pass the row count as ``total``, if known, to avoid counting again.
    """
    require_columns(df, absent=[name])
    order = RowOrder.of(df, (), order_by, descending)
    total = df.count() if total is None else total
    if total <= task_share(df.sparkSession, total):
        return df.withColumn(name, order.row_number())
    return _number_by_range_bucket(df, df, total, order, name)


def with_group_index(
    df: DataFrame,
    by: ColumnNames,
    order_by: ColumnNames = (),
    name: str = "row_num",
    descending: ColumnNames = (),
) -> DataFrame:
    """Add a 1-based row number per group, ordered as in ``with_row_index``. Null keys form a group."""
    require_columns(df, absent=[name])
    order = RowOrder.of(df, by, order_by, descending)
    group_counts = GroupCounts.of(df, by, size_column="_rows")
    if group_counts.largest <= group_counts.task_share:
        return df.withColumn(name, order.row_number())
    return _number_by_range_bucket(
        df, _filter_oversized_groups(df, group_counts), group_counts.rows, order, name
    )


def number_rows_and_join_groups(
    df: DataFrame,
    group_counts: GroupCounts,
    order_by: ColumnNames = (),
    name: str = "row_num",
) -> DataFrame:
    """Add a 1-based row number per group and join the columns of ``group_counts``, dropping null keys.

    The join reuses the partitioning from the numbering step, including range buckets. Rows are not
    shuffled again, skewed groups stay split, and ``group_counts`` need not be small enough to broadcast.
    """
    order = RowOrder.of(df, group_counts.by, order_by)
    stat_columns = [
        column for column in group_counts.table.columns if column not in group_counts.by
    ]
    require_columns(df, absent=[*stat_columns, name])
    df = df.filter(all_not_null(group_counts.by))
    if group_counts.largest <= group_counts.task_share:
        numbered = df.withColumn(name, order.row_number()).join(
            group_counts.table, group_counts.by
        )
    else:
        oversized_df = _filter_oversized_groups(df, group_counts)
        numbered = _number_by_range_bucket(
            df, oversized_df, group_counts.rows, order, name, group_counts.table
        )
    return numbered.select(*quote_identifiers([*df.columns, *stat_columns, name]))


def with_batches(
    df: DataFrame, by: ColumnNames, size: int, order_by: ColumnNames = ()
) -> DataFrame:
    """Add ``row_num`` within each group, and a ``batch`` number that increments every ``size`` rows."""
    require_integer(size, "size", minimum=1)
    require_columns(df, absent=["batch"])
    return with_group_index(df, by, order_by).withColumn(
        "batch", batch_number("row_num", size)
    )


def positional_join(
    left: DataFrame,
    right: DataFrame,
    left_order: ColumnNames,
    right_order: ColumnNames,
    name: str = "row_idx",
) -> DataFrame:
    """Join two DataFrames by row position, truncating to the shorter one."""
    return with_row_index(left, left_order, name).join(
        with_row_index(right, right_order, name), name
    )


def _filter_oversized_groups(df: DataFrame, group_counts: GroupCounts) -> DataFrame:
    """Return the rows of groups larger than ``task_share``. By definition there are few such groups."""
    group_key = struct(*quote_identifiers(group_counts.by))
    oversized_keys = group_counts.larger_than(group_counts.task_share).select(
        group_key.alias("_group")
    )
    return df.join(broadcast(oversized_keys), group_key == col("_group"), "semi")


def _number_by_range_bucket(
    df: DataFrame,
    oversized_df: DataFrame,
    total: int,
    order: RowOrder,
    name: str,
    group_stats: DataFrame | None = None,
) -> DataFrame:
    """Number ``df``, range-bucketing the groups in ``oversized_df``, and join ``group_stats`` if given."""
    boundaries = RangeBoundaries.draw(
        oversized_df, total, order.leading(LEADING_COLUMNS)
    )
    if boundaries.has_hot_key and boundaries.order != order:
        boundaries = RangeBoundaries.draw(oversized_df, total, order)
    offsets = _compute_bucket_offsets(boundaries.assign(oversized_df), order)
    bucketed_df = boundaries.assign(df)
    # Rows with the same key are only known to be duplicates if the key covers every column.
    if not (boundaries.has_hot_key and len(order.columns) == len(df.columns)):
        return _number_by_sorting(bucketed_df, offsets, order, name, group_stats)

    offsets = checkpoint_table(offsets)
    adjusted_offsets = offsets.withColumn("_before", expr("_before + _copies"))
    non_boundary_rows = _number_by_sorting(
        bucketed_df.filter("NOT _on_cut"), adjusted_offsets, order, name, group_stats
    )
    return non_boundary_rows.unionByName(
        _number_boundary_duplicates(boundaries, offsets, order, name, group_stats)
    )


def _compute_bucket_offsets(bucketed_df: DataFrame, order: RowOrder) -> DataFrame:
    """Compute each bucket's row offset in its group (``_before``) and count of boundary rows (``_copies``)."""
    by = quote_identifiers(order.by)
    bucket_sizes = bucketed_df.groupBy(*by, "_piece").agg(
        count("*").alias("_size"), count_if("_on_cut").alias("_copies")
    )
    offset = F.sum("_size").over(Window.partitionBy(*by).orderBy("_piece")) - col(
        "_size"
    )
    return bucket_sizes.select(*by, "_piece", "_copies", offset.alias("_before"))


def _number_by_sorting(
    bucketed_df: DataFrame,
    offsets: DataFrame,
    order: RowOrder,
    name: str,
    group_stats: DataFrame | None,
) -> DataFrame:
    numbered = bucketed_df.drop("_on_cut").withColumn(name, order.row_number("_piece"))
    if group_stats is None:
        later_bucket_offsets = offsets.filter("_piece > 0").select("_piece", "_before")
        numbered = numbered.join(broadcast(later_bucket_offsets), "_piece", "left")
    else:
        group_buckets = group_stats.join(
            broadcast(offsets.drop("_copies")), order.by, "left"
        )
        group_buckets = group_buckets.withColumn("_piece", expr("coalesce(_piece, 0)"))
        numbered = numbered.join(group_buckets, [*order.by, "_piece"])
    row_number = expr(f"{quote_identifier(name)} + coalesce(_before, 0)")
    return numbered.withColumn(name, row_number).drop("_piece", "_before")


def _number_boundary_duplicates(
    boundaries: RangeBoundaries,
    offsets: DataFrame,
    order: RowOrder,
    name: str,
    group_stats: DataFrame | None,
) -> DataFrame:
    boundary_rows = (
        offsets.filter("_copies > 0")
        .join(boundaries.table, "_piece")
        .select("_cut.*", "_before", "_copies")
    )
    if group_stats is not None:
        boundary_rows = group_stats.join(broadcast(boundary_rows), order.by)
    duplicates = expand_range(
        boundary_rows, expr("_before + 1"), expr("_before + _copies"), name
    )
    return duplicates.drop("_before", "_copies")
