"""Split ordered groups into range buckets that can be sorted in parallel.

This is range partitioning with boundaries that are fixed once sampled. Spark's range partitioner
resamples for every query, so two passes over a table could assign a row to different partitions.
Here a row's bucket depends only on its values.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    get,
    lag,
    lit,
    struct,
    when,
)

from slot_planner.arguments import ColumnNames, to_column_names, require_columns
from slot_planner.functions.columns import (
    comparable_columns,
    quote_identifier,
    quote_identifiers,
)
from slot_planner.operators.ranges import search_sorted
from slot_planner.scratch import checkpoint_table
from slot_planner.tuning import task_share

# Buckets are hash-partitioned across tasks, so many are needed per task to balance the load.
BUCKETS_PER_TASK = 48
# Caps the sample, the boundaries and the table of bucket sizes, regardless of input size.
MAX_RANGE_BUCKETS = 131_072
SAMPLED_ROWS_PER_BUCKET = 16
# Roughly this many boundaries are serialised with each task. The rest are broadcast, once per executor.
MAX_SIGNPOSTS = 480


@dataclass(frozen=True)
class RowOrder:
    """A sort order: first by the grouping columns ``by``, then by the columns in ``within``."""

    by: list[str]
    within: list[str]
    descending: list[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: ColumnNames,
        order_by: ColumnNames,
        descending: ColumnNames = (),
    ) -> RowOrder:
        """Build a per-group order on ``order_by``, breaking ties by the other sortable columns in schema order."""
        by, order_by, descending = (
            to_column_names(by),
            to_column_names(order_by),
            to_column_names(descending),
        )
        require_columns(df, present=[*by, *order_by, *descending])
        sort_columns = dict.fromkeys([*order_by, *comparable_columns(df.schema)])
        within = [column for column in sort_columns if column not in by]
        return cls(by, within, [column for column in descending if column in within])

    @property
    def columns(self) -> list[str]:
        return [*self.by, *self.within]

    def leading(self, num_columns: int) -> RowOrder:
        """Return a prefix of this order, keeping only the first ``num_columns`` columns of ``within``."""
        return replace(self, within=self.within[:num_columns])

    def key(self) -> Column:
        return expr(f"struct({', '.join(quote_identifiers(self.columns))})")

    def row_number(self, *subgroup_columns: str) -> Column:
        sort_exprs = [
            (
                desc(quote_identifier(name))
                if name in self.descending
                else quote_identifier(name)
            )
            for name in self.within
        ]
        window = Window.partitionBy(
            *quote_identifiers(self.by), *subgroup_columns
        ).orderBy(*sort_exprs or [lit(True)])
        return F.row_number().over(window).cast("long")

    def not_after(self, first: Column, second: Column) -> Column:
        """Return whether key ``first`` sorts at or before ``second``, or null if ``first`` is null."""
        if not self.descending:
            return first <= second
        # Struct comparison is always ascending, so swap the operands for descending fields.
        left = [
            (second if name in self.descending else first)[name].alias(name)
            for name in self.columns
        ]
        right = [
            (first if name in self.descending else second)[name].alias(name)
            for name in self.columns
        ]
        return when(first.isNotNull(), struct(*left) <= struct(*right))


@dataclass(frozen=True)
class RangeBoundaries:
    """The inclusive lower bounds of the range buckets, as sort keys of ``order``.

    ``table`` holds each boundary (``_cut``) and its bucket ID (``_piece``), from 1 across all groups.
    Boundaries form blocks of ``block_size``; the ``signposts`` array is a sparse index of the first in each.
    ``has_hot_key`` is true if a single key accounts for at least half of one task's share of rows.
    """

    order: RowOrder
    table: DataFrame
    count: int
    block_size: int
    signposts: Column
    has_hot_key: bool

    @classmethod
    def draw(cls, df: DataFrame, total_rows: int, order: RowOrder) -> RangeBoundaries:
        """Sample boundaries for the groups in ``df``, a subset of a table with ``total_rows`` rows."""
        rows_per_task = task_share(df.sparkSession, total_rows)
        rows_per_bucket = max(
            rows_per_task // BUCKETS_PER_TASK, total_rows // MAX_RANGE_BUCKETS, 1
        )
        stride = min(SAMPLED_ROWS_PER_BUCKET, rows_per_bucket)
        sampled_keys = (
            df.select(*quote_identifiers(order.columns))
            .sample(stride / rows_per_bucket, seed=0)
            .select(
                *quote_identifiers(order.by),
                order.row_number().alias("_place"),
                order.key().alias("_cut"),
            )
            .filter(f"_place % {stride} = 0")
        )
        window = Window.orderBy(*quote_identifiers(order.by), "_place")
        lagged_boundary = lag(
            "_cut", max(rows_per_task // rows_per_bucket // 2, 1)
        ).over(window)
        is_hot = lagged_boundary.eqNullSafe(col("_cut")).alias("_hot")
        boundaries = checkpoint_table(
            sampled_keys.select(
                F.row_number().over(window).alias("_piece"), "_cut", is_hot
            )
        ).coalesce(1)
        boundary_count, hot_boundary_count = boundaries.selectExpr(
            "count(*)", "count_if(_hot)"
        ).first()

        block_size = boundary_count // MAX_SIGNPOSTS + 1
        sparse_index = checkpoint_table(
            boundaries.filter(f"(_piece - 1) % {block_size} = 0").agg(
                _collect_sorted_boundaries()
            )
        )
        return cls(
            order,
            boundaries.drop("_hot"),
            boundary_count,
            block_size,
            sparse_index.scalar(),
            hot_boundary_count > 0,
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the bucket ID ``_piece`` (0 before a group's first boundary) and flag boundary rows with ``_on_cut``."""

        def is_at_or_before_key(boundary: Column) -> Column:
            return self.order.not_after(boundary, col("_key"))

        keyed_df = df.withColumn("_key", self.order.key())
        indexed_df = search_sorted(
            keyed_df,
            self.signposts,
            self.count // self.block_size + 1,
            is_at_or_before_key,
            "_block",
        )
        if self.block_size == 1:
            bucket_columns = {
                "_piece": col("_block"),
                "_cut": get(self.signposts, expr("_block - 1")),
            }
        else:
            blocks = self.table.groupBy(
                expr(f"int((_piece - 1) div {self.block_size}) + 1 AS _block")
            )
            indexed_df = indexed_df.join(
                broadcast(blocks.agg(_collect_sorted_boundaries())), "_block", "left"
            )
            indexed_df = search_sorted(
                indexed_df,
                col("_cuts"),
                self.block_size,
                is_at_or_before_key,
                "_in_block",
            )
            bucket_columns = {
                "_piece": expr(
                    f"greatest(_block - 1, 0) * {self.block_size} + _in_block"
                ),
                "_cut": expr("get(_cuts, _in_block - 1)"),
            }
        same_group = (
            " AND ".join(
                f"_cut.{name} <=> {name}" for name in quote_identifiers(self.order.by)
            )
            or "true"
        )
        return indexed_df.withColumns(bucket_columns).selectExpr(
            *quote_identifiers(df.columns),
            f"if({same_group}, _piece, 0) AS _piece",
            "_cut <=> _key AS _on_cut",
        )


def _collect_sorted_boundaries() -> Column:
    return expr("sort_array(collect_list(struct(_piece, _cut)))._cut AS _cuts")
