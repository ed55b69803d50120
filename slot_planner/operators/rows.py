"""Replicate, union, deduplicate and preview rows."""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, rand, xxhash64

from slot_planner.arguments import (
    ColumnNames,
    to_column_names,
    require_columns,
    require_integer,
)
from slot_planner.functions.columns import comparable_columns, quote_identifiers
from slot_planner.operators.joins import repartition_key
from slot_planner.operators.ranges import expand_range
from slot_planner.tuning import MAX_SPLITS, shuffle_partitions, small_rows
from slot_planner.views import register_temp_view

DEFAULT_COPIES = 100
DEFAULT_PREVIEW_ROWS = 20
# Default copy batches per row, each sent to its own partition. More are used if a partition would get too few to mix well.
USUAL_HANDS, LEAST_HANDS_PER_PARTITION = 8, 1000
# Small enough to sort in memory, with few enough source rows for dictionary encoding to work in the output file.
COPIES_PER_PARTITION = 200_000
OUTPUT_PARTITIONS_PER_TASK = 32


def replicate(
    df: DataFrame,
    copies: int = DEFAULT_COPIES,
    append: bool = False,
    shuffle: bool = True,
    seed: int = 0,
    view: str | None = None,
) -> DataFrame:
    """Replicate every row ``copies`` times, adding a 0-based ``copy_id``.

    With ``append``, the copies are in addition to the original, which is copy 0. With ``shuffle``,
    rows are returned in random order. If given, ``view`` registers the result as a temp view.
    """
    require_integer(copies, "copies", minimum=0)
    require_columns(df, absent=["copy_id"])
    copies = copies + 1 if append else copies
    if shuffle and copies:
        return register_temp_view(_replicate_and_shuffle(df, copies, seed), view)
    return register_temp_view(expand_range(df, 0, copies - 1, "copy_id"), view)


def _replicate_and_shuffle(df: DataFrame, copies: int, seed: int) -> DataFrame:
    """Distribute each row's copies across partitions in a few batches, then sort each partition randomly.

    Rows are replicated after the shuffle, so for a large table the shuffle size does not grow with
    the cluster. There is no global sort, and so no sampling pass. More copies produce more
    partitions rather than larger ones, which would spill during the sort.
    """
    total_rows = df.count()
    min_partitions = shuffle_partitions(df.sparkSession)
    num_partitions = max(
        min_partitions,
        min(ceil(total_rows * copies / COPIES_PER_PARTITION), MAX_SPLITS),
    )
    num_batches = _copy_batches_per_row(
        df.sparkSession, total_rows, copies, num_partitions
    )
    return (
        _distribute_copy_batches(df, num_batches, num_partitions, seed)
        .withColumn(
            "copy_id",
            expr(
                f"explode(if(_hand < {num_batches}, sequence(_hand, {copies - 1}, {num_batches}), NULL))"
            ),
        )
        .drop("_hand")
        .sortWithinPartitions(rand(seed))
    )


def _distribute_copy_batches(
    df: DataFrame, num_batches: int, num_partitions: int, seed: int
) -> DataFrame:
    """Send each row to ``num_batches`` of ``num_partitions`` partitions, with the batch ID in ``_hand``.

    Both counts may be rounded up. Rows are hashed into shuffle buckets, each read by several evenly
    spaced output partitions. These readers reuse one shuffle, so a row is written to a single
    bucket unless it has more than ``USUAL_HANDS`` batches.
    """
    buckets_per_row = ceil(num_batches / USUAL_HANDS)
    num_readers = ceil(num_batches / buckets_per_row)
    num_buckets = ceil(num_partitions / num_readers)
    num_map_tasks = max(
        shuffle_partitions(df.sparkSession),
        num_partitions // OUTPUT_PARTITIONS_PER_TASK,
    )
    hashed_df = df.withColumn("_first", pmod(repartition_key(df), num_buckets))
    expanded_df = expand_range(
        hashed_df, 0, buckets_per_row - 1, "_hand", num_map_tasks
    )
    bucket_id = expr(
        f"int((_first + _hand * {num_buckets} div {buckets_per_row}) % {num_buckets})"
    )
    # Spark runs a union of single-partition inputs as one task, so use at least two partitions even if one is empty.
    bucketed_df = expanded_df.repartitionById(max(num_buckets, 2), bucket_id).drop(
        "_first"
    )
    # Rotate batch IDs by a per-row offset so that copy_id does not correlate with output position.
    reader_offset = pmod(
        xxhash64(lit(seed), *quote_identifiers(comparable_columns(df.schema))),
        num_readers,
    )
    batch_ids = [
        col("_hand") * num_readers + (reader_offset + reader) % num_readers
        for reader in range(num_readers)
    ]
    return union_all(
        *(bucketed_df.withColumn("_hand", batch_id) for batch_id in batch_ids)
    )


def _copy_batches_per_row(
    spark: SparkSession, total_rows: int, copies: int, num_partitions: int
) -> int:
    """Return the fewest batches per row that keep batches small and partitions well mixed."""
    max_batches = min(num_partitions, copies)
    if max_batches <= USUAL_HANDS:
        return max_batches
    min_batches_for_size = ceil(copies / small_rows(spark))
    min_batches_for_mixing = ceil(
        LEAST_HANDS_PER_PARTITION * num_partitions / max(total_rows, 1)
    )
    return min(
        max_batches, max(USUAL_HANDS, min_batches_for_size, min_batches_for_mixing)
    )


def union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column position, keeping duplicates."""
    return reduce(lambda left, right: left.union(right), others, first)


def deduplicate_feed(feed: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, which must include the feed's ID column, and deduplicate redelivered rows.

    Redelivered rows are exact duplicates, so partial aggregation collapses them before the shuffle.
    """
    return feed.select(*columns).distinct()


def get_first_per_key(
    df: DataFrame, key: ColumnNames, order_by: ColumnNames = (), last: bool = False
) -> DataFrame:
    """Return the first (or ``last``) row per key, by ``order_by`` and then the other columns in schema order.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    key = to_column_names(key)
    sort_columns = [
        name
        for name in dict.fromkeys([*to_column_names(order_by), *df.columns])
        if name not in key
    ]
    agg_expr = expr(
        f"{'max' if last else 'min'}(struct({', '.join(quote_identifiers(sort_columns))})) AS _row"
    )
    deduplicated_df = (
        df.groupBy(*quote_identifiers(key))
        .agg(agg_expr)
        .select(*quote_identifiers(key), "_row.*")
    )
    return deduplicated_df.select(*quote_identifiers(df.columns))


def preview(
    df: DataFrame, order_by: ColumnNames = (), n: int = DEFAULT_PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` and then the other columns. Each task keeps only its top n."""
    require_integer(n, "n", minimum=0)
    sort_columns = dict.fromkeys(
        [*to_column_names(order_by), *comparable_columns(df.schema)]
    )
    return df.orderBy(*quote_identifiers(list(sort_columns))).limit(n)
