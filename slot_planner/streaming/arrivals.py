"""Streaming deduplication with no time limit between a row's first arrival and its redeliveries."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from slot_planner.functions.numbers import int_div
from slot_planner.operators.joins import lookup_join
from slot_planner.scratch import checkpoint_table
from slot_planner.sources.stored_table import StoredTable

MAX_ID_RANGES = 64


class ArrivalLog:
    """A deduplicated log of a stream's rows, each with the ``batch_id`` in which it first arrived.

    ``key`` uniquely identifies a row. Its first column is an id that roughly increases over time.

    Without a watermark, streaming ``dropDuplicates`` would keep every id in executor state
    indefinitely and send all duplicates of a row to one task. This log uses a Parquet table instead.
    Each batch scans only the id ranges that its rows fall in, so a late row adds one narrow range
    rather than all the ids in between. Duplicates are combined map-side, before the shuffle.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: list[str]
    ) -> None:
        self.table = StoredTable(spark, path, f"{schema}, batch_id bigint")
        self.key = key

    def first_arrivals(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Log a batch idempotently and return its distinct rows that were not seen in an earlier batch."""
        if not self.table.has_batch(batch_id):
            new_rows = batch_df.distinct()
            key_struct = struct(*self.key)
            if self.table.exists():
                new_rows = checkpoint_table(new_rows)
                existing_keys = self.with_ids_of(new_rows).select(
                    key_struct.alias("_known")
                )
                new_rows = new_rows.join(
                    existing_keys, key_struct == col("_known"), "anti"
                )
            log_entries = new_rows.withColumn("batch_id", lit(batch_id).cast("long"))
            self.table.append(log_entries.sortWithinPartitions(self.key[0]), batch_id)
        return self.table.read().filter(col("batch_id") == batch_id).drop("batch_id")

    def with_ids_of(self, df: DataFrame) -> DataFrame:
        """Return the logged rows whose id appears in ``df``."""
        id_col = self.key[0]
        ids = checkpoint_table(df.select(id_col).distinct())
        return lookup_join(
            self.table.read().filter(build_id_range_filter(ids, id_col)),
            ids,
            id_col,
            "semi",
        )

    def compact(self, max_increments: int) -> None:
        """Compact recent batches, sorting rows by key so that each id range spans few files."""
        self.table.merge_increments(max_increments, lambda df: df.orderBy(*self.key))


def build_id_range_filter(ids: DataFrame, id_col: str) -> Column:
    """Build a Parquet pushdown predicate that covers all ``ids`` with at most ``MAX_ID_RANGES`` tight ranges."""
    min_id, max_id = ids.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return lit(False)
    bucket_width = (max_id - min_id) // (MAX_ID_RANGES - 1) + 1
    id_ranges = (
        ids.groupBy(int_div(id_col, bucket_width))
        .agg(F.min(id_col), F.max(id_col))
        .collect()
    )
    return reduce(
        or_, (col(id_col).between(lower, upper) for _, lower, upper in id_ranges)
    )
