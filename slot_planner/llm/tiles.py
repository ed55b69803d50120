"""Split the pairwise comparisons within each group into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, when

from slot_planner.functions.numbers import ceil_div
from slot_planner.llm.batches import get_offsets
from slot_planner.operators.joins import lookup_join

TILE_TYPE = "struct<group: long, low: long, high: long>"


def build_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build block pairs that cover each pair of group members once, except pairs where both are ``settled``.

    ``members`` has columns ``group``, ``settled``, ``weight`` and a ``member`` struct with a ``node`` field.
    Members are hash-partitioned into blocks weighing about ``block_weight``. The result has one row per
    block pair: ``tile`` and the member arrays ``left`` and ``right``, which are the same block when
    ``tile.low`` equals ``tile.high``. If only a few members of a group are unsettled, its tile count is
    linear in its size. Each group's tiles are distributed across all tasks.
    """

    def count_blocks(condition: Column) -> Column:
        return ceil_div(
            F.sum(when(condition, col("weight")).otherwise(0)), block_weight
        )

    block_counts = members.groupBy("group").agg(
        count_blocks(~col("settled")).alias("n_open"),
        count_blocks(col("settled")).alias("n_settled"),
    )
    block_id = "if(settled, n_open + pmod(xxhash64(member.node), n_settled), pmod(xxhash64(member.node), n_open))"
    blocks = (
        lookup_join(members, block_counts.filter("n_open > 0"), "group")
        .groupBy(
            "group",
            expr(f"{block_id} AS block"),
            expr("if(settled, n_open, n_open + n_settled) AS partners"),
        )
        .agg(collect_list("member").alias("members"))
    )
    tile_key = expr(
        "struct(group, least(block, partner) AS low, greatest(block, partner) AS high) AS tile"
    )
    return (
        blocks.withColumn("partner", expr("explode(sequence(0L, partners - 1))"))
        .groupBy(tile_key)
        .agg(
            expr("any_value(members) FILTER (WHERE block <= partner) AS left"),
            expr("any_value(members) FILTER (WHERE block >= partner) AS right"),
        )
        .filter(
            "left IS NOT NULL AND right IS NOT NULL AND (tile.low < tile.high OR size(left) > 1)"
        )
    )


def tile_slices(batch: pa.RecordBatch) -> Iterator[tuple[slice, slice, bool]]:
    """Yield each tile's slices into the flattened ``left`` and ``right``, and whether both are the same block."""
    diagonal_mask = (
        batch["tile"].field("low").to_numpy() == batch["tile"].field("high").to_numpy()
    )
    for left, right, is_diagonal in zip(
        pairwise(get_offsets(batch["left"])),
        pairwise(get_offsets(batch["right"])),
        diagonal_mask,
    ):
        yield slice(*left), slice(*right), is_diagonal
