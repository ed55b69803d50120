"""Select documents from a corpus without shuffling their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from slot_planner.functions.columns import comparable_columns
from slot_planner.llm.columns import get_passthrough_names

# An 8 MB bitmap. Rows are wide to reduce the per-row memory overhead of the broadcast.
BITMAP_ROWS, LONGS_PER_ROW = 1 << 16, 16


def with_approx_membership(
    df: DataFrame, keys_df: DataFrame, key: list[str]
) -> DataFrame:
    """Add ``probably_listed``: true for every row whose key is in ``keys_df``, with possible false positives.

    Keys are hashed into a fixed-size bitmap (a single-hash Bloom filter), which is broadcast. More keys
    raise the false positive rate but not the size of the bitmap. Key matching is null-safe.
    """
    key_hash = xxhash64(*key)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    word_index = pmod(shiftright(key_hash, 8), lit(LONGS_PER_ROW))
    row_index = pmod(shiftright(key_hash, 16), lit(BITMAP_ROWS)).alias("bitmap_row")
    bitmap_words = (
        expr(f"bit_or(if(lane = {index}, bit, 0))") for index in range(LONGS_PER_ROW)
    )
    bitmap = keys_df.select(row_index, word_index.alias("lane"), bit_mask.alias("bit"))
    bitmap = bitmap.groupBy("bitmap_row").agg(array(*bitmap_words).alias("bitmap_bits"))
    joined = df.select("*", row_index).join(broadcast(bitmap), "bitmap_row", "left")
    is_set = coalesce(col("bitmap_bits")[word_index], lit(0)).bitwiseAND(bit_mask) != 0
    return joined.select(*df.columns, is_set.alias("probably_listed"))


def probably_listed(df: DataFrame, keys_df: DataFrame, key: list[str]) -> DataFrame:
    """Keep the rows flagged by ``with_approx_membership``. Follow with an exact join to remove false positives."""
    return (
        with_approx_membership(df, keys_df, key)
        .filter("probably_listed")
        .drop("probably_listed")
    )


def break_ties(df: DataFrame, is_tied: Column, group: str) -> DataFrame:
    """Return the passthrough columns of all untied rows and of the smallest tied row in each group."""
    passthrough = df.select(get_passthrough_names(df))
    min_row = min_by(
        struct(*passthrough.columns), struct(*comparable_columns(passthrough.schema))
    )
    winners = df.filter(is_tied).groupBy(group).agg(min_row.alias("winner"))
    return (
        df.filter(~is_tied)
        .select(passthrough.columns)
        .union(winners.select("winner.*"))
    )
