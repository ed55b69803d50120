"""Explode integer ranges into rows, and binary search sorted arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, try_element_at, when

from slot_planner.functions.columns import as_column, quote_identifier
from slot_planner.tuning import shuffle_partitions, small_rows


def expand_range(
    df: DataFrame,
    start: Column | str | int,
    end: Column | str | int,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end`` inclusive, in column ``name``.

    An empty range produces no rows. Ranges are split into chunks and repartitioned before they are
    exploded, so a long range neither builds a large array nor creates a straggler task.
    ``num_partitions`` defaults to the session's shuffle partition count.
    A literal single-value range adds no rows, so it skips the shuffle.
    """
    if isinstance(start, int) and isinstance(end, int) and start == end:
        return df.withColumn(name, lit(start).cast("long"))
    chunk_size = small_rows(df.sparkSession)
    bounds = {
        "_from": as_column(start).cast("long"),
        "_to": as_column(end).cast("long"),
    }
    return (
        df.withColumns(bounds)
        .withColumn(
            "_chunk",
            expr(
                f"explode(if(_from <= _to, sequence(_from, _to, {chunk_size}), NULL))"
            ),
        )
        .repartition(num_partitions or shuffle_partitions(df.sparkSession))
        .withColumn(
            name,
            expr(f"explode(sequence(_chunk, least(_chunk + {chunk_size - 1}, _to)))"),
        )
        .drop("_from", "_to", "_chunk")
    )


def search_sorted(
    df: DataFrame,
    array: Column,
    max_length: int,
    predicate: Callable[[Column], Column],
    name: str,
) -> DataFrame:
    """Add column ``name`` with the number of leading elements of a sorted ``array`` that satisfy ``predicate``.

    This is a binary search with one projection per step. It supports whole-stage codegen,
    whereas ``size(filter(...))`` would be interpreted and would scan every element.
    """
    position = col(quote_identifier(name))
    df = df.withColumn(name, lit(0))
    for bit in reversed(range(max_length.bit_length())):
        probe = position + (1 << bit)
        element = try_element_at(array, probe)
        df = df.withColumn(name, when(predicate(element), probe).otherwise(position))
    return with_pushdown_barrier_column(df, name, position)


def with_pushdown_barrier_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown for filters on it.

    Spark pushes a filter through projections by inlining their expressions. When each projection
    references the previous one twice, the filter expression doubles in size at every step.
    """
    return df.withColumn(name, explode(F.array(value)))
