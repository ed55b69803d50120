"""FIFO queues with a daily capacity, where people arrive over time and the backlog carries over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lead, lit, struct

from slot_planner.arguments import ColumnNames, to_column_names
from slot_planner.functions.columns import as_column, quote_identifiers
from slot_planner.operators.numbering import with_group_index
from slot_planner.operators.ranges import expand_range

DAYS_PER_BLOCK = 4_096


def with_backlog(
    daily_counts: DataFrame,
    by: ColumnNames,
    capacity: int,
    booked_slots: Column | str | int = 0,
) -> DataFrame:
    """Compute each queue's backlog on the days when it has activity.

    ``daily_counts`` has one row per queue (``by``) and integer ``day``, with the number of people who
    ``arrived`` at the start of that day. Each day has ``capacity`` slots, minus ``booked_slots``;
    unused slots do not carry over. Adds:

    - ``waiting``: the queue length at the start of the day, including new arrivals;
    - ``arrived_so_far``: cumulative arrivals up to and including the day;
    - ``next_day``: the queue's next day in the input, or null.

    Carrying the backlog from day to day is a recurrence, but it has a closed form: the cumulative
    surplus of arrivals over slots, minus its running minimum. Running sums and minima are
    associative, so they are computed within blocks of days and then combined across blocks. No window
    partition holds more than one block's days or one queue's blocks, however long the queue runs.
    """
    queue_columns = quote_identifiers(to_column_names(by))
    demand = col("arrived") + as_column(booked_slots)
    block_key = struct(
        *queue_columns, expr(f"day - pmod(day, {DAYS_PER_BLOCK}) AS _from")
    )
    block_window = Window.partitionBy("_block").orderBy("day")
    running_totals = daily_counts.withColumn("_block", block_key).withColumns(
        {
            "_surplus": F.sum(demand).over(block_window)
            - demand
            - col("day") * capacity,
            "_arrived": F.sum("arrived").over(block_window),
            "_next": lead("day").over(block_window),
        }
    )
    block_stats = running_totals.groupBy("_block").agg(
        F.sum(demand), F.sum("arrived"), F.min("_surplus"), F.min("day")
    )
    block_offsets = _compute_block_offsets(
        block_stats.toDF("_block", "demand", "arrived", "lowest", "first_day"),
        queue_columns,
    )
    return (
        running_totals.withColumn("_lowest", F.min("_surplus").over(block_window))
        .join(block_offsets, "_block")
        .selectExpr(
            *quote_identifiers(daily_counts.columns),
            "_arrived + _arrived_before AS arrived_so_far",
            "coalesce(_next, _next_after) AS next_day",
            "arrived + _surplus - least(_lowest, _lowest_before) AS waiting",
        )
    )


def fill_free_slots(
    people: DataFrame,
    bookings: DataFrame,
    by: ColumnNames,
    order_by: ColumnNames,
    capacity: int,
) -> DataFrame:
    """Advance each person's ``day`` to the earliest day on which their queue has a free slot.

    ``bookings`` has one row per booked slot, with the ``by`` and ``day`` columns. People are served
    in order of ``day`` and then ``order_by``. The slots to fill are derived from daily counts and
    numbered, and each queue's n-th slot is assigned to its n-th person.
    """
    by = to_column_names(by)
    queue_day_columns = [*quote_identifiers(by), "day"]
    daily_counts = (
        people.select(*queue_day_columns, lit(True).alias("_is_new"))
        .union(bookings.select(*queue_day_columns, lit(False)))
        .groupBy(*queue_day_columns)
        .agg(
            count_if("_is_new").alias("arrived"),
            expr(f"least(count_if(NOT _is_new), {capacity}) AS taken"),
        )
    )
    backlog = with_backlog(daily_counts, by, capacity, "taken")
    # Between one active day and the next, the backlog fills any free slots.
    served_count = expr(f"least(waiting, (next_day - day) * {capacity} - taken)")
    slots = expand_range(backlog, 1, served_count, "nth").selectExpr(
        *quote_identifiers(by),
        "arrived_so_far - waiting + nth AS _turn",
        f"day + (taken + nth - 1) div {capacity} AS day",
    )
    ranked_people = with_group_index(
        people, by, ["day", *to_column_names(order_by)], "_turn"
    )
    # Force a sort-merge join: Spark estimates the slots at their pre-explode size and would broadcast a row per person.
    return (
        ranked_people.drop("day")
        .join(slots.hint("merge"), [*by, "_turn"])
        .select(*quote_identifiers(people.columns))
    )


def _compute_block_offsets(
    block_stats: DataFrame, queue_columns: list[str]
) -> DataFrame:
    """Compute the values carried between blocks. ``_lowest_before`` is relative to the block's own start."""
    queue_window = Window.partitionBy(
        *(f"_block.{name}" for name in queue_columns)
    ).orderBy("first_day")
    preceding_window = queue_window.rowsBetween(Window.unboundedPreceding, -1)
    return block_stats.withColumn(
        "before", F.sum("demand").over(queue_window) - col("demand")
    ).select(
        "_block",
        (F.sum("arrived").over(queue_window) - col("arrived")).alias("_arrived_before"),
        (F.min(expr("lowest + before")).over(preceding_window) - col("before")).alias(
            "_lowest_before"
        ),
        lead("first_day").over(queue_window).alias("_next_after"),
    )
