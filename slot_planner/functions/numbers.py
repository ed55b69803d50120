"""64-bit integer arithmetic that stays exact at any table size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function

from slot_planner.functions.columns import as_column


def int_div(dividend: Column | str, divisor: Column | str | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", as_column(dividend), as_column(divisor))


def ceil_div(dividend: Column | str, divisor: Column | str | int) -> Column:
    """Return the quotient of non-negative integers, rounded up."""
    rounding_offset = (
        divisor - 1 if isinstance(divisor, int) else as_column(divisor) - 1
    )
    return int_div(as_column(dividend) + rounding_offset, divisor)


def batch_number(row_num: Column | str, batch_size: int) -> Column:
    """Return a row's batch number for batches of ``batch_size`` rows. Row and batch numbers are one-based."""
    return ceil_div(row_num, batch_size)
