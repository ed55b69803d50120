"""Drive configuration shared by all plans (start date and daily capacity), and slot-to-date arithmetic."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import datediff, greatest, lit, to_date

from slot_planner.arguments import to_date_value, require_choice, require_integer
from slot_planner.functions.dates import add_days
from slot_planner.functions.numbers import ceil_div, int_div

REMAINDER_MODES = ("keep", "drop")


@dataclass(frozen=True)
class Drive:
    """Configuration for a drive in which each queue serves ``capacity`` people per calendar day from ``start``.

    ``start`` is a date or a day/month/year string. In the methods, a *slot* is a queue position and
    a *day* is an offset in days from ``start``; both are zero-based.
    """

    start: date | str = date(2021, 8, 25)
    capacity: int = 100

    def __post_init__(self) -> None:
        require_integer(self.capacity, "capacity", minimum=1)
        object.__setattr__(self, "start", to_date_value(self.start, "start"))

    def day_of_slot(self, slot: Column | str) -> Column:
        return int_div(slot, self.capacity)

    def day_of_date(self, calendar_date: Column | str) -> Column:
        return datediff(calendar_date, lit(self.start)).cast("long")

    def day_after(self, timestamp: Column | str) -> Column:
        """Return the offset of the first drive day after the timestamp's date."""
        return greatest(self.day_of_date(to_date(timestamp)) + 1, lit(0))

    def date_of_day(self, day_offset: Column | str) -> Column:
        return add_days(lit(self.start), day_offset)

    def date_of_slot(self, slot: Column | str) -> Column:
        return self.date_of_day(self.day_of_slot(slot))

    def days_needed(self, headcount: Column | str) -> Column:
        """Return the number of days a dedicated queue needs to serve ``headcount`` people."""
        return ceil_div(headcount, self.capacity)

    def slots_for(self, headcount: int, remainder: str) -> int:
        """Return the number of slots to allocate, including (``keep``) or excluding (``drop``) a partial last day."""
        require_choice(remainder, "remainder", REMAINDER_MODES)
        return (
            headcount if remainder == "keep" else headcount - headcount % self.capacity
        )


DEFAULT_DRIVE = Drive()
