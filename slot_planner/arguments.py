"""Argument validation helpers that raise ``ValueError`` before any Spark job runs."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from slot_planner.functions.dates import DATE_PATTERN

ColumnNames = str | Sequence[str]


def to_column_names(names: ColumnNames) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def to_date_value(value: date | str, arg_name: str) -> date:
    """Convert a date, datetime or day/month/year string such as ``25/08/2021`` or ``5/8/2021`` to a date."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    match = re.fullmatch(DATE_PATTERN, value) if isinstance(value, str) else None
    if match is None:
        raise ValueError(
            f"{arg_name} must be a date or day/month/year text, not {value!r}"
        )
    day, month, year = map(int, match.groups())
    try:
        return date(year, month, day)
    except ValueError:
        raise ValueError(
            f"{arg_name} is not a day of the calendar: {value!r}"
        ) from None


def require_integer(value: int, arg_name: str, minimum: int) -> None:
    if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
        raise ValueError(
            f"{arg_name} must be a whole number of at least {minimum}, not {value!r}"
        )


def require_fraction(value: float, arg_name: str) -> None:
    if not 0 < value <= 1:
        raise ValueError(f"{arg_name} must be above 0 and at most 1, not {value!r}")


def require_choice(value: str, arg_name: str, choices: Sequence[str]) -> None:
    if value not in choices:
        raise ValueError(
            f"{arg_name} must be one of {', '.join(choices)}, not {value!r}"
        )


def require_columns(
    df: DataFrame, present: Iterable[str] = (), absent: Iterable[str] = ()
) -> None:
    """Validate that ``df`` has every column in ``present`` and none of the columns in ``absent``."""
    columns = set(df.columns)
    if missing := [name for name in present if name not in columns]:
        raise ValueError(f"the table has no column {', '.join(missing)}")
    if conflicting := [name for name in absent if name in columns]:
        raise ValueError(f"the table already has a column {', '.join(conflicting)}")
