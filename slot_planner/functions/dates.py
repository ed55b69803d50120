"""Column expressions for day/month/year strings, epoch seconds and durations.

Invalid input returns null instead of failing the job. Results are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    datediff,
    dayofmonth,
    expr,
    lit,
    lpad,
    make_dt_interval,
    month,
    regexp_replace,
    unix_date,
    when,
)

from slot_planner.functions.columns import as_column

# Input format: day/month/year with optional zero padding and a year from 1000 to 9999.
DATE_PATTERN = "([0-9]{1,2})/([0-9]{1,2})/([1-9][0-9]{3})"
# Output format and the date range it can represent.
DATE_FORMAT = "dd/MM/yyyy"
MIN_FORMATTABLE_DATE = "DATE '1000-01-01'"
MAX_FORMATTABLE_DATE = "DATE '9999-12-31'"

HOURS_PER_DAY = 24
SECONDS_PER_DAY = 86_400

SQL_FUNCTIONS = (
    f"""slot_date(start_day DATE, day_no BIGINT) RETURNS DATE RETURN
        CASE WHEN day_no BETWEEN datediff({MIN_FORMATTABLE_DATE}, start_day) + 1
                             AND datediff({MAX_FORMATTABLE_DATE}, start_day) + 1
             THEN date_add(start_day, CAST(day_no - 1 AS INT)) END""",
    f"""slot_date_text(start_day DATE, day_no BIGINT) RETURNS STRING RETURN
        date_format(slot_date(start_day, day_no), '{DATE_FORMAT}')""",
)


def parse_date(text: Column | str) -> Column:
    """Parse a day/month/year string, returning null for malformed input or an invalid date."""
    anchored_pattern = rf"\A{DATE_PATTERN}\z"
    iso_text = regexp_replace(text, anchored_pattern, "$3-$2-$1")
    return when(as_column(text).rlike(anchored_pattern), iso_text.try_cast("date"))


def format_date(date_col: Column | str) -> Column:
    """Format a date as a zero-padded day/month/year string, such as ``05/08/2021``.

    Avoids ``date_format``, which casts to timestamp and overflows well within the valid date range.
    """
    year = F.year(date_col)
    year_text = when(year.between(0, 999), lpad(year, 4, "0")).otherwise(
        year.cast("string")
    )
    return concat(
        lpad(dayofmonth(date_col), 2, "0"),
        lit("/"),
        lpad(month(date_col), 2, "0"),
        lit("/"),
        year_text,
    )


def add_days(date_col: Column | str, days: Column | str | int) -> Column:
    """Add a 64-bit number of calendar days to a date, returning null outside Spark's date range."""
    return date_from_unix_date(
        (unix_date(date_col) + as_column(days).cast("long")).try_cast("int")
    )


def formattable_date_or_null(date_col: Column | str) -> Column:
    """Return the date if it has a four-digit year, otherwise null."""
    date_col = as_column(date_col)
    return when(
        date_col.between(expr(MIN_FORMATTABLE_DATE), expr(MAX_FORMATTABLE_DATE)),
        date_col,
    )


def slot_date(start_day: Column | str, day_no: Column | str) -> Column:
    """Return the date of drive day ``day_no`` (day 1 is ``start_day``), or null outside the formattable range."""
    return formattable_date_or_null(
        add_days(start_day, as_column(day_no).cast("long") - 1)
    )


def slot_date_text(start_day: Column | str, day_no: Column | str) -> Column:
    """Return ``slot_date`` formatted as a day/month/year string."""
    return format_date(slot_date(start_day, day_no))


def register_functions(spark: SparkSession) -> None:
    """Register ``slot_date`` and ``slot_date_text`` as temporary SQL functions. Spark inlines their bodies."""
    for definition in SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def to_epoch_seconds(date_col: Column | str) -> Column:
    """Convert a date to Unix epoch seconds at midnight UTC."""
    return unix_date(date_col).cast("long") * SECONDS_PER_DAY


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Format integer epoch seconds as a UTC timestamp string, such as ``2021-08-05 00:00:00``."""
    return (expr("TIMESTAMP_NTZ '1970-01-01'") + make_dt_interval(secs=seconds)).cast(
        "string"
    )


def duration_seconds(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the whole seconds elapsed from ``start_ts`` to a later ``end_ts``."""
    return (as_column(end_ts) - as_column(start_ts)).cast("long")


def format_elapsed_days(days: Column | str) -> Column:
    """Format a day count as a report duration: ``312 hours`` for 13, ``0 seconds`` for 0."""
    days = as_column(days)
    hours = (days.cast("long") * HOURS_PER_DAY).cast("string")
    return when(days == 0, "0 seconds").otherwise(concat(hours, lit(" hours")))


def format_date_span(start_date: Column | str, end_date: Column | str) -> Column:
    """Format the calendar days between two dates or timestamps using ``format_elapsed_days``."""
    return format_elapsed_days(datediff(end_date, start_date))
