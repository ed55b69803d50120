from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import expr, lit

from slot_planner import Drive, register_functions
from slot_planner.functions import dates
from slot_planner.functions.numbers import batch_number
from tests.helpers import START, session_settings, table


def evaluate(spark, data_type, values, expression):
    df = table(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_accepts_only_valid_dates_in_exact_format(spark, ansi):
    valid = {
        "25/08/2021": START,
        "5/8/2021": date(2021, 8, 5),
        "29/2/2024": date(2024, 2, 29),
    }
    invalid = [
        None,
        "",
        "31/02/2021",
        "29/02/2100",
        "25/08/21",
        " 25/08/2021",
        "25/08/2021\n",
        "1/1/0999",
        "2021-08-25",
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(
            spark, "string", [*valid, *invalid], dates.parse_date("value")
        )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_dates_round_trip_through_strings_and_epoch_seconds(spark):
    days = [date(2021, 8, 5), date(1969, 12, 31), date(2022, 3, 13), None]
    assert (
        evaluate(spark, "date", days, dates.parse_date(dates.format_date("value")))
        == days
    )
    assert evaluate(spark, "date", days[:2], dates.to_epoch_seconds("value")) == [
        1628121600,
        -86400,
    ]
    formatted = evaluate(
        spark, "date", days, dates.from_epoch_seconds(dates.to_epoch_seconds("value"))
    )
    assert formatted == [day and f"{day} 00:00:00" for day in days]


def test_add_days_returns_null_on_overflow(spark):
    result = evaluate(
        spark, "bigint", [7, -1, 2**40, None], dates.add_days(lit(START), "value")
    )
    assert result == [date(2021, 9, 1), date(2021, 8, 24), None, None]


def test_durations_ignore_dst_transitions(spark):
    timestamps = [
        (
            datetime(2022, 3, 13, 0, 0, 0, 600_000),
            datetime(2022, 3, 14, 0, 0, 1, 500_000),
        )
    ]
    df = table(spark, timestamps, "a timestamp_ntz, b timestamp_ntz")
    assert df.select(
        dates.duration_seconds("a", "b"), dates.format_date_span("a", "b")
    ).first() == (86400, "24 hours")


def test_format_elapsed_days(spark):
    assert evaluate(
        spark, "int", [0, 13, None], dates.format_elapsed_days("value")
    ) == ["0 seconds", "312 hours", None]


def test_slot_dates_are_the_same_in_sql_and_python(spark):
    register_functions(spark)
    max_day_number = (date.max - START).days + 1
    day_numbers = [1, 0, 8, max_day_number, max_day_number + 1, -(2**40), None]
    expected = [
        "25/08/2021",
        "24/08/2021",
        "01/09/2021",
        "31/12/9999",
        None,
        None,
        None,
    ]
    assert (
        evaluate(
            spark, "bigint", day_numbers, dates.slot_date_text(lit(START), "value")
        )
        == expected
    )
    assert (
        evaluate(
            spark,
            "bigint",
            day_numbers,
            expr("slot_date_text(DATE '2021-08-25', value)"),
        )
        == expected
    )


@pytest.mark.parametrize(
    ("size", "batches"), [(100, [1, 1, 2, 2, 3]), (1, [1, 100, 101, 200, 201])]
)
def test_batch_numbers(spark, size, batches):
    assert (
        evaluate(spark, "bigint", [1, 100, 101, 200, 201], batch_number("value", size))
        == batches
    )


def test_drive_start_accepts_string_date_or_datetime():
    assert (
        Drive("5/8/2021", 7)
        == Drive(date(2021, 8, 5), 7)
        == Drive(datetime(2021, 8, 5, 12), 7)
    )


@pytest.mark.parametrize(
    "arguments",
    [
        {"capacity": 0},
        {"capacity": 1.5},
        {"capacity": True},
        {"start": "31/02/2021"},
        {"start": "2021-08-25"},
        {"start": None},
    ],
)
def test_drive_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Drive(**arguments)


def test_formats_extreme_dates_and_returns_null_for_out_of_range_slots(spark):
    slots = [0, -73_000_000, 11_000_000_000, 214_746_478_399, 214_746_478_400, None]
    formatted = evaluate(
        spark, "long", slots, dates.format_date(Drive().date_of_slot("value"))
    )
    # The Gregorian calendar repeats every 400 years (146,097 days).
    cycles, remaining_days = divmod(110_000_000, 146_097)
    date_in_cycle = START + timedelta(days=remaining_days)
    assert formatted == [
        "25/08/2021",
        "23/12/0022",
        f"{date_in_cycle:%d/%m}/{date_in_cycle.year + 400 * cycles}",
        "11/07/5881580",
        None,
        None,
    ]
