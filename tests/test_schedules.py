from collections import Counter
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from slot_planner import (
    Drive,
    drive_plan,
    parallel_report,
    parallel_schedule,
    replicate,
    schedule_report,
    serial_report,
    serial_schedule,
    slot_calendar,
    with_row_index,
)
from slot_planner.plans.priority import drive_plan_preview
from slot_planner.plans.schedules import lottery_schedule, find_unscheduled_rows
from slot_planner.queries import schedules as queries
from slot_planner.sources.tables import ROSTER_COLUMNS, read_table
from tests.helpers import START, row_multiset, day, make_roster, table

FOUR_A_DAY = Drive(START, 4)
UNEVEN_CITY_SIZES = {"A": 5, "B": 3, "C": 3}
# Records per city, number of such cities, their rank, and the tier's first and last serial day.
TIERS = [
    (14, 1, 1, date(2021, 8, 25), date(2021, 9, 7)),
    (8, 1, 2, date(2021, 9, 8), date(2021, 9, 15)),
    (7, 1, 3, date(2021, 9, 16), date(2021, 9, 22)),
    (6, 1, 4, date(2021, 9, 23), date(2021, 9, 28)),
    (5, 6, 5, date(2021, 9, 29), date(2021, 10, 28)),
    (4, 9, 11, date(2021, 10, 29), date(2021, 12, 3)),
    (3, 15, 20, date(2021, 12, 4), date(2022, 1, 17)),
    (2, 46, 35, date(2022, 1, 18), date(2022, 4, 19)),
    (1, 262, 81, date(2022, 4, 20), date(2023, 1, 6)),
]


def count_by_city_and_day(schedule):
    return {
        (city, (slot_day - START).days): n
        for (city, slot_day), n in row_multiset(schedule, "city", "slot_day").items()
    }


def test_serial_schedule_shares_daily_capacity_across_cities(spark):
    schedule = serial_schedule(
        make_roster(spark, UNEVEN_CITY_SIZES), FOUR_A_DAY, view="ragged"
    )
    assert schedule.columns == [
        "city",
        "person",
        "city_name",
        "population",
        "sequence",
        "slot_day",
    ]
    assert count_by_city_and_day(spark.table("ragged")) == {
        ("A", 0): 4,
        ("A", 1): 1,
        ("B", 1): 3,
        ("C", 2): 3,
    }


def test_scheduled_and_unscheduled_rows_reconcile_with_roster(spark):
    roster = make_roster(spark, {**UNEVEN_CITY_SIZES, None: 2})
    scheduled = serial_schedule(roster, FOUR_A_DAY, remainder="drop")
    unscheduled = find_unscheduled_rows(roster, FOUR_A_DAY)
    assert row_multiset(unscheduled, "city", "reason") == {
        ("C", "partial_day"): 3,
        (None, "no_city"): 2,
    }
    assert row_multiset(scheduled, "city", "person") + row_multiset(
        unscheduled, "city", "person"
    ) == row_multiset(roster)


def test_drop_remainder_returns_no_rows_below_daily_capacity(spark):
    assert (
        serial_schedule(
            make_roster(spark, {"A": 3}), FOUR_A_DAY, remainder="drop"
        ).collect()
        == []
    )
    assert slot_calendar(spark, 3, FOUR_A_DAY, remainder="drop").collect() == []


def test_parallel_schedule_starts_every_city_on_first_day(spark):
    schedule = parallel_schedule(make_roster(spark, UNEVEN_CITY_SIZES), FOUR_A_DAY)
    assert count_by_city_and_day(schedule) == {
        ("A", 0): 4,
        ("A", 1): 1,
        ("B", 0): 3,
        ("C", 0): 3,
    }


def test_serial_schedule_supports_custom_grouping_and_ordering(spark):
    rows = [
        ("Twin", "XA", "a", 30),
        ("Twin", "XA", "b", 20),
        ("Twin", "XB", "c", 10),
        ("Twin", None, "d", 0),
    ]
    roster = table(spark, rows, "city string, state string, name string, urgency int")
    schedule = serial_schedule(
        roster, Drive(START, 1), by=["state", "city"], order_by="urgency"
    )
    assert row_multiset(schedule, "name", "slot_day") == Counter(
        [("b", day(0)), ("a", day(1)), ("c", day(2))]
    )


def test_serial_schedule_matches_plan_joined_to_calendar(spark):
    roster = make_roster(spark, UNEVEN_CITY_SIZES)
    plan = with_row_index(drive_plan(roster), ["sequence", "city"])
    joined = plan.join(
        slot_calendar(spark, roster.count(), FOUR_A_DAY), "row_idx"
    ).drop("row_idx")
    assert row_multiset(joined) == row_multiset(serial_schedule(roster, FOUR_A_DAY))


def test_plan_and_preview_are_sorted_by_priority(spark, data_root):
    roster = read_table(spark, data_root / "sf0.001", "employees")
    ranks = [row.sequence for row in drive_plan(roster).collect()]
    assert ranks == sorted(ranks)
    preview = drive_plan_preview(
        make_roster(spark, {None: 9, "B": 2, "A": 2, "C": 1}), n=3
    ).collect()
    assert [(row.city, row.person, row.sequence) for row in preview] == [
        ("A", 0, 2),
        ("A", 1, 2),
        ("B", 0, 2),
    ]


def test_500_records_replicated_100_times_fill_500_days(spark):
    sizes = [
        record_count
        for record_count, city_count, *_ in TIERS
        for _ in range(city_count)
    ]
    roster = replicate(
        make_roster(
            spark, {f"city_{index:03d}": size for index, size in enumerate(sizes)}
        )
    )
    report = schedule_report(
        serial_schedule(roster), ["city", "population", "sequence"]
    )
    tiers = report.groupBy("population", "sequence", "time_taken").agg(
        count("*"), F.min("first_day"), F.max("last_day")
    )
    assert row_multiset(tiers) == Counter(
        (
            100 * record_count,
            rank,
            f"{24 * (record_count - 1)} hours" if record_count > 1 else "0 seconds",
            city_count,
            first_day,
            last_day,
        )
        for record_count, city_count, rank, first_day, last_day in TIERS
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    sizes=st.dictionaries(
        st.sampled_from([None, "", "a", "B", "c", "é"]), st.integers(1, 12), min_size=2
    ),
    capacity=st.integers(1, 7),
)
def test_schedules_and_reports_match_reference_implementation(spark, sizes, capacity):
    roster = make_roster(spark, sizes)
    drive = Drive(START, capacity)
    cities = sorted(
        (city for city in sizes if city is not None),
        key=lambda city: (-sizes[city], city),
    )
    queue = [(city, person) for city in cities for person in range(sizes[city])]
    for schedule, report, slots in (
        (
            serial_schedule(roster, drive),
            serial_report(roster, drive),
            range(len(queue)),
        ),
        (
            parallel_schedule(roster, drive),
            parallel_report(roster, drive),
            [person for _, person in queue],
        ),
    ):
        expected = Counter(
            (*row, day(slot // capacity)) for row, slot in zip(queue, slots)
        )
        assert row_multiset(schedule, "city", "person", "slot_day") == expected
        assert row_multiset(report.drop("idx", "population")) == row_multiset(
            schedule_report(schedule)
        )


def test_lottery_schedule_preserves_rows_and_daily_counts(spark, odd_dir, either_size):
    lottery = queries.lottery_schedule(spark, odd_dir)
    parallel = queries.parallel_schedule(spark, odd_dir)
    assert row_multiset(lottery, "city", "slot_day") == row_multiset(
        parallel, "city", "slot_day"
    )
    assert row_multiset(lottery, *ROSTER_COLUMNS) == row_multiset(
        parallel, *ROSTER_COLUMNS
    )


def test_lottery_schedule_is_unbiased_and_deterministic_per_city_and_seed(spark):
    lottery_rows = row_multiset(
        lottery_schedule(make_roster(spark, {"A": 1000}), seed=42)
    )
    assert lottery_rows == row_multiset(
        lottery_schedule(
            make_roster(spark, {"B": 7, "A": 1000}).repartition(5), 42
        ).filter("city = 'A'")
    )
    assert lottery_rows != row_multiset(
        lottery_schedule(make_roster(spark, {"A": 1000}), seed=43)
    )
    assert (
        200
        < sum(
            person < 500 and slot_day < day(5) for _, person, slot_day in lottery_rows
        )
        < 300
    )


@pytest.mark.parametrize(
    "arguments", [{"remainder": "other"}, {"by": "town"}, {"order_by": "age"}]
)
def test_serial_schedule_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        serial_schedule(make_roster(spark, UNEVEN_CITY_SIZES), **arguments)
