"""Small cases whose results were worked out by hand. All people are made up for the tests."""

from collections import Counter
from datetime import datetime, timedelta

from slot_planner import Drive
from slot_planner.operators.census import GroupCounts
from slot_planner.plans.clinics import (
    capacity_audit,
    clinic_calendar_schedule,
    deadline_capacity,
)
from slot_planner.plans.courses import audit_courses
from slot_planner.plans.eligibility import dose_eligibility_audit
from slot_planner.plans.progress import plan_vs_actual
from slot_planner.plans.replanning import change_notices
from slot_planner.plans.supply import allocate_supply
from tests.helpers import START, row_multiset, day, make_roster, table

DRIVE = Drive(START, 3)
CLINICS = [
    ("A", 2, day(1), [day(3), day(0), day(2), day(3)], None),
    ("B", -1, day(9), None, None),
]


def at(day_offset, seconds=0):
    return datetime(2021, 8, 25, 9) + timedelta(days=day_offset, seconds=seconds)


def make_visits(spark, columns, rows):
    """Build a visits DataFrame with IDs starting at 0 and a duplicate of the first row."""
    visits = [
        {"visit_id": visit_id, **dict(zip(columns, row))}
        for visit_id, row in enumerate(rows)
    ]
    return table(spark, visits + visits[:1], "visits")


def test_planning_respects_each_clinic_calendar_and_capacity(spark):
    roster = make_roster(spark, {"A": 5, "B": 1, "C": 4})
    clinics = table(spark, CLINICS, "clinics")
    assert row_multiset(
        clinic_calendar_schedule(roster, clinics, DRIVE), "city", "slot_day"
    ) == {
        ("A", day(1)): 2,
        ("A", day(4)): 2,
        ("A", day(5)): 1,
        ("B", None): 1,
        ("C", day(0)): 3,
        ("C", day(1)): 1,
    }
    required_capacity = deadline_capacity(roster, clinics, day(4), DRIVE)
    expected = [("A", 2, 3, 1), ("B", 0, None, None), ("C", 5, 1, 0)]
    assert row_multiset(
        required_capacity, "city", "open_days", "needed_capacity", "extra_capacity"
    ) == Counter(expected)


def test_capacity_audit_compares_bookings_to_daily_capacity(spark):
    rows = [
        ("A", day(1), outcome) for outcome in ("given", "no_show", None, "cancelled")
    ]
    rows += [("A", day(2), None), ("C", day(2), None), (None, day(2), None)]
    visits = make_visits(spark, ["city", "booked_day", "outcome"], rows)
    expected = [("A", day(1), 3, 2, 1), ("A", day(2), 1, 0, 1), ("C", day(2), 1, 3, 0)]
    assert row_multiset(
        capacity_audit(visits, table(spark, CLINICS, "clinics"), DRIVE)
    ) == Counter(expected)


def test_plan_vs_actual_tracks_first_doses(spark):
    rows = [("A", 1, at(-1)), ("A", 1, at(1)), ("A", 2, at(1)), ("A", 1, at(4))]
    progress = plan_vs_actual(
        make_roster(spark, {"A": 5}),
        make_visits(spark, ["city", "dose_no", "given_at"], rows),
        DRIVE,
    )
    expected = [
        (day(-1), 0, 1, -1),
        (day(0), 3, 0, 2),
        (day(1), 2, 1, 3),
        (day(4), 0, 1, 2),
    ]
    assert row_multiset(progress, "slot_day", "planned", "given", "behind") == Counter(
        expected
    )


def test_courses_are_classified_by_dose_interval(spark):
    doses_by_status = {
        "complete": {1: 0, 2: 21},
        "too_soon": {1: 0, 2: 20},
        "out_of_order": {1: 5, 2: 4},
        "no_first_dose": {2: 0},
        "waiting": {1: 99},
        "overdue": {1: 0},
    }
    rows = [
        (status, dose_no, at(day_offset))
        for status, doses in doses_by_status.items()
        for dose_no, day_offset in doses.items()
    ]
    audit = audit_courses(
        make_visits(spark, ["email", "dose_no", "given_at"], rows), today=day(100)
    )
    assert row_multiset(audit, "person", "status", "repeated_doses") == Counter(
        (status, status, 0) for status in doses_by_status
    )


def test_change_notices_include_only_changed_appointments(spark):
    old_rows = [
        ("same", "A", day(0)),
        ("SAME", "A", day(7)),
        ("moved", "A", day(0)),
        ("cancelled", "A", day(1)),
    ]
    new_rows = [
        ("same", "A", day(0)),
        ("moved", "B", day(0)),
        ("added", "A", day(1)),
        (None, "A", day(1)),
    ]
    notices = change_notices(
        *(
            table(spark, rows, "email string, city string, slot_day date")
            for rows in (old_rows, new_rows)
        )
    )
    assert sorted(row[:2] for row in notices.collect()) == [
        (change_type, change_type) for change_type in ("added", "cancelled", "moved")
    ]


def test_dose_eligibility_uses_point_in_time_roster(spark):
    employees = [("ann", "A"), (" ANN", "B"), ("bob", None)]
    roster = table(
        spark,
        [{"email": email, "city": city} for email, city in employees],
        "employees",
    )
    changes = [
        (2, at(5), "update", "C"),
        (1, at(5), "update", "D"),
        (3, at(9, 30), "leave", None),
        (4, at(7), "", "E"),
    ]
    columns = ("change_id", "changed_at", "change_type", "city")
    changes = table(
        spark,
        [{"email": "Ann", **dict(zip(columns, change))} for change in changes],
        "roster_changes",
    )
    cases = {
        ("ann", "B", at(5, -1)): (None, "ok"),
        ("ann", "C", at(4)): (None, "other_city"),
        ("ann", "C", at(5)): (2, "ok"),
        ("ann", "A", at(9, 29)): (2, "other_city"),
        ("ann", None, at(8)): (2, "no_city"),
        ("ann", "C", at(9, 31)): (3, "left"),
        ("bob", "A", at(0)): (None, "no_city"),
        ("cy", None, at(0)): (None, "not_listed"),
        (" ", "A", at(0)): (None, "no_person"),
    }
    audit = dose_eligibility_audit(
        make_visits(spark, ["email", "city", "given_at"], cases), roster, changes
    )
    assert [(row.change_id, row.verdict) for row in sorted(audit.collect())] == list(
        cases.values()
    )


def test_supply_allocation_uses_largest_remainder_method(spark):
    def allocate(demand_by_city, supply):
        group_counts = GroupCounts.of_counts(
            table(spark, list(demand_by_city.items()), "city string, need long"),
            "city",
            "need",
        )
        return dict(
            allocate_supply(group_counts, supply).select("city", "doses").collect()
        )

    assert allocate({"A": 1, "B": 1, "C": 3, "D": 5}, 5) == {
        "A": 0,
        "B": 0,
        "C": 2,
        "D": 3,
    }
    assert allocate({"b": 10**15, "a": 10**15, "c": 1}, 10**15 + 1) == {
        "a": 5 * 10**14,
        "b": 5 * 10**14,
        "c": 1,
    }
    assert allocate({"b": 1, "a": 1}, 1) == {"a": 1, "b": 0}
    assert allocate({"A": 2}, 9) == {"A": 2}
