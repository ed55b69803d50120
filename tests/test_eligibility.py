"""The dose audit on awkward rows, and how much it shuffles. All people are made up for the tests."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from slot_planner.operators.as_of import as_of_join
from slot_planner.plans.eligibility import dose_eligibility_audit
from slot_planner.queries import progress
from slot_planner.sources.tables import SCHEMAS
from slot_planner.tuning import SMALL_ROWS_SETTING
from tests.helpers import (
    assert_matches_sql,
    row_multiset,
    session_settings,
    count_shuffled_rows,
    table,
    write_tables,
)

NOON = datetime(2021, 8, 25, 12)
CITIES = [None, "", " A", "A", "B", "a", "\u00c9vry"]


def test_audit_matches_sql_with_multiple_cities_nulls_ties_and_duplicates(
    spark, either_size, tmp_path
):
    rng = random.Random(0)
    emails = [None, "", " ", " P1", *["shared"] * 30, *(f"p{i}" for i in range(100))]
    timestamps = [NOON + timedelta(seconds=seconds) for seconds in range(0, 600, 20)]

    def generate_rows(count, id_column=None, **choices):
        choices = {"email": emails, "city": CITIES, **choices}
        records = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]
        records = [
            {**row, id_column: i} if id_column else row for i, row in enumerate(records)
        ]
        return records + records[::7]

    change_types = ["hire", "update", "leave", "Leave", None]
    tables = {
        "employees": generate_rows(350),
        "visits": generate_rows(1500, "visit_id", given_at=[None, *timestamps]),
        "roster_changes": generate_rows(
            250,
            "change_id",
            changed_at=[None, *timestamps[10:]],
            change_type=change_types,
        ),
    }
    data_dir = write_tables(tmp_path, {**dict.fromkeys(SCHEMAS, []), **tables})
    assert_matches_sql(
        progress.dose_eligibility_audit(spark, data_dir),
        progress.DOSE_ELIGIBILITY_AUDIT_SQL,
        data_dir,
    )


def test_null_and_duplicate_ids_do_not_drop_doses(spark, either_size):
    employees = [
        {"email": email, "city": city} for email in ("ann", "bob") for city in "ACE"
    ]
    changes = [
        {"email": "ann", "change_type": "update", "city": "B", "changed_at": NOON},
        {"email": "bob", "change_type": "leave", "changed_at": NOON},
        *(
            {
                "change_id": 7,
                "email": "cy",
                "change_type": "hire",
                "city": city,
                "changed_at": NOON,
            }
            for city in "BA"
        ),
    ]
    expected = [
        (1, "ann", "C", None, "ok"),
        (1, "ann", "B", None, "other_city"),
        (None, "bob", "A", None, "left"),
        (None, "cy", "B", 7, "ok"),
    ]
    visits = [
        {**dict(zip(("visit_id", "email", "city"), dose)), "given_at": NOON}
        for dose in expected
    ]
    tables = (
        table(spark, visits, "visits"),
        table(spark, employees, "employees"),
        table(spark, changes, "roster_changes"),
    )
    assert row_multiset(dose_eligibility_audit(*tables)) == dict.fromkeys(expected, 1)


def make_feed(spark, num_rows, email_expr="concat('p', id)"):
    """Build a DataFrame of rows one second apart, usable as the audit's visits, roster or changes input."""
    timestamp_expr = f"TIMESTAMP_NTZ '{NOON}' + id * INTERVAL 1 SECOND"
    return spark.range(num_rows, numPartitions=16).selectExpr(
        "id AS visit_id",
        "id AS change_id",
        f"{email_expr} AS email",
        "'A' AS city",
        "'update' AS change_type",
        f"{timestamp_expr} AS given_at",
        f"{timestamp_expr} AS changed_at",
    )


def test_roster_and_changes_are_shuffled_once_and_doses_twice(spark):
    tables = make_feed(spark, 1000), make_feed(spark, 5000), make_feed(spark, 300)
    assert (
        count_shuffled_rows(spark, lambda: dose_eligibility_audit(*tables).collect())
        < 2 * 1000 + 5000 + 300 + 100
    )


def test_skewed_key_does_not_reshuffle_roster(spark):
    tables = (
        make_feed(spark, 400, "'p0'"),
        make_feed(spark, 20_000),
        make_feed(spark, 10),
    )
    with session_settings(spark, {SMALL_ROWS_SETTING: "100"}):
        assert (
            count_shuffled_rows(
                spark, lambda: dose_eligibility_audit(*tables).collect()
            )
            < 1.2 * 20_000
        )


@pytest.mark.parametrize(("busy", "matched"), [("'p0'", 8000), ("NULL", 4000)])
def test_as_of_join_splits_skewed_key_across_partitions(spark, busy, matched):
    visits_df = make_feed(
        spark, 8000, f"if(id % 2 = 0, {busy}, concat('p', id))"
    ).select("email", "given_at")
    events_df = make_feed(spark, 8000).select("email", "changed_at", "change_id")
    with session_settings(
        spark, {SMALL_ROWS_SETTING: "100", "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = as_of_join(
            visits_df,
            events_df,
            "email",
            "given_at",
            "changed_at",
            make_feed(spark, 8000).select("email", "city"),
        )
        assert (
            max(row_multiset(joined_df.select(spark_partition_id())).values())
            < 8000 / 4
        )
        assert joined_df.agg(
            F.count("*"), F.count("change_id"), F.count("city")
        ).first() == (8000, matched, matched)
