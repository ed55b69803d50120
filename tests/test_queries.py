"""Tests that compare the standard queries with their reference SQL and check their physical plans."""

import inspect
import re

import pytest

from slot_planner.cli import get_standard_queries
from slot_planner.sources.tables import ROSTER_SCHEMA
from tests.helpers import assert_matches_sql, physical_plan

QUERIES = get_standard_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
# Expected schemas for queries without reference SQL. Other test modules check their rows.
COLUMNS = {
    "amended_schedule": f"{ROSTER_SCHEMA}, slot_day date, change_id bigint",
    "approx_large_cities": "city string, population bigint, days_needed bigint",
    "approx_people_per_city": "city string, population bigint, people bigint",
    "approx_wait_quantiles": "city string, doses bigint, p50_s bigint, p90_s bigint, p99_s bigint",
    "dose_forecast": "city string, forecast_day date, doses double",
    "fuzzy_person_match": f"{ROSTER_SCHEMA}, listings bigint, person_id string, person_rows bigint, keeps_slot boolean",
    "household_schedule": f"{ROSTER_SCHEMA}, party_size bigint, slot_day date",
    "lottery_schedule": f"{ROSTER_SCHEMA}, slot_day date",
    "missing_city_model": "change_id bigint, predicted_city string, confidence double",
    "no_show_model": "visit_id bigint, risk double",
    "overbooking_plan": (
        "city string, booked_day date, booked bigint, expected_no_shows double, capacity bigint, standby bigint"
    ),
    "preferred_day_matching": "request_id bigint, city string, day_no int, choice_no int",
    "roster_shuffle": f"{ROSTER_SCHEMA}, row_idx bigint",
    "second_dose_schedule": "person string, city string, first_dose_day date, due_day date, slot_day date",
    "team_schedule_report": "city string, population bigint, team_no int, first_day date, last_day date",
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_sample_tables(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    result_df = QUERIES[name](spark, data_dir)
    plan = physical_plan(result_df)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if node in plan
    ]
    assert_matches_sql(result_df, STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_large_data_plan_matches_sql_on_edge_case_tables(
    spark, odd_dir, as_if_large, name
):
    assert_matches_sql(QUERIES[name](spark, odd_dir), STATEMENTS[name], odd_dir)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("city_density", {"city"}),
        ("density_tiers", {"city"}),
        ("daily_dose_demand", {"city"}),
        ("roster_sql_query", {"city", "state"}),
        ("dose_span_report", {"city", "given_at"}),
        ("employer_report", {"first_name", "last_name", "company_name", "city"}),
    ],
)
def test_scans_prune_unused_columns(spark, odd_dir, name, columns):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", physical_plan(QUERIES[name](spark, odd_dir))
    )
    assert set(re.findall(r"(\w+)#", ",".join(scans))) == columns


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in STATEMENTS:
        assert_matches_sql(result_df, STATEMENTS[name], empty_dir)
    else:
        assert (
            ", ".join(" ".join(column) for column in result_df.dtypes) == COLUMNS[name]
        )
        assert result_df.collect() == []
