"""Roster row operations: replication, unions, indexing, shuffling and SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slot_planner.drive import DEFAULT_DRIVE
from slot_planner.operators.density import attach_density
from slot_planner.operators.numbering import with_batches, with_row_index
from slot_planner.operators.rows import replicate
from slot_planner.operators.shuffling import shuffle_rows
from slot_planner.queries.shared_sql import (
    CSV_RECORDS_CTE,
    QUEUE_CTE,
    ROSTER_COLUMNS_SQL,
    ROSTER_ORDER_SQL,
)
from slot_planner.roster.changes import append_hires
from slot_planner.sources.roster_csv import parse_lines
from slot_planner.sources.tables import read_table
from slot_planner.views import register_views, run_sql

SHUFFLE_SEED = 42
TOP_RANKS = 10

ROSTER_REPLICATE_SQL = f"WITH {CSV_RECORDS_CTE} SELECT {ROSTER_COLUMNS_SQL}, unnest(range(100)) AS copy_id FROM csv_records"


def roster_replicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate each CSV roster record 100 times, shuffle, and register the ``replicated_roster`` view."""
    return replicate(
        parse_lines(read_table(spark, data_dir, "roster_lines")),
        view="replicated_roster",
    )


REPLICATE_APPEND_SQL = "SELECT *, unnest(range(101)) AS copy_id FROM roster_changes"


def replicate_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append 100 copies of each personnel change, shuffle, and register the ``replicated_changes`` view."""
    return replicate(
        read_table(spark, data_dir, "roster_changes"),
        append=True,
        view="replicated_changes",
    )


ROSTER_UNION_ALL_SQL = f"""
SELECT {ROSTER_COLUMNS_SQL} FROM employees UNION ALL SELECT {ROSTER_COLUMNS_SQL} FROM roster_changes WHERE change_type = 'hire'"""


def roster_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all hires to the roster without deduplicating."""
    return append_hires(
        read_table(spark, data_dir, "employees"),
        read_table(spark, data_dir, "roster_changes"),
    )


ROSTER_ROW_INDEX_SQL = f"""
SELECT *, row_number() OVER (ORDER BY last_name NULLS FIRST, {ROSTER_ORDER_SQL}) AS row_idx FROM employees"""


def roster_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a contiguous 1-based row index to the roster, ordered by last name and first name."""
    return with_row_index(
        read_table(spark, data_dir, "employees"), ["last_name", "first_name"]
    )


CITY_BATCH_NUMBERS_SQL = f"WITH {QUEUE_CTE} SELECT {ROSTER_COLUMNS_SQL}, row_num, ceil(row_num / 100)::BIGINT AS batch FROM queue"


def city_batch_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the rows within each city and assign them to batches sized to the daily capacity."""
    roster = read_table(spark, data_dir, "employees").filter("city IS NOT NULL")
    return with_batches(roster, "city", DEFAULT_DRIVE.capacity)


def roster_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row a random position, using a fixed seed for reproducibility."""
    return shuffle_rows(read_table(spark, data_dir, "employees"), SHUFFLE_SEED)


ROSTER_SQL_QUERY_SQL = f"""
WITH {QUEUE_CTE}
SELECT state, count(*) AS people, count(*) FILTER (sequence <= 10) AS top_people, min(sequence) AS best_rank
FROM queue GROUP BY state"""


def roster_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use Spark SQL to count each state's employees in the ten top-ranked cities."""
    register_views(roster=read_table(spark, data_dir, "employees"))
    register_views(roster=attach_density(spark.table("roster")))
    statement = """
        SELECT state, count(*) AS people, count_if(sequence <= :top) AS top_people, min(sequence) AS best_rank
        FROM roster GROUP BY state"""
    return run_sql(spark, statement, {"top": TOP_RANKS})
