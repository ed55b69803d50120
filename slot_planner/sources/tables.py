"""The planner's input tables: Parquet files or directories named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slot_planner.files import escape_glob
from slot_planner.sources.stored_table import StoredTable
from slot_planner.tuning import batch_limit_options

# The columns of an employee record, in the order they appear in files and tables.
ROSTER_COLUMNS = (
    "first_name",
    "last_name",
    "company_name",
    "address",
    "city",
    "county",
    "state",
    "zip",
    "phone1",
    "phone2",
    "email",
    "web",
)
ROSTER_SCHEMA = ", ".join(f"{name} string" for name in ROSTER_COLUMNS)

SCHEMAS = {
    "employees": ROSTER_SCHEMA,
    "roster_lines": "file_name string, line_no bigint, line_text string",
    "roster_changes": (
        f"change_id bigint, changed_at timestamp_ntz, change_type string, {ROSTER_SCHEMA}, "
        "received_at timestamp_ntz"
    ),
    "slot_requests": (
        "request_id bigint, requested_at timestamp_ntz, email string, city string, "
        "earliest_day string, wanted_days array<int>, received_at timestamp_ntz"
    ),
    "visits": (
        "visit_id bigint, request_id bigint, email string, city string, dose_no int, channel string, "
        "reminders int, booked_at timestamp_ntz, booked_day date, outcome string, "
        "given_at timestamp_ntz, remark string, received_at timestamp_ntz"
    ),
    "clinics": "city string, daily_capacity int, opening_day date, closed_days array<date>, refers_to string",
    "drive_scenarios": "scenario_id bigint, queue_mode string, start_day string, capacity int, copies int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from plain Parquet or from a ``StoredTable``, as written by ingestion and validation."""
    table = StoredTable(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])
    return (
        table.read()
        if table.exists()
        else spark.read.schema(SCHEMAS[name]).parquet(escape_glob(table.path))
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new Parquet files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **batch_limit_options(spark, files_per_batch)
    )
    # The streaming file source rejects a literal path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
