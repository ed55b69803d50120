"""Helpers for building small test tables and comparing results."""

import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import date, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from slot_planner.sources.tables import SCHEMAS
from slot_planner.tuning import BROADCAST_BYTES_SETTING, SMALL_ROWS_SETTING

START = date(2021, 8, 25)
LARGE_DATA_SETTINGS = {
    SMALL_ROWS_SETTING: "2",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def day(offset):
    return START + timedelta(days=offset)


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark, rows, schema):
    """Create a DataFrame. ``schema`` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def make_roster(spark, city_sizes):
    """Create a roster with the given number of people in each city."""
    rows = [
        (city, person) for city, size in city_sizes.items() for person in range(size)
    ]
    return table(spark, rows, "city string, person int")


def row_multiset(df, *columns):
    """Collect rows into a multiset for order-independent comparison, optionally selecting ``columns``."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def nulls_first(row):
    return [(value is not None, value) for value in row]


def write_tables(output_dir, tables):
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def deduplicate_by_id(rows, id_column):
    """Drop redelivered rows, keeping the last row for each id."""
    return list({row[id_column]: row for row in rows}.values())


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark, action):
    """Count the shuffle records written by all jobs that ``action`` runs, including for intermediate results."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def assert_matches_sql(df, query, data_dir):
    """Assert that ``df`` has the same columns, types and rows as DuckDB's result for ``query``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        conn.execute(f"CREATE TABLE expected AS {query}")
        conn.register("actual", df.toArrow())

        def get_schema(name):
            return [
                column[:2] for column in conn.execute(f"DESCRIBE {name}").fetchall()
            ]

        def except_all(left, right):
            select_list = ", ".join(
                f'round("{column}", 9)' if dtype == "DOUBLE" else f'"{column}"'
                for column, dtype in get_schema(left)
            )
            return conn.execute(
                f"SELECT {select_list} FROM {left} EXCEPT ALL SELECT {select_list} FROM {right}"
            ).fetchall()

        assert get_schema("actual") == get_schema("expected"), (
            get_schema("actual"),
            get_schema("expected"),
        )
        missing = except_all("expected", "actual")
        unexpected = except_all("actual", "expected")
        assert (
            not missing and not unexpected
        ), f"missing {missing[:3]}, surplus {unexpected[:3]}"
