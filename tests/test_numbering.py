import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from slot_planner import positional_join, with_batches, with_group_index, with_row_index
from slot_planner.operators.census import GroupCounts
from slot_planner.operators.numbering import number_rows_and_join_groups
from slot_planner.tuning import SMALL_ROWS_SETTING
from tests.helpers import (
    row_multiset,
    nulls_first,
    physical_plan,
    make_roster,
    session_settings,
    table,
)

SCHEMA = "city string, a int, b string, c int, d int"


@pytest.fixture(scope="module")
def rows():
    """Return rows with nulls in every column, ties on the leading columns, and two heavily duplicated rows."""
    rng = random.Random(1)
    cities = ["hot"] * 5 + [None] * 3 + ["", "small", "tiny"]
    random_rows = [
        (
            rng.choice(cities),
            rng.choice([None, 1, 2]),
            rng.choice([None, "x"]),
            0,
            rng.randrange(90),
        )
        for _ in range(400)
    ]
    return (
        random_rows
        + [("hot", 1, "x", 0, 45)] * 200
        + [(None, None, None, None, None)] * 100
    )


def with_row_numbers(ordered_rows):
    return [(*row, row_number) for row_number, row in enumerate(ordered_rows, 1)]


def with_row_numbers_by_city(rows):
    city_groups = groupby(sorted(rows, key=nulls_first), key=lambda row: row[0])
    return [row for _, city_rows in city_groups for row in with_row_numbers(city_rows)]


def largest_partition_fraction(df):
    sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    ).values()
    return max(sizes) / sum(sizes)


def test_row_index_breaks_ties_on_remaining_columns(spark, rows, either_size):
    expected = with_row_numbers(
        sorted(rows, key=lambda row: nulls_first((row[2], *row)))
    )
    assert row_multiset(with_row_index(table(spark, rows, SCHEMA), "b")) == Counter(
        expected
    )


def test_group_index_treats_null_as_a_group(spark, rows, either_size):
    assert row_multiset(
        with_group_index(table(spark, rows, SCHEMA), "city")
    ) == Counter(with_row_numbers_by_city(rows))


def test_group_counts_are_joined_to_every_row_with_non_null_key(
    spark, rows, either_size
):
    df = table(spark, rows, SCHEMA)
    sizes = Counter(row[0] for row in rows)
    expected = [
        (*row[:-1], sizes[row[0]], row[-1])
        for row in with_row_numbers_by_city(rows)
        if row[0] is not None
    ]
    assert row_multiset(number_rows_and_join_groups(df, GroupCounts.of(df))) == Counter(
        expected
    )


def test_descending_row_index_matches_window_row_number(spark, rows, as_if_large):
    df = table(spark, rows, SCHEMA)
    window = Window.orderBy(desc("b"), "a", desc("city"), "c", "d")
    indexed_df = with_row_index(df, ["b", "a", "city"], descending=["b", "city"])
    assert row_multiset(indexed_df) == row_multiset(
        df.withColumn("row_idx", F.row_number().over(window))
    )


@pytest.mark.parametrize("signposts", [1, 7, 10_000])
def test_range_boundary_lookup_is_independent_of_block_size(
    spark, rows, as_if_large, monkeypatch, signposts
):
    monkeypatch.setattr("slot_planner.operators.pieces.MAX_SIGNPOSTS", signposts)
    df = table(spark, rows, SCHEMA)
    assert row_multiset(with_row_index(df)) == Counter(
        with_row_numbers(sorted(rows, key=nulls_first))
    )
    assert row_multiset(with_group_index(df, "city")) == Counter(
        with_row_numbers_by_city(rows)
    )


def test_group_index_with_sparse_boundaries_matches_window_row_number(
    spark, as_if_large
):
    df = spark.range(50_000).selectExpr(
        "nullif(bit_count(id), 8) AS city", "xxhash64(id) % 5000 AS name"
    )
    expected_df = df.withColumn(
        "row_num", F.row_number().over(Window.partitionBy("city").orderBy("name"))
    )
    assert row_multiset(with_group_index(df, "city")) == row_multiset(expected_df)


def test_row_index_preserves_unsortable_columns_and_special_column_names(
    spark, as_if_large
):
    df = spark.range(60).selectExpr("id % 2 AS `the.key`", "map('id', id) AS `a map`")
    indexed_rows = with_row_index(df).collect()
    assert sorted(row["a map"]["id"] for row in indexed_rows) == list(range(60))
    assert sorted((row["row_idx"], row["the.key"]) for row in indexed_rows) == [
        (n, int(n > 30)) for n in range(1, 61)
    ]


@pytest.mark.parametrize(
    "name", ["id", "0L"], ids=["one hot city", "copies of one row"]
)
def test_skewed_group_is_split_across_partitions(spark, name):
    skewed_columns = [
        "if(id % 2 = 0, -1, id % 997) AS city",
        f"if(id % 2 = 0, {name}, id) AS name",
    ]
    df = spark.range(60_000).selectExpr(*skewed_columns)
    with session_settings(
        spark,
        {
            SMALL_ROWS_SETTING: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        assert largest_partition_fraction(with_group_index(df, "city")) < 0.25
        assert largest_partition_fraction(with_row_index(df)) < 0.25


def test_rows_are_shuffled_once_even_if_group_counts_are_not_broadcast(
    spark, as_if_large
):
    columns = [
        "greatest(id % 50, 25) AS city",
        "id AS a",
        "id AS b",
        "id AS c",
        "id AS payload",
    ]
    df = spark.range(2000).selectExpr(*columns)
    result_df = number_rows_and_join_groups(df, GroupCounts.of(df))
    plan_nodes = spark._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    ).split("\n\n")
    assert (
        len([node for node in plan_nodes if ") Exchange" in node and "payload" in node])
        == 1
    )
    assert "SortMergeJoin" in physical_plan(result_df)


def test_row_numbers_are_stable_across_task_retries(spark, rows, as_if_large):
    def fail_once(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 0
        ):
            raise RuntimeError("a failure made up for the test")

    flaky_df = table(spark, rows, SCHEMA).mapInArrow(fail_once, SCHEMA)
    assert row_multiset(with_group_index(flaky_df, "city")) == Counter(
        with_row_numbers_by_city(rows)
    )


@pytest.mark.parametrize(
    ("size", "batches"), [(2, [1, 1, 2, 2, 3]), (1, [1, 2, 3, 4, 5])]
)
def test_assigns_batch_numbers_by_size(spark, size, batches):
    batched_df = with_batches(make_roster(spark, {"A": 5}), "city", size)
    assert row_multiset(batched_df, "row_num", "batch") == Counter(
        enumerate(batches, 1)
    )


def test_positional_join_truncates_to_shorter_input(spark):
    left_df = table(spark, [("c",), ("a",), ("b",)], "letter string")
    right_df = table(spark, [(20,), (10,)], "number int")
    assert row_multiset(
        positional_join(left_df, right_df, "letter", "number")
    ) == Counter([(1, "a", 10), (2, "b", 20)])


def test_rejects_missing_and_conflicting_column_names(spark):
    with pytest.raises(ValueError, match="no column"):
        with_row_index(spark.range(3), "missing")
    with pytest.raises(ValueError, match="already has"):
        with_row_index(spark.range(3), name="id")
