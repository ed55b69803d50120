"""Tests for ranking, lookup joins, range expansion, replication and random ordering."""

import math
import uuid
from collections import Counter
from itertools import pairwise
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, udf

from slot_planner import (
    group_density,
    preview,
    register_views,
    replicate,
    run_sql,
    shuffle_rows,
    union_all,
)
from slot_planner.operators.census import GroupCounts
from slot_planner.operators.density import assign_queue_positions
from slot_planner.operators.joins import lookup_join
from slot_planner.operators.ranges import expand_range, search_sorted
from slot_planner.operators.rows import USUAL_HANDS, get_first_per_key
from slot_planner.operators.shuffling import permute_numbers
from slot_planner.scratch import checkpoint_table, stage_to_parquet, workspace
from slot_planner.tuning import DEFAULT_SMALL_ROWS
from tests.helpers import (
    row_multiset,
    physical_plan,
    make_roster,
    session_settings,
    count_shuffled_rows,
    table,
)


def test_ties_share_a_rank_and_null_is_ranked(spark):
    density_df = group_density(make_roster(spark, {"A": 3, "B": 3, None: 2, "C": 1}))
    assert row_multiset(density_df) == Counter(
        [("A", 3, 1), ("B", 3, 1), (None, 2, 3), ("C", 1, 4)]
    )


def test_null_group_affects_ranks_but_is_excluded_from_queue(spark, either_size):
    small_cities = {f"V{i:02d}": 1 for i in range(30)}
    queue_df = assign_queue_positions(
        GroupCounts.of(make_roster(spark, {None: 9, "B": 3, "A": 3, **small_cities}))
    )
    expected = [("A", 3, 2, 0, 0), ("B", 3, 2, 1, 3)] + [
        (city, 1, 4, 2 + n, 6 + n) for n, city in enumerate(small_cities)
    ]
    assert row_multiset(
        queue_df, "city", "population", "sequence", "place", "first_slot"
    ) == Counter(expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_builtin_join(spark, either_size, how):
    df = spark.range(900, numPartitions=6).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 900, 4).selectExpr(
        "nullif(id, 0) AS key", "-id AS value"
    )
    joined_df = lookup_join(df, lookup_df, "key", how)
    assert joined_df.columns[:2] == ["id", "key"]
    assert row_multiset(joined_df) == row_multiset(
        df.join(lookup_df, "key", how), *joined_df.columns
    )


def test_lookup_join_splits_skewed_keys_instead_of_broadcasting_large_lookup(
    spark, as_if_large
):
    df = spark.range(8000, numPartitions=32).selectExpr("if(id % 2 = 0, 0, id) AS key")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(df, spark.range(8000).toDF("key"), "key")
        assert "SortMergeJoin" in physical_plan(joined_df)
        assert (
            max(row_multiset(joined_df.select(spark_partition_id())).values())
            < 8000 / 3
        )


def test_materialized_lookup_is_rewritten_only_if_in_temporary_workspace(spark):
    df = spark.range(10)
    checkpointed_df = checkpoint_table(spark.range(3))
    staged_df = stage_to_parquet(spark.range(3), "lookup")
    assert checkpoint_table(checkpointed_df) is checkpointed_df
    assert sorted(lookup_join(df, staged_df, "id").inputFiles()) == sorted(
        staged_df.inputFiles()
    )
    with workspace(spark, "lookup") as materialize:
        joined_df = lookup_join(df, materialize(spark.range(3)), "id")
    assert row_multiset(joined_df) == row_multiset(checkpointed_df)


def test_expand_range_handles_empty_negative_and_multi_chunk_ranges(spark):
    large_size = 2 * DEFAULT_SMALL_ROWS + 5
    ranges_df = table(
        spark,
        [("a", -2, 1), ("b", 3, 2), ("c", None, 4), ("d", 1, large_size)],
        "name string, low int, high int",
    )
    summary_df = (
        expand_range(ranges_df, "low", "high", "n")
        .groupBy("name")
        .agg(F.count("n"), F.sum("n"))
    )
    assert row_multiset(summary_df) == Counter(
        [("a", 4, -2), ("d", large_size, large_size * (large_size + 1) // 2)]
    )


def test_single_value_range_avoids_shuffle(spark):
    df = table(spark, [("a",), ("a",), (None,)], "name string")
    int_bounds_df = expand_range(df, 7, 7, "n")
    column_bounds_df = expand_range(df, lit(7), lit(7), "n")
    assert (
        row_multiset(int_bounds_df)
        == row_multiset(column_bounds_df)
        == {("a", 7): 2, (None, 7): 1}
    )
    assert int_bounds_df.dtypes == column_bounds_df.dtypes
    assert "Exchange" not in physical_plan(int_bounds_df)


def test_binary_search_counts_elements_matching_predicate(spark):
    df = spark.range(-1, 9).selectExpr("id", "array(0, 2, 2, 2, 7) AS sorted")
    result_df = search_sorted(
        df, col("sorted"), 2**20, lambda element: element <= col("id"), "found"
    )
    assert [row.found for row in result_df.where("found >= 0").collect()] == [
        0,
        1,
        1,
        4,
        4,
        4,
        4,
        4,
        5,
        5,
    ]


@pytest.mark.parametrize(
    ("copies", "append", "total"),
    [(3, False, 3), (3, True, 4), (20, False, 20), (0, False, 0), (0, True, 1)],
)
def test_replicate_emits_each_copy_exactly_once(spark, copies, append, total):
    rows = [("a", 1), ("a", 1), (None, None)]
    expected = Counter((*row, copy_id) for row in rows for copy_id in range(total))
    df = table(spark, rows, "text string, number int")
    assert (
        row_multiset(replicate(df, copies, append))
        == row_multiset(replicate(df, copies, append, shuffle=False))
        == expected
    )


def test_replicate_interleaves_copies_and_registers_view_for_any_schema(spark):
    replicate(
        spark.range(200).selectExpr("id", "map('id', id) AS payload"), view="copied"
    )
    ids = [row.id for row in run_sql(spark, "SELECT * FROM copied").collect()]
    assert sum(first == second for first, second in pairwise(ids)) < 0.01 * len(ids)
    assert all(
        len(set(ids[start : start + 4000])) == 200 for start in range(0, len(ids), 4000)
    )


def test_replicate_limits_partition_fanout_for_large_table(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        replicated_pdf = (
            replicate(spark.range(5000))
            .select("id", spark_partition_id().alias("partition"))
            .toPandas()
        )
    assert set(replicated_pdf.groupby("id").size()) == {100}
    assert set(replicated_pdf.groupby("id").partition.nunique()) == {USUAL_HANDS}
    assert (
        replicated_pdf.groupby("partition").size().max()
        < 1.2 * len(replicated_pdf) / 32
    )


def test_replicate_scales_partition_count_to_bound_partition_size(spark):
    replicated_pdf = (
        replicate(spark.range(40_000), append=True)
        .withColumn("partition", spark_partition_id())
        .toPandas()
    )
    assert replicated_pdf.groupby("partition").size().max() < 220_000
    assert (
        len(replicated_pdf)
        == (replicated_pdf.id * 101 + replicated_pdf.copy_id).nunique()
        == 40_000 * 101
    )
    assert (replicated_pdf.id.diff() == 0).mean() < 0.001


def test_replicate_distributes_small_table_across_all_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        id_partition_counts = row_multiset(
            replicate(spark.range(10)), "id", spark_partition_id()
        )
    assert len(id_partition_counts) == 10 * 32


def test_replicate_shuffles_each_input_row_once(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert (
            count_shuffled_rows(
                spark, replicate(spark.range(5000), append=True).toArrow
            )
            == 5000
        )


@pytest.mark.parametrize("partitions", [8, 12, 32])
def test_output_position_is_independent_of_source_row_and_copy_id(spark, partitions):
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        replicated_pdf = (
            replicate(spark.range(5000))
            .withColumn("partition", spark_partition_id())
            .toPandas()
        )
    assert set(replicated_pdf.groupby("id").partition.nunique()) == {USUAL_HANDS}
    for _, quarter_pdf in replicated_pdf.groupby(
        replicated_pdf.index * 4 // len(replicated_pdf)
    ):
        assert (quarter_pdf.id.nunique(), quarter_pdf.copy_id.nunique()) == (5000, 100)
        assert quarter_pdf.copy_id.value_counts().between(1100, 1400).all()


@pytest.mark.parametrize(
    ("partitions", "copies"), [(1, 5), (9, 9), (12, 1), (17, 100), (40, 19)]
)
def test_replicate_emits_all_copies_of_edge_case_rows_with_uneven_fanout(
    spark, partitions, copies
):
    rows = [("a", 1), ("a", 1), ("", 1), (None, 2), (None, None)]
    df = table(spark, rows, "text string, number int").toDF("odd.text", "number")
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        assert row_multiset(replicate(df, copies)) == Counter(
            (*row, copy_id) for row in rows for copy_id in range(copies)
        )
        assert replicate(df.where("number > 2"), copies).collect() == []


def test_copies_are_identical_for_nondeterministic_input(spark):
    uuid_udf = udf(lambda: uuid.uuid4().hex).asNondeterministic()
    copy_counts = row_multiset(
        replicate(spark.range(50).withColumn("drawn", uuid_udf())), "id", "drawn"
    )
    assert list(copy_counts.values()) == [100] * 50


def test_replicate_rejects_negative_copy_count(spark):
    with pytest.raises(ValueError):
        replicate(spark.range(1), -1)


def test_union_resolves_columns_by_position_and_keeps_duplicates(spark):
    assert row_multiset(
        union_all(spark.range(2), spark.range(2).toDF("other"), spark.range(1))
    ) == {(0,): 3, (1,): 2}


def test_first_and_last_row_per_key(spark):
    df = table(
        spark,
        [("x", "k", 2), ("y", "k", 1), ("z", None, None)],
        "value string, key string, at int",
    )
    assert row_multiset(get_first_per_key(df, "key", "at")) == Counter(
        [("y", "k", 1), ("z", None, None)]
    )
    assert row_multiset(get_first_per_key(df, "key", "at", last=True)) == Counter(
        [("x", "k", 2), ("z", None, None)]
    )


def test_preview_uses_top_n_instead_of_full_sort(spark):
    preview_df = preview(
        spark.range(100).selectExpr("id", "id % 10 AS digit"), "digit", 3
    )
    assert [row.id for row in preview_df.collect()] == [0, 10, 20]
    assert "TakeOrderedAndProject" in physical_plan(preview_df)


def test_view_can_be_replaced_by_dataframe_derived_from_it(spark):
    register_views(numbers=spark.range(5))
    register_views(numbers=run_sql(spark, "SELECT id * 2 AS id FROM numbers"))
    assert row_multiset(
        run_sql(spark, "SELECT id FROM numbers WHERE id > :low", {"low": 5})
    ) == {(6,): 1, (8,): 1}


def test_permutations_are_bijective_for_every_size(spark):
    numbers_df = spark.range(1, 150).selectExpr(
        "id AS size", "explode(sequence(1L, id)) AS number"
    )
    assert row_multiset(
        permute_numbers(numbers_df, "number", "size", lit(3))
    ) == row_multiset(numbers_df)


def test_permutations_distribute_adjacent_values_uniformly_and_independently(spark):
    size, num_trials = 23, 100_000
    pairs_df = (
        spark.range(num_trials)
        .selectExpr("id", "explode(array(1, 2)) AS source")
        .selectExpr("*", "source AS place")
    )
    positions_df = (
        permute_numbers(pairs_df, "place", size, col("id"))
        .groupBy("id")
        .pivot("source", [1, 2])
        .max("place")
    )
    counts = [row["count"] for row in positions_df.groupBy("1", "2").count().collect()]
    num_cells = size * (size - 1)
    chi_square = sum((count - num_trials / num_cells) ** 2 for count in counts) / (
        num_trials / num_cells
    )
    assert len(counts) == num_cells
    assert chi_square < num_cells + 5 * math.sqrt(2 * num_cells)


def test_shuffle_rows_depends_only_on_row_values_and_seed(spark):
    rows = [("same", 0)] * 400 + [("other", i) for i in range(1600)]
    df = table(spark, rows, "city string, person int")
    shuffled = row_multiset(shuffle_rows(df, 42))
    assert Counter(row[:2] for row in shuffled) == Counter(rows)
    assert sorted(row[2] for row in shuffled) == list(range(1, 2001))
    assert shuffled == row_multiset(
        shuffle_rows(
            table(spark, rows[::-1], "city string, person int").repartition(5), 42
        )
    )
    assert shuffled != row_multiset(shuffle_rows(df, 43))

    positions = sorted(position for city, _, position in shuffled if city == "same")
    assert abs(fmean(positions) - 1000) < 1.5 * 2000 / math.sqrt(400)
    assert 50 < sum(second == first + 1 for first, second in pairwise(positions)) < 110
