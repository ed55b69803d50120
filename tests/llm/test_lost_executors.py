"""Tests that the corpus operators return the same rows when shuffle output is lost and recomputed."""

from collections import Counter

import pytest

from slot_planner.llm import queries
from tests.test_lost_executors import ShuffleOutputs


@pytest.mark.parametrize("query", [queries.exact_dedup, queries.secret_findings])
def test_result_is_unchanged_after_shuffle_output_loss(
    spark, sample_dir, as_if_large, query
):
    result_df = query(spark, sample_dir)
    shuffle_outputs = ShuffleOutputs(spark)
    expected = Counter(result_df.collect())

    shuffle_outputs.lose_every_other()
    remaining_count = shuffle_outputs.count()
    assert Counter(result_df.collect()) == expected
    assert shuffle_outputs.count() > remaining_count
