"""Tests that results are unchanged when shuffle output is lost and recomputed, as after executor loss."""

from collections import Counter

import pytest

from slot_planner.cli import get_standard_queries


class ShuffleOutputs:
    """Track the map outputs of shuffles that run after this object is created."""

    def __init__(self, spark):
        spark_env = spark.sparkContext._jsc.sc().env()
        self.tracker = spark_env.mapOutputTracker()
        self.executor = spark_env.blockManager().blockManagerId()
        self.context = spark.sparkContext._jsc.sc()
        self.first_shuffle = self.context.newShuffleId()

    def shuffles(self):
        return filter(
            self.tracker.containsShuffle,
            range(self.first_shuffle, self.context.newShuffleId()),
        )

    def count(self):
        return sum(map(self.tracker.getNumAvailableOutputs, self.shuffles()))

    def lose_every_other(self):
        for shuffle_id in self.shuffles():
            for map_index in range(
                0, self.tracker.getNumAvailableOutputs(shuffle_id), 2
            ):
                self.tracker.unregisterMapOutput(shuffle_id, map_index, self.executor)


@pytest.mark.parametrize(
    "name",
    [
        "serial_schedule",
        "lottery_schedule",
        "roster_shuffle",
        "drive_plan",
        "roster_replicate",
        "city_coverage",
        "preferred_day_matching",
        "fuzzy_person_match",
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, odd_dir, as_if_large, name
):
    result_df = get_standard_queries()[name](spark, odd_dir)
    outputs = ShuffleOutputs(spark)
    expected = Counter(result_df.collect())

    outputs.lose_every_other()
    remaining_count = outputs.count()
    assert Counter(result_df.collect()) == expected
    assert outputs.count() > remaining_count
