"""Streaming jobs that update city counts, ranks and the serial report as roster rows arrive."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from slot_planner.drive import DEFAULT_DRIVE, Drive
from slot_planner.operators.census import GroupCounts, count_by_group
from slot_planner.operators.density import rank_groups
from slot_planner.plans.reports import build_serial_report_from_counts
from slot_planner.sources.stored_table import StoredTable
from slot_planner.streaming.job import StreamingJob


class _CityCountJob(StreamingJob):
    """Base job that keeps per-city counts as streaming state and overwrites a table derived from them.

    A single new row can change every city's rank, so the table is fully recomputed for each batch.
    The cost scales with the number of cities, not with the number of rows processed so far.
    """

    output_mode = "complete"
    schema: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = StoredTable(spark, f"{self.folder}/cities", self.schema)

    @abstractmethod
    def derive(self, city_counts: GroupCounts) -> DataFrame:
        """Build the output table from the ``population`` of each ``city``."""

    def transform(self, roster: DataFrame) -> DataFrame:
        return count_by_group(roster, "city")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate replayed batches too, because Spark only commits state once the batch has been consumed.
        city_counts = GroupCounts.of_counts(batch_df)
        if not self.table.has_batch(batch_id):
            self.table.replace(self.derive(city_counts), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class LiveCityDensity(_CityCountJob):
    """Maintains the ``city_name``, ``population`` and rank (``sequence``) of every city, including null."""

    schema = "city_name string, population bigint, sequence bigint"

    def derive(self, city_counts: GroupCounts) -> DataFrame:
        return rank_groups(city_counts.table).withColumnRenamed("city", "city_name")


class LiveSerialReport(_CityCountJob):
    """Maintains each city's ``population``, ``first_day``, ``last_day`` and ``time_taken`` for the serial drive."""

    schema = "city string, population bigint, first_day date, last_day date, time_taken string"

    def __init__(
        self, spark: SparkSession, folder: str, drive: Drive = DEFAULT_DRIVE
    ) -> None:
        super().__init__(spark, folder)
        self.drive = drive

    def derive(self, city_counts: GroupCounts) -> DataFrame:
        return build_serial_report_from_counts(city_counts, self.drive).drop("idx")
