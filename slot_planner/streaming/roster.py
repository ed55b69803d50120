"""Streaming job that keeps the stored roster up to date from a personnel change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slot_planner.roster.changes import RECORD_COLUMNS, RosterStore
from slot_planner.streaming.job import StreamingJob


class LiveRoster(StreamingJob):
    """Merges each micro-batch of changes into a ``RosterStore`` initialised from ``initial_roster``.

    The store tracks each person's latest change, so the streaming query itself is stateless.
    """

    def __init__(
        self, spark: SparkSession, folder: str, initial_roster: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.roster = RosterStore(spark, f"{self.folder}/roster")
        if not self.roster.table.exists():
            self.roster.create(initial_roster)

    def transform(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.select(*RECORD_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.roster.table.has_batch(batch_id):
            self.roster.merge(batch_df, batch_id, self.max_increments)

    def read(self) -> DataFrame:
        return self.roster.read()
