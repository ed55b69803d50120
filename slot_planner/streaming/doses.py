"""Streaming counts of doses administered per city and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slot_planner.sources.stored_table import StoredTable
from slot_planner.streaming.arrivals import ArrivalLog
from slot_planner.streaming.job import StreamingJob

DOSE_SCHEMA = "visit_id bigint, city string, dose_no int, given_at timestamp_ntz"
COUNT_SCHEMA = "city string, dose_day date, doses bigint, first_doses bigint, first_at timestamp_ntz, last_at timestamp_ntz"


class LiveDailyDoses(StreamingJob):
    """Maintains ``doses``, ``first_doses``, ``first_at`` and ``last_at`` per ``city`` and ``dose_day``.

    Each batch appends partial aggregates of its new doses by event date, and these are merged on
    read. A late-arriving dose therefore updates a past day without rewriting the table.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.arrivals = ArrivalLog(
            spark, f"{self.folder}/arrivals", DOSE_SCHEMA, ["visit_id"]
        )
        self.counts = StoredTable(spark, f"{self.folder}/counts", COUNT_SCHEMA)

    def transform(self, visits: DataFrame) -> DataFrame:
        return visits.filter("given_at IS NOT NULL").select(
            "visit_id", "city", "dose_no", "given_at"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.counts.has_batch(batch_id):
            return
        new_doses = self.arrivals.first_arrivals(batch_df, batch_id).selectExpr(
            "city",
            "date(given_at) AS dose_day",
            "1 AS doses",
            "if(dose_no = 1, 1, 0) AS first_doses",
            "given_at AS first_at",
            "given_at AS last_at",
        )
        self.counts.append(_sum_daily_counts(new_doses), batch_id)
        self.counts.merge_increments(self.max_increments, _sum_daily_counts)
        self.arrivals.compact(self.max_increments)

    def read(self) -> DataFrame:
        return _sum_daily_counts(self.counts.read())


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("city", "dose_day").agg(
        F.sum("doses").alias("doses"),
        F.sum("first_doses").alias("first_doses"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
