"""Streaming job that permanently assigns each incoming request the next free slot in its city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from slot_planner.drive import DEFAULT_DRIVE, Drive
from slot_planner.operators.census import GroupCounts
from slot_planner.operators.numbering import number_rows_and_join_groups
from slot_planner.sources.stored_table import StoredTable
from slot_planner.streaming.arrivals import ArrivalLog
from slot_planner.streaming.job import StreamingJob

REQUEST_SCHEMA = "received_at timestamp_ntz, request_id bigint, city string"
ASSIGNMENT_SCHEMA = "request_id bigint, city string, queue_no bigint, slot_day date"
COUNTER_SCHEMA = "city string, issued bigint"


class LiveSlotAssignment(StreamingJob):
    """Appends ``request_id``, ``city``, ``queue_no`` and ``slot_day`` as requests arrive.

    Within a batch, requests are ordered by ``received_at`` and then by id. Numbering uses a batch
    operator rather than per-city state, so a skewed city is still spread across many tasks. A counter
    table holds the last number ``issued`` per city, which avoids scanning earlier assignments.
    """

    def __init__(
        self, spark: SparkSession, folder: str, drive: Drive = DEFAULT_DRIVE
    ) -> None:
        super().__init__(spark, folder)
        self.drive = drive
        self.arrivals = ArrivalLog(
            spark, f"{self.folder}/arrivals", REQUEST_SCHEMA, ["request_id"]
        )
        self.assignments = StoredTable(
            spark, f"{self.folder}/assignments", ASSIGNMENT_SCHEMA
        )
        self.counters = StoredTable(spark, f"{self.folder}/counters", COUNTER_SCHEMA)

    def transform(self, requests_df: DataFrame) -> DataFrame:
        return requests_df.filter("city IS NOT NULL").select(
            "received_at", "request_id", "city"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Counters are committed last, so a retry of an incomplete batch sees the same starting values.
        if self.counters.has_batch(batch_id):
            return
        requests_df = self.arrivals.first_arrivals(batch_df, batch_id)
        group_counts = GroupCounts.of(requests_df, "city", size_column="arrived")
        city_counts_df = group_counts.table.withColumn("issued", col("arrived"))
        if self.counters.exists():
            combined_df = city_counts_df.unionByName(
                self.counters.read(), allowMissingColumns=True
            )
            city_counts_df = combined_df.groupBy("city").agg(
                F.sum("arrived").alias("arrived"), F.sum("issued").alias("issued")
            )

        if not self.assignments.has_batch(batch_id):
            numbered_df = number_rows_and_join_groups(
                requests_df,
                group_counts.with_table(city_counts_df),
                ["received_at", "request_id"],
            )
            queued_df = numbered_df.selectExpr(
                "request_id", "city", "issued - arrived + row_num AS queue_no"
            )
            slot_day = self.drive.date_of_slot(expr("queue_no - 1"))
            self.assignments.append(
                queued_df.withColumn("slot_day", slot_day), batch_id
            )
        self.counters.replace(city_counts_df.select("city", "issued"), batch_id)
        self.assignments.merge_increments(self.max_increments)
        self.arrivals.compact(self.max_increments)

    def read(self) -> DataFrame:
        return self.assignments.read()
