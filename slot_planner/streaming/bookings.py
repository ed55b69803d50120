"""Streaming join of slot requests to the visits booked for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slot_planner.arguments import require_integer
from slot_planner.functions.dates import duration_seconds
from slot_planner.operators.joins import lookup_join
from slot_planner.scratch import checkpoint_table
from slot_planner.sources.stored_table import StoredTable
from slot_planner.streaming.arrivals import ArrivalLog
from slot_planner.streaming.job import StreamingJob

HOURS_PER_WEEK = 168
ARRIVAL_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, city string, "
    "visit_id bigint, booked_at timestamp_ntz, booked_day date"
)
MATCH_SCHEMA = (
    "request_id bigint, visit_id bigint, city string, booked_day date, wait_s bigint"
)
IS_REQUEST = "visit_id IS NULL"
IS_VISIT = "visit_id IS NOT NULL"


class LiveRequestBookings(StreamingJob):
    """Maintains a left join of requests to the visits booked for them within ``within_hours``.

    Either side may arrive first, with unbounded delay, so a stream-stream join could never evict
    state or emit an unmatched request. It would also keep all visits for a hot request id in one
    task. Instead, both streams are written to one arrival log, and each batch is joined to the
    logged rows that share its request ids.
    """

    def __init__(
        self, spark: SparkSession, folder: str, within_hours: int = HOURS_PER_WEEK
    ) -> None:
        require_integer(within_hours, "within_hours", minimum=0)
        super().__init__(spark, folder)
        self.within_hours = within_hours
        self.arrivals = ArrivalLog(
            spark, f"{self.folder}/arrivals", ARRIVAL_SCHEMA, ["request_id", "visit_id"]
        )
        self.matches = StoredTable(spark, f"{self.folder}/matches", MATCH_SCHEMA)

    def transform(self, requests: DataFrame, visits: DataFrame) -> DataFrame:
        bookings = visits.filter("request_id IS NOT NULL").select(
            "request_id", "visit_id", "booked_at", "booked_day"
        )
        return requests.select("request_id", "requested_at", "city").unionByName(
            bookings, allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.matches.has_batch(batch_id):
            return
        related_arrivals = checkpoint_table(
            self.arrivals.with_ids_of(self.arrivals.first_arrivals(batch_df, batch_id))
        )
        self.matches.append(self._new_matches(related_arrivals, batch_id), batch_id)
        self.matches.merge_increments(self.max_increments)
        self.arrivals.compact(self.max_increments)

    def read(self) -> DataFrame:
        """Return ``request_id``, ``visit_id``, the request's ``city``, ``booked_day`` and the wait time ``wait_s``."""
        matches = self.matches.read()
        requests = (
            self.arrivals.table.read().filter(IS_REQUEST).select("request_id", "city")
        )
        unmatched_requests = requests.join(
            matches.select("request_id").distinct(), "request_id", "anti"
        )
        return matches.unionByName(unmatched_requests, allowMissingColumns=True)

    def _new_matches(self, arrivals: DataFrame, batch_id: int) -> DataFrame:
        """Return the request-visit matches whose later side arrived in this batch."""
        requests = arrivals.filter(IS_REQUEST).selectExpr(
            "request_id", "requested_at", "city", "batch_id AS asked_in"
        )
        visits = arrivals.filter(IS_VISIT).select(
            "request_id", "visit_id", "booked_at", "booked_day", "batch_id"
        )
        return (
            lookup_join(visits, requests, "request_id")
            .filter(f"greatest(asked_in, batch_id) = {batch_id}")
            .filter(
                f"booked_at BETWEEN requested_at AND requested_at + INTERVAL {self.within_hours} HOURS"
            )
            .select(
                "request_id",
                "visit_id",
                "city",
                "booked_day",
                duration_seconds("requested_at", "booked_at").alias("wait_s"),
            )
        )
