"""Tests for streaming jobs across multiple micro-batches, with injected failures and restarts."""

from collections import Counter, defaultdict
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException

from slot_planner import Drive
from slot_planner.queries import streams
from slot_planner.sources import stored_table
from slot_planner.sources.tables import read_table, stream_table
from slot_planner.streaming.arrivals import ArrivalLog, build_id_range_filter
from slot_planner.streaming.bookings import LiveRequestBookings
from slot_planner.streaming.cities import LiveSerialReport
from slot_planner.streaming.doses import LiveDailyDoses
from slot_planner.streaming.job import StreamingJob
from slot_planner.streaming.roster import LiveRoster
from slot_planner.streaming.slots import LiveSlotAssignment
from tests.helpers import (
    START,
    assert_matches_sql,
    row_multiset,
    deduplicate_by_id,
    day,
    read_rows,
)

DELIVERIES = 3


class FeedSimulator:
    """Write tables to a landing directory one batch at a time. Rows are unordered and include duplicates."""

    def __init__(self, spark, source_dir, folder, *names):
        self.spark, self.folder = spark, folder
        self.tables = {
            name: pq.read_table(f"{source_dir}/{name}.parquet") for name in names
        }

    def deliver(self, batch_index):
        for name, rows in self.tables.items():
            (target_dir := self.folder / f"{name}.parquet").mkdir(
                parents=True, exist_ok=True
            )
            pq.write_table(
                rows.take(list(range(batch_index, len(rows), DELIVERIES))),
                target_dir / f"part-{batch_index}.parquet",
            )

    def streams(self):
        return [
            stream_table(self.spark, self.folder, name, files_per_batch=1)
            for name in self.tables
        ]


def catch_up_with_restarts(job_factory, feeds):
    """Fail and restart the job after each commit, so the batch is replayed from every commit point."""
    commit = stored_table.create_empty_file

    def commit_and_fail(spark, path):
        commit(spark, path)
        raise RuntimeError("a stop made up for the test")

    with patch.object(stored_table, "create_empty_file", commit_and_fail):
        for restart_count in range(10):
            try:
                result = job_factory().catch_up(*feeds.streams())
            except StreamingQueryException as error:
                assert "made up for the test" in str(error)
            else:
                assert restart_count > 0
                return result
    raise AssertionError("the job writes the same batch again and again")


@patch.object(StreamingJob, "max_increments", 1)
def run_in_parts(job_factory, feeds):
    """Return the job's result after each batch. The second batch has injected failures and triggers compaction."""
    results = []
    for batch_index in range(DELIVERIES):
        feeds.deliver(batch_index)
        inject_failures = batch_index == 1
        result = (
            catch_up_with_restarts(job_factory, feeds)
            if inject_failures
            else job_factory().catch_up(*feeds.streams())
        )
        results.append(result.checkpoint())
    assert row_multiset(job_factory().catch_up(*feeds.streams())) == row_multiset(
        results[-1]
    )
    return results


def test_serial_report(spark, odd_dir, tmp_path):
    feeds = FeedSimulator(spark, odd_dir, tmp_path / "in", "employees")
    results = run_in_parts(lambda: LiveSerialReport(spark, tmp_path / "job"), feeds)
    assert_matches_sql(results[-1], streams.STREAM_SERIAL_REPORT_SQL, odd_dir)


def test_roster_changes(spark, odd_dir, tmp_path):
    feeds = FeedSimulator(spark, odd_dir, tmp_path / "in", "roster_changes")
    results = run_in_parts(
        lambda: LiveRoster(
            spark, tmp_path / "job", read_table(spark, odd_dir, "employees")
        ),
        feeds,
    )
    assert_matches_sql(results[-1], streams.STREAM_ROSTER_UPSERT_SQL, odd_dir)


def test_daily_doses(spark, odd_dir, tmp_path):
    feeds = FeedSimulator(spark, odd_dir, tmp_path / "in", "visits")
    results = run_in_parts(lambda: LiveDailyDoses(spark, tmp_path / "job"), feeds)
    assert_matches_sql(results[-1], streams.STREAM_DAILY_DOSES_SQL, odd_dir)


def test_request_bookings(spark, odd_dir, tmp_path):
    feeds = FeedSimulator(spark, odd_dir, tmp_path / "in", "slot_requests", "visits")
    results = run_in_parts(lambda: LiveRequestBookings(spark, tmp_path / "job"), feeds)
    assert_matches_sql(results[-1], streams.STREAM_REQUEST_BOOKINGS_SQL, odd_dir)


def test_slots_are_assigned_incrementally_and_never_reassigned(
    spark, odd_dir, tmp_path
):
    feeds = FeedSimulator(spark, odd_dir, tmp_path / "in", "slot_requests")
    results = run_in_parts(
        lambda: LiveSlotAssignment(spark, tmp_path / "job", Drive(START, 7)), feeds
    )

    rows = read_rows(odd_dir, "slot_requests")
    queues = defaultdict(dict)
    for batch_index, result in enumerate(results):
        batch = deduplicate_by_id(rows[batch_index::DELIVERIES], "request_id")
        for row in sorted(
            batch, key=lambda row: (row["received_at"], row["request_id"])
        ):
            if row["city"] is not None:
                queues[row["city"]].setdefault(
                    row["request_id"], len(queues[row["city"]])
                )
        assert row_multiset(result) == Counter(
            (request_id, city, slot + 1, day(slot // 7))
            for city, queue in queues.items()
            for request_id, slot in queue.items()
        )


def test_late_rows_do_not_widen_lookup_range_or_rewrite_compacted_files(
    spark, tmp_path
):
    log = ArrivalLog(spark, tmp_path, "id bigint", ["id"])
    compacted_files = set()
    for batch_id in range(7):
        base_id = 1000 * batch_id
        batch = spark.range(base_id + 10, base_id + 1000).union(
            spark.range(batch_id + 1)
        )
        assert log.first_arrivals(batch, batch_id).count() == 991
        log.compact(max_increments=2)
        if batch_id == 2:
            compacted_files = set(log.table.read().inputFiles())
    assert compacted_files < set(log.table.read().inputFiles())
    assert (
        log.table.read().filter(build_id_range_filter(batch, "id")).count()
        == batch.count()
    )
