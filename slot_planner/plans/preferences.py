"""Allocate preferred days on a first-come, first-served basis.

If no day's first-choice demand exceeds capacity in a city, every request there gets its first
choice. Otherwise each allocation depends on all earlier requests in the city, so preferences are
processed sequentially within a city and in parallel across cities.

A city too large for one task is split into buckets (the ``piece`` column) in request order. Buckets
are processed in parallel, each starting from the bookings that earlier buckets made in the previous
iteration, and are recomputed only when those change. The n-th bucket converges within n iterations,
regardless of how long the chains of displaced requests are. A city has at most as many buckets as
there are shuffle partitions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode

from slot_planner.drive import DEFAULT_DRIVE, Drive
from slot_planner.operators.census import GroupCounts, count_by_group
from slot_planner.operators.joins import lookup_join
from slot_planner.operators.numbering import number_rows_and_join_groups
from slot_planner.operators.rows import deduplicate_feed, union_all
from slot_planner.scratch import checkpoint_table, stage_to_parquet

REQUEST_ORDER = ["requested_at", "request_id"]
BUCKET_KEY = ["city", "piece"]
BUCKET_DAY_KEY = [*BUCKET_KEY, "day_no"]


def match_preferred_days(
    requests: DataFrame, drive: Drive = DEFAULT_DRIVE
) -> DataFrame:
    """Assign each request the first of its ``wanted_days`` on which its city still has a free slot.

    ``day_no`` is the assigned day and ``choice_no`` its 1-based position in the list; both are null
    if no preferred day is available. Entries that are null or below 1 are skipped.
    """
    first_choice = expr(
        "int(nullifzero(array_position(transform(wanted_days, day -> day >= 1), true)))"
    )
    valid_requests = deduplicate_feed(
        requests.filter("city IS NOT NULL"), "city", *REQUEST_ORDER, "wanted_days"
    )
    valid_requests = valid_requests.withColumn("choice_no", first_choice)
    valid_requests = checkpoint_table(
        valid_requests.withColumn("day_no", expr("wanted_days[choice_no - 1]"))
    )

    demand = count_by_group(
        valid_requests.filter("day_no IS NOT NULL"), ["city", "day_no"], "wanted"
    )
    overbooked_cities = checkpoint_table(
        demand.filter(col("wanted") > drive.capacity).select("city").distinct()
    )
    uncontested = lookup_join(valid_requests, overbooked_cities, "city", "anti").select(
        "request_id", "city", "day_no", "choice_no"
    )
    contested = lookup_join(
        valid_requests.drop("day_no", "choice_no"),
        overbooked_cities,
        "city",
        "semi",
        reused=True,
    )
    allocations = _allocate_slots(contested, drive.capacity).drop(*BUCKET_KEY)
    return union_all(
        uncontested,
        contested.select("request_id", "city").join(allocations, "request_id", "left"),
    )


def _allocate_slots(requests: DataFrame, capacity: int) -> DataFrame:
    city_counts = GroupCounts.of(requests, "city")
    if city_counts.largest <= city_counts.task_share:
        return _allocate_in_request_order(
            _explode_preferences(requests.withColumn("piece", lit(0))).withColumn(
                "taken", lit(0)
            ),
            capacity,
        )

    bucket = expr(f"(row_num - 1) div {city_counts.task_share}")
    preferences = stage_to_parquet(
        _explode_preferences(
            number_rows_and_join_groups(
                requests, city_counts, REQUEST_ORDER
            ).withColumn("piece", bucket)
        ),
        "wishes",
    )
    return _allocate_in_request_order(
        preferences.join(_count_prior_bookings(preferences, capacity), BUCKET_DAY_KEY),
        capacity,
    )


def _explode_preferences(requests: DataFrame) -> DataFrame:
    exploded = requests.select(
        *BUCKET_KEY,
        *REQUEST_ORDER,
        posexplode("wanted_days").alias("position", "day_no"),
    )
    return exploded.filter("day_no >= 1").selectExpr(
        *BUCKET_KEY, *REQUEST_ORDER, "position + 1 AS choice_no", "day_no"
    )


def _count_prior_bookings(preferences: DataFrame, capacity: int) -> DataFrame:
    """Count the slots ``taken`` by earlier buckets per bucket and requested day, iterating to a fixed point."""
    cumulative_granted = "sum(granted) OVER (PARTITION BY city, day_no ORDER BY piece)"
    booking_counts = checkpoint_table(
        preferences.selectExpr(
            *BUCKET_DAY_KEY, "0L AS taken", "0L AS granted", "true AS changed"
        ).distinct()
    )
    while not (
        stale_buckets := checkpoint_table(
            booking_counts.filter("changed").select(*BUCKET_KEY).distinct()
        )
    ).isEmpty():
        recomputed = booking_counts.join(stale_buckets, BUCKET_KEY, "semi").select(
            *BUCKET_DAY_KEY, "taken"
        )
        allocations = _allocate_in_request_order(
            lookup_join(preferences, stale_buckets, BUCKET_KEY, "semi").join(
                recomputed, BUCKET_DAY_KEY
            ),
            capacity,
        )
        recomputed = recomputed.join(
            count_by_group(allocations, BUCKET_DAY_KEY, "granted"),
            BUCKET_DAY_KEY,
            "left",
        ).fillna(0, "granted")
        booking_counts = (
            booking_counts.join(stale_buckets, BUCKET_KEY, "anti")
            .drop("changed")
            .unionByName(recomputed)
        )
        booking_counts = booking_counts.withColumn(
            "before", expr(f"least({cumulative_granted} - granted, {capacity})")
        )
        booking_counts = booking_counts.selectExpr(
            *BUCKET_DAY_KEY, "before AS taken", "granted", "before != taken AS changed"
        )
        booking_counts = stage_to_parquet(booking_counts, "ledger")
    return booking_counts.select(*BUCKET_DAY_KEY, "taken")


def _allocate_in_request_order(preferences: DataFrame, capacity: int) -> DataFrame:
    """Allocate each bucket's slots in request order, streaming rows and retaining only its daily booking counts."""
    output_columns = [*BUCKET_KEY, "request_id", "day_no", "choice_no"]

    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_bucket = None
        last_allocated_id = None
        bookings_by_day = Counter()
        for batch in batches:
            allocated_indices = []
            rows = zip(
                *(
                    batch[name].to_pylist()
                    for name in ("request_id", "day_no", "taken", *BUCKET_KEY)
                )
            )
            for row_index, (request_id, day_no, prior_bookings, *bucket) in enumerate(
                rows
            ):
                if bucket != current_bucket:
                    current_bucket = bucket
                    bookings_by_day = Counter()
                if (
                    request_id != last_allocated_id
                    and prior_bookings + bookings_by_day[day_no] < capacity
                ):
                    bookings_by_day[day_no] += 1
                    last_allocated_id = request_id
                    allocated_indices.append(row_index)
            yield batch.select(output_columns).take(
                pa.array(allocated_indices, pa.int64())
            )

    sorted_preferences = preferences.repartition(*BUCKET_KEY).sortWithinPartitions(
        *BUCKET_KEY, *REQUEST_ORDER, "choice_no"
    )
    return sorted_preferences.select(*output_columns, "taken").mapInArrow(
        allocate_partition, preferences.select(output_columns).schema
    )
