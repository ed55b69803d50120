"""Approximate aggregations using mergeable sketches, so tasks shuffle small summaries instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from slot_planner.drive import DEFAULT_DRIVE, Drive
from slot_planner.functions.dates import duration_seconds
from slot_planner.functions.identity import person_key
from slot_planner.operators.rows import deduplicate_feed

# A frequent-items sketch tracking k cities has a count error below 3.5 / k of all rows. Tracking this
# many cities per reportable city keeps the error below a tenth of the requested share.
TRACKED_PER_REPORTED = 40
MIN_SHARE = 0.0001
# Sketches are merged in two stages, so the final task receives at most this many instead of one per input split.
MERGE_GROUPS = 512
# 2**13 HyperLogLog registers give a standard error of 1.1%. Counts for small cities are nearly exact.
LOG2_REGISTERS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
WAIT_PERCENTILES = (50, 90, 99)


def find_large_cities(
    roster: DataFrame, share: float = 0.01, drive: Drive = DEFAULT_DRIVE
) -> DataFrame:
    """Find the cities holding at least ``share`` of the rows with a non-null city, in a single pass.

    There are no false negatives, and no city below 0.8 times that share is returned. The error in
    ``population`` is at most a tenth of the share, regardless of row order or partitioning.
    """
    if not MIN_SHARE <= share <= 1:
        raise ValueError(f"share must be from {MIN_SHARE} to 1, not {share!r}")
    max_cities = math.ceil(1 / share)
    sketch = (
        roster.filter("city IS NOT NULL")
        .select("city", (spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            count("*").alias("total"),
            expr(
                f"approx_top_k_accumulate(city, {TRACKED_PER_REPORTED * max_cities}) AS sketch"
            ),
        )
        # Spark cannot combine zero sketches. Group by a constant so that empty partitions produce no group.
        .groupBy(lit("all"))
        .agg(
            F.sum("total").alias("total"),
            expr("approx_top_k_combine(sketch) AS sketch"),
        )
    )
    cities = sketch.selectExpr(
        "total",
        f"inline(approx_top_k_estimate(sketch, {2 * max_cities})) AS (city, population)",
    )
    return cities.filter(col("population") >= col("total") * (0.9 * share)).select(
        "city", "population", drive.days_needed("population").alias("days_needed")
    )


def people_per_city(roster: DataFrame) -> DataFrame:
    """Return each city's exact row count (``population``) and approximate distinct person count (``people``)."""
    # Hashing first keeps the rows narrow if Spark falls back to sort-based aggregation.
    person = person_key()
    hashed = roster.filter("city IS NOT NULL").select(
        "city", when(person.isNotNull(), xxhash64(person)).alias("person")
    )
    approx_distinct = hll_sketch_estimate(hll_sketch_agg("person", LOG2_REGISTERS))
    return hashed.groupBy("city").agg(
        count("*").alias("population"),
        least(approx_distinct, count("person")).alias("people"),
    )


def wait_quantiles(visits: DataFrame) -> DataFrame:
    """Return each city's number of ``doses`` and approximate percentiles of the booking-to-dose wait in seconds."""
    doses = visits.filter("given_at >= booked_at").withColumn(
        "wait", duration_seconds("booked_at", "given_at")
    )
    quantiles = percentile_approx(
        "wait", [percentile / 100 for percentile in WAIT_PERCENTILES], QUANTILE_ACCURACY
    )
    city_stats = (
        deduplicate_feed(doses, "visit_id", "city", "wait")
        .groupBy("city")
        .agg(count("*").alias("doses"), quantiles.alias("waits"))
    )
    return city_stats.selectExpr(
        "city",
        "doses",
        *(
            f"waits[{i}] AS p{percentile}_s"
            for i, percentile in enumerate(WAIT_PERCENTILES)
        ),
    )
