"""Skew-aware as-of (point-in-time) joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, struct

from slot_planner.functions.columns import (
    all_not_null,
    quote_identifier,
    quote_identifiers,
)
from slot_planner.operators.joins import find_skewed_keys, lookup_join


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    row_time: str,
    event_time: str,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Left-join each row to the latest event with the same key at or before the row's timestamp.

    Time columns are TIMESTAMP_NTZ. Ties go to the event that sorts last by its remaining columns.
    Null keys and timestamps never match. An optional ``lookup``, with at most one row per key, is also joined.

    All inputs are shuffled once, by key. Only skewed keys that are too large for one task are
    split off and joined in one-minute buckets, which takes several shuffles.
    """
    has_key = all_not_null([key])
    keyed_df = df.filter(has_key)
    events = events.filter(all_not_null([key, event_time]))
    skewed_keys = find_skewed_keys(
        keyed_df.select(quote_identifier(key)).union(
            events.select(quote_identifier(key))
        ),
        key,
    )
    is_skewed = col(quote_identifier(key)).isin(skewed_keys)

    joined = _as_of_join_by_key(
        keyed_df.filter(~is_skewed),
        events.filter(~is_skewed),
        key,
        row_time,
        event_time,
    )
    if lookup is not None:
        joined = joined.join(lookup.hint("merge"), key, "left")
    if skewed_keys:
        skewed_df = keyed_df.filter(is_skewed)
        if lookup is not None:
            skewed_df = lookup_join(skewed_df, lookup.filter(is_skewed), key, "left")
        joined = joined.unionByName(
            _as_of_join_by_minute(
                skewed_df, events.filter(is_skewed), key, row_time, event_time
            )
        )
    return df.filter(~has_key).unionByName(joined, allowMissingColumns=True)


def _as_of_join_by_key(
    df: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str
) -> DataFrame:
    """Union rows with events and forward-fill the latest event over a time-ordered window per key."""
    payload_cols = [name for name in events.columns if name not in (key, event_time)]
    event = struct(*quote_identifiers([event_time, *payload_cols])).alias("_event")
    event_rows = events.select(
        quote_identifier(key), col(quote_identifier(event_time)).alias(row_time), event
    )
    return (
        df.unionByName(event_rows, allowMissingColumns=True)
        .withColumn(
            "_latest",
            F.max("_event").over(
                Window.partitionBy(quote_identifier(key)).orderBy(
                    quote_identifier(row_time)
                )
            ),
        )
        .filter("_event IS NULL")
        .select(
            *quote_identifiers(df.columns),
            *(col("_latest").getField(name).alias(name) for name in payload_cols),
        )
    )


def _as_of_join_by_minute(
    df: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str
) -> DataFrame:
    """Perform the as-of join for skewed keys, using one-minute buckets.

    Rows and events are first aggregated to one row per key and timestamp. The latest event is then
    forward-filled within and across minutes, so no window partition holds all rows of a skewed key.
    """
    payload_cols = [name for name in events.columns if name not in (key, event_time)]
    event = struct(*quote_identifiers([event_time, *payload_cols])).alias("event")
    event_rows = events.select(
        col(quote_identifier(key)).alias("key"),
        col(quote_identifier(event_time)).alias("at"),
        event,
    )
    probe_rows = df.select(
        col(quote_identifier(key)).alias("key"),
        col(quote_identifier(row_time)).alias("at"),
        lit(True).alias("asked"),
    )
    timeline = (
        event_rows.unionByName(probe_rows, allowMissingColumns=True)
        .filter("key IS NOT NULL AND at IS NOT NULL")
        .groupBy("key", "at")
        .agg(F.max("event").alias("event"), bool_or("asked").alias("asked"))
        .withColumn(
            "minute", expr("(at - TIMESTAMP_NTZ '1970-01-01') div INTERVAL 1 MINUTE")
        )
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    minute_buckets = timeline.groupBy("key", "minute").agg(
        F.max("event").alias("event")
    )
    minute_buckets = minute_buckets.select(
        "key", "minute", F.max("event").over(preceding_window).alias("carried")
    )
    matched_events = (
        timeline.withColumn(
            "event",
            F.max("event").over(Window.partitionBy("key", "minute").orderBy("at")),
        )
        .filter("asked")
        .join(minute_buckets, ["key", "minute"])
        .withColumn("event", coalesce("event", "carried"))
        .filter("event IS NOT NULL")
        .select("key", "at", *(col("event").getField(name) for name in payload_cols))
    )
    return lookup_join(
        df, matched_events.toDF(key, row_time, *payload_cols), [key, row_time], "left"
    )
