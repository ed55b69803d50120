"""Imputation of missing cities from other address fields, so that records are not dropped from the plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    lit,
    lower,
    posexplode,
    trim,
    upper,
)

from slot_planner.functions.columns import quote_identifier
from slot_planner.functions.identity import zip_key
from slot_planner.operators.census import count_by_group
from slot_planner.operators.joins import lookup_join

# Added to each feature value's row count to account for unseen cities, which lowers confidence for sparse values.
SMOOTHING_PSEUDOCOUNT = 0.5


def fit_city_model(roster: DataFrame) -> DataFrame:
    """Build a lookup table of the most frequent ``city`` and its ``confidence`` for each location feature value.

    ``clue`` holds the value: a zip, a county and state, a county, or a state. ``level`` identifies which,
    most specific first. Rows are pre-aggregated so that features are derived once per location.
    """
    location_counts = count_by_group(
        roster.filter("city IS NOT NULL"), ["zip", "county", "state", "city"], "n"
    )
    return (
        location_counts.select("city", "n", _explode_location_features())
        .filter("clue <> ''")
        .groupBy("level", "clue", "city")
        .agg(F.sum("n").alias("n"))
        .groupBy("level", "clue")
        .agg(
            expr("min(struct(-n, city)).city AS city"),
            (F.max("n") / (F.sum("n") + SMOOTHING_PSEUDOCOUNT)).alias("confidence"),
        )
    )


def predict_cities(model: DataFrame, records: DataFrame, key: str) -> DataFrame:
    """Return the ``predicted_city`` for each ``key``, using the most specific location feature found in the model.

    If no feature matches, the city is null and ``confidence`` is 0. A record's existing city is ignored.
    """
    candidates = lookup_join(
        records.select(quote_identifier(key), _explode_location_features()),
        model,
        ["level", "clue"],
        "left",
    )
    best_match = expr(
        "min(struct(level, city, confidence)) FILTER (WHERE city IS NOT NULL) AS best"
    )
    return (
        candidates.groupBy(quote_identifier(key))
        .agg(best_match)
        .selectExpr(
            quote_identifier(key),
            "best.city AS predicted_city",
            "coalesce(best.confidence, 0) AS confidence",
        )
    )


def _explode_location_features() -> Column:
    state = upper(trim("state"))
    county = lower(trim("county"))
    features = [
        zip_key().cast("string"),
        concat(county, lit("/"), state),
        county,
        state,
    ]
    return posexplode(array(*features)).alias("level", "clue")
