"""Top-down forecasts of daily doses per city, for capacity planning.

Most cities have too few doses to estimate weekly seasonality or a trend. Both are therefore fitted
on the total across all cities, and that forecast is allocated by each city's historical share.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    datediff,
    expr,
    least,
    lit,
    posexplode,
    to_date,
)

from slot_planner.arguments import to_date_value, require_integer
from slot_planner.operators.census import count_by_group
from slot_planner.operators.rows import deduplicate_feed
from slot_planner.scratch import checkpoint_table

WEEK = 7
HISTORY_WEEKS = 8
# Parameters for Holt's damped trend smoothing of the weekly totals.
LEVEL_WEIGHT = 0.7
TREND_WEIGHT = 0.3
TREND_DAMPING = 0.8
# Half-life of the exponential decay applied to doses when computing each city's share.
SHARE_HALF_LIFE_DAYS = 84


def forecast_doses(
    visits: DataFrame, from_day: date | str, days: int = 14
) -> DataFrame:
    """Forecast ``doses`` per ``city`` and ``forecast_day`` from the doses given before ``from_day``."""
    from_day = lit(to_date_value(from_day, "from_day"))
    require_integer(days, "days", minimum=1)
    visits_with_age = visits.withColumn("age", datediff(from_day, to_date("given_at")))
    doses = deduplicate_feed(
        visits_with_age.filter("city IS NOT NULL AND age >= 1"),
        "visit_id",
        "city",
        "age",
    )
    history = checkpoint_table(count_by_group(doses, ["city", "age"], "doses"))
    weight = expr(f"sum(doses * pow(0.5, age / {SHARE_HALF_LIFE_DAYS})) AS weight")

    # Put all days before the lookback window in one bucket to bound the rows collected to the driver.
    history_days = HISTORY_WEEKS * WEEK
    totals = (
        history.groupBy(least("age", lit(history_days + 1)))
        .agg(F.sum("doses"), weight)
        .collect()
    )
    doses_by_age = {age: count for age, count, _ in totals}
    total_forecast = forecast_totals(
        [doses_by_age.get(age, 0) for age in range(history_days, 0, -1)], days
    )
    daily_rates = total_forecast / (sum(row.weight for row in totals) or 1.0)

    city_weights = history.groupBy("city").agg(weight)
    return city_weights.select(
        "city", "weight", posexplode(lit(daily_rates.tolist())).alias("ahead", "rate")
    ).select(
        "city",
        date_add(from_day, "ahead").alias("forecast_day"),
        expr("weight * rate AS doses"),
    )


def forecast_totals(daily_totals: list[int], days: int) -> np.ndarray:
    """Forecast the next ``days`` days from whole weeks of daily totals, ordered oldest first."""
    weeks = np.reshape(daily_totals, (-1, WEEK))
    weekly_totals = np.trim_zeros(weeks.sum(axis=1), "f")
    if not len(weekly_totals):
        return np.zeros(days)
    if 1 < len(weekly_totals) < len(weeks):
        # Drop the week in which the drive started, since it is probably a partial week.
        weekly_totals = weekly_totals[1:]

    level, trend = float(weekly_totals[0]), 0.0
    for total in weekly_totals[1:]:
        prev_level, trend = level, TREND_DAMPING * trend
        level = LEVEL_WEIGHT * total + (1 - LEVEL_WEIGHT) * (prev_level + trend)
        trend = TREND_WEIGHT * (level - prev_level) + (1 - TREND_WEIGHT) * trend

    weekday_weights = weeks[-len(weekly_totals) :].sum(axis=0) + 1.0
    week_offset, weekday = np.divmod(np.arange(days), WEEK)
    drift = trend * np.cumsum(TREND_DAMPING ** np.arange(1, week_offset[-1] + 2))
    return (
        np.maximum(level + drift[week_offset], 0.0)
        * weekday_weights[weekday]
        / weekday_weights.sum()
    )
