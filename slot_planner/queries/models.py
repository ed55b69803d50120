"""Estimates and predictions, tested against error bounds and held-out data instead of reference SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slot_planner.models import estimates, forecast, missing_city, no_show
from slot_planner.sources.tables import read_table

FIRST_SCORED_DAY = date(2021, 11, 1)
FIRST_FORECAST_DAY = date(2021, 12, 18)


def approx_large_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cities that account for at least 1% of the roster, with approximate row counts."""
    return estimates.find_large_cities(read_table(spark, data_dir, "employees"))


def approx_people_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people per city."""
    return estimates.people_per_city(read_table(spark, data_dir, "employees"))


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the wait time from booking to dose per city."""
    return estimates.wait_quantiles(read_table(spark, data_dir, "visits"))


def missing_city_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the roster and predict the city of each hire and update from its other columns."""
    model = missing_city.fit_city_model(read_table(spark, data_dir, "employees"))
    changes = read_table(spark, data_dir, "roster_changes").filter(
        "change_type IN ('hire', 'update')"
    )
    return missing_city.predict_cities(model, changes, key="change_id")


def no_show_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict no-show risk for appointments on or after 2021-11-01, training on earlier appointments."""
    return no_show.predict_no_show_risks(
        read_table(spark, data_dir, "visits"), FIRST_SCORED_DAY
    ).select("visit_id", "risk")


def overbooking_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standby invitation counts per city and day from 2021-11-01, given capacity and predicted no-shows."""
    visits, clinics = (
        read_table(spark, data_dir, name) for name in ("visits", "clinics")
    )
    return no_show.overbooking_plan(visits, clinics, FIRST_SCORED_DAY)


def dose_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast doses per city for the 14 days starting 2021-12-18, training on earlier doses."""
    return forecast.forecast_doses(
        read_table(spark, data_dir, "visits"), FIRST_FORECAST_DAY
    )
