"""Helpers for registering temp views and querying them with caller-supplied SQL."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def register_views(**tables: DataFrame) -> None:
    """Register DataFrames as temp views. An existing view is replaced, even by a DataFrame derived from it."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def register_temp_view(df: DataFrame, view_name: str | None) -> DataFrame:
    """Register ``df`` as a temp view if ``view_name`` is given, and return it unchanged."""
    if view_name is not None:
        df.createOrReplaceTempView(view_name)
    return df


def run_sql(
    spark: SparkSession, query: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a SQL query against the registered views, binding ``parameters`` as values to its ``:name`` markers."""
    return spark.sql(query, args=dict(parameters or {}))
