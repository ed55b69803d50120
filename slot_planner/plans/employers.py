"""Per-employer summary of the parallel schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from slot_planner.drive import DEFAULT_DRIVE, Drive
from slot_planner.functions.columns import quote_identifiers
from slot_planner.operators.numbering import with_group_index


def employer_report(roster: DataFrame, drive: Drive = DEFAULT_DRIVE) -> DataFrame:
    """Return the head count, city count, date range and peak absence day per ``company_name``.

    Sort columns after ``company_name`` only break ties within an employer, so they are pruned.
    """
    sort_columns = roster.columns[: roster.columns.index("company_name") + 1]
    queue = roster.filter("city IS NOT NULL").select(
        *quote_identifiers(list(dict.fromkeys([*sort_columns, "city"])))
    )
    scheduled = with_group_index(queue, "city").withColumn(
        "day", drive.day_of_slot(expr("row_num - 1"))
    )
    # Count each employer's people per day (city is null) and per city (day is null) in a single pass.
    counts = scheduled.groupingSets(
        [["company_name", "day"], ["company_name", "city"]],
        "company_name",
        "day",
        "city",
    ).agg(count("*").alias("away"))
    employers = counts.groupBy("company_name").agg(
        expr("sum(away) FILTER (WHERE city IS NULL) AS people"),
        count("city").alias("cities"),
        F.min("day").alias("first"),
        F.max("day").alias("last"),
        expr(
            "max(struct(away, -day AS earliness)) FILTER (WHERE city IS NULL) AS peak"
        ),
    )
    return employers.select(
        "company_name",
        "people",
        "cities",
        drive.date_of_day("first").alias("first_day"),
        drive.date_of_day("last").alias("last_day"),
        drive.date_of_day(expr("-peak.earliness")).alias("peak_day"),
        col("peak.away").alias("peak_people"),
    )
