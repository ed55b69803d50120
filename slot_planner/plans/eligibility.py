"""Point-in-time validation of each dose against the roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from slot_planner.functions.identity import person_key
from slot_planner.operators.as_of import as_of_join
from slot_planner.operators.joins import lookup_join
from slot_planner.operators.rows import deduplicate_feed
from slot_planner.roster.changes import CHANGE_TYPES
from slot_planner.scratch import checkpoint_table


def dose_eligibility_audit(
    visits: DataFrame, roster: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each dose's ``visit_id``, ``person``, ``city``, as-of ``change_id`` and ``verdict``.

    A dose is checked against the person's latest change as of the dose, or their roster rows if none.
    The verdict is the first match among ``no_person``, ``left``, ``not_listed`` (no record), ``no_city``
    (null in the visit or in all records), ``ok`` (a record has the visit's city) and ``other_city``.
    """
    doses = visits.filter("given_at IS NOT NULL").withColumn("person", person_key())
    doses = checkpoint_table(
        deduplicate_feed(doses, "visit_id", "person", "city", "given_at")
    )
    valid_changes = changes.filter(col("change_type").isin(*CHANGE_TYPES)).withColumn(
        "person", person_key()
    )
    valid_changes = valid_changes.selectExpr(
        "person", "changed_at", "change_id", "change_type", "city AS moved_to"
    )
    person_cities = roster.select(person_key().alias("person"), "city").filter(
        "person IS NOT NULL"
    )
    city_bounds = person_cities.groupBy("person").agg(
        F.min("city").alias("lowest"), F.max("city").alias("highest")
    )
    city_bounds = city_bounds.withColumn("has_city", col("lowest").isNotNull())

    enriched_doses = checkpoint_table(
        as_of_join(
            doses, valid_changes, "person", "given_at", "changed_at", lookup=city_bounds
        ).drop("given_at")
    )
    verdict = """CASE
        WHEN person IS NULL THEN 'no_person'
        WHEN change_type = 'leave' THEN 'left'
        WHEN change_id IS NULL AND has_city IS NULL THEN 'not_listed'
        WHEN city IS NULL OR if(change_id IS NULL, NOT has_city, moved_to IS NULL) THEN 'no_city'
        WHEN if(change_id IS NULL, listed_there, moved_to = city) THEN 'ok'
        ELSE 'other_city' END AS verdict"""
    return _with_listed_in_city(enriched_doses, person_cities).selectExpr(
        "visit_id", "person", "city", "change_id", verdict
    )


def _with_listed_in_city(doses: DataFrame, person_cities: DataFrame) -> DataFrame:
    """Add ``listed_there``: for a dose with no change, true if its person and city are in ``person_cities``.

    The person's ``lowest`` and ``highest`` city determine the result unless the dose's city sorts
    strictly between them. Only those doses are looked up in ``person_cities``.
    """
    join_keys = ["person", "city"]
    unresolved_keys = (
        doses.filter("change_id IS NULL AND lowest < city AND city < highest")
        .select(*join_keys)
        .distinct()
    )
    matched_keys = (
        lookup_join(person_cities, unresolved_keys, join_keys, "semi")
        .distinct()
        .withColumn("found", lit(True))
    )
    flagged_doses = lookup_join(doses, matched_keys, join_keys, "left")
    return flagged_doses.withColumn(
        "listed_there", expr("city IN (lowest, highest) OR found")
    )
