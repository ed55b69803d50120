"""Roster deduplication and record linkage by email and phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, struct, when

from slot_planner.functions.columns import quote_identifiers
from slot_planner.functions.identity import person_key, phone_key
from slot_planner.operators.graphs import find_components_by_keys
from slot_planner.operators.joins import lookup_join, filter_duplicate_keys
from slot_planner.operators.rows import get_first_per_key


def deduplicate_people(roster: DataFrame) -> DataFrame:
    """Keep each person's first row in table order. Rows without an email are deduplicated on all columns."""
    email_key = person_key()
    fallback_key = when(email_key.isNull(), struct(*quote_identifiers(roster.columns)))
    keys = {"_person": email_key, "_nobody": fallback_key}
    return get_first_per_key(roster.withColumns(keys), list(keys)).drop(*keys)


def link_emails(roster: DataFrame) -> DataFrame:
    """Group emails into connected components linked by shared phone numbers.

    Return one row per ``email`` with its component's minimum email (``group_email``) and size (``group_size``).
    """
    contacts = roster.select(person_key().alias("node"), "phone1", "phone2").filter(
        "node IS NOT NULL"
    )
    phones = contacts.select(
        "node", explode(array(phone_key("phone1"), phone_key("phone2"))).alias("key")
    )
    components = find_components_by_keys(
        filter_duplicate_keys(phones.filter("key IS NOT NULL"), "key")
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_email"), count("*").alias("group_size")
    )
    return (
        contacts.select("node")
        .distinct()
        .join(lookup_join(components, groups, "component"), "node", "left")
        .selectExpr(
            "node AS email",
            "coalesce(group_email, node) AS group_email",
            "coalesce(group_size, 1) AS group_size",
        )
    )
