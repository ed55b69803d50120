"""A parallel schedule that books members of a household on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from slot_planner.drive import DEFAULT_DRIVE, Drive
from slot_planner.functions.columns import quote_identifiers
from slot_planner.functions.identity import ZIP_DIGITS, address_key, zip_key
from slot_planner.operators.census import GroupCounts, count_by_group
from slot_planner.operators.joins import lookup_join
from slot_planner.operators.numbering import (
    number_rows_and_join_groups,
    with_group_index,
)
from slot_planner.operators.waiting import fill_free_slots
from slot_planner.scratch import checkpoint_table, stage_to_parquet

ADDRESS_COLUMNS = ["city", "street", "area"]
NO_ZIP = 10**ZIP_DIGITS


def household_schedule(roster: DataFrame, drive: Drive = DEFAULT_DRIVE) -> DataFrame:
    """Return the roster rows with a non-null city, adding ``party_size`` and ``slot_day``.

    Rows with the same address and zip form a party; a missing zip defaults to the address's lowest
    zip. Each city books parties first, largest first, starting a new day when the next does not fit
    (next-fit decreasing). A party that exceeds the daily capacity gets the fewest consecutive days
    that hold it. Individuals then fill the remaining slots from the first day on, in table order.
    """
    keyed_roster = roster.filter("city IS NOT NULL").withColumns(
        {"street": address_key(), "area": zip_key()}
    )
    keyed_roster = keyed_roster.fillna(NO_ZIP, "area")
    address_counts = checkpoint_table(
        count_by_group(
            keyed_roster.filter("street IS NOT NULL"), ADDRESS_COLUMNS, "people"
        )
    )
    zip_bounds = address_counts.groupBy("city", "street").agg(
        F.min("area").alias("lowest"), F.max("area").alias("highest")
    )
    households = lookup_join(
        address_counts,
        zip_bounds.filter(col("highest") == NO_ZIP),
        ["city", "street"],
        "left",
    )
    households = checkpoint_table(
        households.selectExpr(
            *ADDRESS_COLUMNS,
            "people",
            f"street || '/' || if(area = {NO_ZIP}, lowest, area) AS home",
        )
    )
    parties = checkpoint_table(
        households.groupBy("city", "home")
        .agg(F.sum("people").alias("party_size"))
        .filter("party_size > 1")
    )
    bookings = households.drop("people").join(
        _book_parties(parties, drive.capacity), ["city", "home"]
    )
    with_bookings = stage_to_parquet(
        lookup_join(keyed_roster, bookings, ADDRESS_COLUMNS, "left").drop(
            "street", "area"
        ),
        "parties",
    )

    oversized = with_group_index(
        with_bookings.filter(col("party_size") > drive.capacity), ["city", "home"]
    )
    oversized = oversized.withColumn(
        "day", col("day") + drive.day_of_slot(expr("row_num - 1"))
    ).drop("row_num")
    party_members = with_bookings.filter(
        col("party_size") <= drive.capacity
    ).unionByName(oversized)
    individuals = with_bookings.filter("day IS NULL").withColumns(
        {"party_size": lit(1), "day": expr("0L")}
    )
    scheduled = party_members.unionByName(
        fill_free_slots(individuals, party_members, "city", (), drive.capacity)
    )
    return scheduled.select(
        *quote_identifiers(roster.columns),
        "party_size",
        drive.date_of_day("day").alias("slot_day"),
    )


def _book_parties(parties: DataFrame, capacity: int) -> DataFrame:
    """Assign each party its first ``day``.

    Parties larger than the capacity take whole days, computed as a running sum. For the rest, the
    end of a run of equal-sized parties has a closed form. The only sequential step is therefore a
    fold over their distinct sizes, of which there are fewer than ``capacity``.
    """
    size_counts = GroupCounts.of(parties, ["city", "party_size"], size_column="parties")
    is_oversized = f"party_size > {capacity}"
    days_per_party = f"((party_size - 1) div {capacity} + 1)"
    larger_sizes_window = "OVER (PARTITION BY city ORDER BY party_size DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    slot_after_oversized = f"coalesce(sum(if({is_oversized}, parties * {days_per_party}, 0)) {larger_sizes_window}, 0) * {capacity}"
    preceding_runs = f"collect_list(if({is_oversized}, NULL, struct(party_size, parties))) {larger_sizes_window}"
    slot_after_run = _next_free_slot_sql(
        "slot", "run.parties", "run.party_size", capacity
    )
    first_slot = expr(
        f"aggregate({preceding_runs}, {slot_after_oversized}, (slot, run) -> {slot_after_run})"
    )
    numbered = number_rows_and_join_groups(
        parties,
        size_counts.with_table(size_counts.table.withColumn("first_slot", first_slot)),
        "home",
    )
    oversized_day = f"first_slot div {capacity} + (row_num - 1) * {days_per_party}"
    regular_day = f"({_next_free_slot_sql('first_slot', 'row_num', 'party_size', capacity)} - 1) div {capacity}"
    return numbered.selectExpr(
        "city",
        "home",
        "party_size",
        f"if({is_oversized}, {oversized_day}, {regular_day}) AS day",
    )


def _next_free_slot_sql(
    start_slot: str, party_count: str, party_size: str, capacity: int
) -> str:
    """Return SQL for the next free slot after booking ``party_count`` equal-sized parties from ``start_slot``."""
    overflow = (
        f"({party_count} - ({capacity} - {start_slot} % {capacity}) div {party_size})"
    )
    parties_per_day = f"greatest({capacity} div {party_size}, 1)"
    last_day = (
        f"({start_slot} div {capacity} + 1 + ({overflow} - 1) div {parties_per_day})"
    )
    parties_on_last_day = f"(({overflow} - 1) % {parties_per_day} + 1)"
    return f"if({overflow} > 0, {last_day} * {capacity} + {parties_on_last_day} * {party_size}, {start_slot} + {party_count} * {party_size})"
