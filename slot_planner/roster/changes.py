"""Merge hires, updates and departures into the roster.

Only each person's latest change is applied, so merges are idempotent and independent of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from slot_planner.functions.identity import person_key
from slot_planner.operators.joins import lookup_join
from slot_planner.operators.rows import get_first_per_key, union_all
from slot_planner.scratch import checkpoint_table
from slot_planner.sources.stored_table import (
    DEFAULT_MAX_INCREMENTS,
    NO_BATCH,
    StoredTable,
)
from slot_planner.sources.tables import ROSTER_COLUMNS, ROSTER_SCHEMA

CHANGE_TYPES = ("hire", "update", "leave")
CHANGE_ORDER = ("changed_at", "change_id")
# Columns stored for each change. The change metadata is null for rows that have never changed.
RECORD_COLUMNS = (*ROSTER_COLUMNS, "change_id", "changed_at", "change_type")
RECORD_SCHEMA = (
    f"{ROSTER_SCHEMA}, change_id bigint, changed_at timestamp_ntz, change_type string"
)
IS_ACTIVE = "NOT change_type <=> 'leave'"


def append_hires(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """Append all hire records to the roster without deduplicating."""
    return union_all(
        roster.select(*ROSTER_COLUMNS),
        changes.filter("change_type = 'hire'").select(*ROSTER_COLUMNS),
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each person's latest change, ignoring changes with an unknown type or a null person key."""
    valid_changes = changes.withColumn("person", person_key()).filter(
        col("change_type").isin(*CHANGE_TYPES) & col("person").isNotNull()
    )
    return get_first_per_key(valid_changes, "person", CHANGE_ORDER, last=True)


def apply_changes(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the roster with the changes applied, without persisting the result."""
    latest_changes = checkpoint_table(
        get_latest_changes(changes.select(*RECORD_COLUMNS))
    )
    keyed_roster = roster.withColumn("person", person_key())
    unchanged_rows = lookup_join(
        keyed_roster, latest_changes.select("person"), "person", "anti", reused=True
    )
    return union_all(
        unchanged_rows.select(*ROSTER_COLUMNS),
        latest_changes.filter(IS_ACTIVE).select(*ROSTER_COLUMNS),
    )


class RosterStore:
    """A merge-on-read roster table that avoids a full rewrite for each batch of changes.

    ``merge`` appends a batch's latest changes and ``read`` applies them, until enough increments accumulate
    to compact into a new snapshot. Each write is atomic. Departures are retained as tombstones
    so that a late-arriving change cannot restore a deleted record.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, RECORD_SCHEMA)

    def create(self, roster: DataFrame) -> None:
        """Initialize the table from ``roster``, overwriting any existing data."""
        self.table.replace(roster.select(*ROSTER_COLUMNS))

    def merge(
        self,
        changes: DataFrame,
        batch_id: int = NO_BATCH,
        max_increments: int = DEFAULT_MAX_INCREMENTS,
    ) -> None:
        """Append a batch of changes and compact the table if pending increments exceed ``max_increments``."""
        if not self.table.exists():
            raise FileNotFoundError(f"no roster has been created at {self.table.path}")
        self.table.append(
            get_latest_changes(changes.select(*RECORD_COLUMNS)).drop("person"), batch_id
        )
        self.table.compact(max_increments, lambda _: self._records())

    def read(self) -> DataFrame:
        """Return the current roster with each row's latest ``change_id`` (null if never changed)."""
        return self._records().filter(IS_ACTIVE).select(*ROSTER_COLUMNS, "change_id")

    def _records(self) -> DataFrame:
        snapshot = self.table.read_snapshot()
        if not self.table.has_increments():
            return snapshot
        pending_changes = self.table.read_increments()
        changed_keys = pending_changes.select(
            person_key().alias("person"), lit(True).alias("touched")
        ).distinct()
        flagged_rows = lookup_join(
            snapshot.withColumn("person", person_key()), changed_keys, "person", "left"
        )
        existing_changes = flagged_rows.filter(
            "touched AND change_id IS NOT NULL"
        ).select(*RECORD_COLUMNS)
        latest_changes = get_latest_changes(
            existing_changes.unionByName(pending_changes)
        )
        return union_all(
            flagged_rows.filter("touched IS NULL").select(*RECORD_COLUMNS),
            latest_changes.select(*RECORD_COLUMNS),
        )
