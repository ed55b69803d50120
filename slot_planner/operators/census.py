"""Per-group row counts and the summary statistics that other operators use to choose an execution strategy."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from slot_planner.arguments import ColumnNames, to_column_names, require_columns
from slot_planner.functions.columns import all_not_null, quote_identifiers
from slot_planner.scratch import checkpoint_table
from slot_planner.tuning import task_share


def count_by_group(
    df: DataFrame, by: ColumnNames = "city", output_col: str = "population"
) -> DataFrame:
    """Count the rows in each group, including duplicates. Null keys are grouped like any other value."""
    by = to_column_names(by)
    require_columns(df, present=by)
    return df.groupBy(*quote_identifiers(by)).agg(count("*").alias(output_col))


@dataclass(frozen=True)
class GroupCounts:
    """A checkpointed table of counts, one row per group, with its summary statistics.

    ``named_rows`` counts the rows in groups whose ``by`` columns are all non-null. Only those groups get slots.
    """

    table: DataFrame
    by: list[str]
    groups: int
    rows: int
    named_rows: int
    largest: int
    size_column: str = "population"

    @classmethod
    def of(
        cls, df: DataFrame, by: ColumnNames = "city", size_column: str = "population"
    ) -> GroupCounts:
        """Compute the group counts of a DataFrame, reading only its ``by`` columns."""
        return cls.of_counts(count_by_group(df, by, size_column), by, size_column)

    @classmethod
    def of_counts(
        cls,
        counts: DataFrame,
        by: ColumnNames = "city",
        size_column: str = "population",
    ) -> GroupCounts:
        """Build from pre-aggregated counts with one row per group, preserving any other columns."""
        by = to_column_names(by)
        table = checkpoint_table(counts)
        totals = table.agg(
            count("*"),
            F.sum(size_column),
            F.sum(when(all_not_null(by), col(size_column))),
            F.max(size_column),
        ).first()
        return cls(table, by, *(total or 0 for total in totals), size_column)

    def with_table(self, table: DataFrame) -> GroupCounts:
        """Return a copy with the same statistics, backed by an enriched table of the same groups."""
        return replace(self, table=table)

    def times(self, factor: int) -> GroupCounts:
        """Return a copy with all row counts multiplied by ``factor``."""
        table = self.table.withColumn(self.size_column, col(self.size_column) * factor)
        totals = {
            name: getattr(self, name) * factor
            for name in ("rows", "named_rows", "largest")
        }
        return replace(self, table=table, **totals)

    @property
    def task_share(self) -> int:
        """The row count above which a group is too large for a single task."""
        return task_share(self.table.sparkSession, self.rows)

    def larger_than(self, threshold: int) -> DataFrame:
        """Return the keys of the groups with more than ``threshold`` rows."""
        return self.table.filter(col(self.size_column) > threshold).select(
            *quote_identifiers(self.by)
        )
