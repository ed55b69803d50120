"""Exact deduplication with staged prefilters, using only DataFrame operations.

Documents are grouped by length, then by prefix hash. Only those that collide on both have their full
text normalised and hashed. Only these keys are shuffled, after map-side partial aggregation, so a
heavily duplicated text does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from slot_planner.arguments import require_columns, require_integer
from slot_planner.llm.columns import (
    get_passthrough_names,
    lower_ascii,
    restore_passthrough_columns,
    alias_passthrough_columns,
    text_or_empty,
)
from slot_planner.llm.selection import break_ties, with_approx_membership
from slot_planner.operators.joins import lookup_join, filter_duplicate_keys
from slot_planner.scratch import stage_to_parquet, workspace

PREFIX_CHARS = 256
PREFILTER_COLUMNS = ["length", "prefix_hash"]
KEEP_CONDITION = "group_size IS NULL OR doc_id <=> keep_id"


def text_digest() -> Column:
    """Return the SHA-256 hex digest of ``text`` after ASCII lowercasing, treating null as empty."""
    return sha2(lower_ascii(text_or_empty()), 256)


def mark_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Add ``keep_id`` (the largest ``doc_id`` with the same text), ``group_size`` and ``kept`` to every row.

    Texts of any length are duplicates if identical after ASCII lowercasing; null is treated as empty.
    Identical rows are each counted and get the same result. Non-null ids take precedence over null ids.
    Other columns pass through unless they share a name with an added column. Empty input produces
    empty output.
    """
    rows, groups = _find_duplicate_groups(docs, prefix_chars)
    return restore_passthrough_columns(
        lookup_join(rows, groups, "digest", "left"),
        docs,
        keep_id=coalesce("keep_id", "doc_id"),
        group_size=coalesce("group_size", lit(1)),
        kept=expr(KEEP_CONDITION),
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Deduplicate by text, keeping the row chosen by ``mark_exact_duplicates`` with all columns unchanged.

    If several rows with the same text tie for the largest id, the row that sorts first is kept.
    """
    rows, groups = _find_duplicate_groups(docs, prefix_chars)
    deduplicated = lookup_join(rows, groups, "digest", "left").filter(KEEP_CONDITION)
    if not groups.filter("tied").isEmpty():
        deduplicated = break_ties(deduplicated, expr("tied <=> true"), "digest")
    return restore_passthrough_columns(deduplicated, docs)


def _find_duplicate_groups(
    docs: DataFrame, prefix_chars: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a ``digest`` (null if the prefilters rule out a duplicate) and the duplicate groups."""
    require_columns(docs, ["doc_id", "text"])
    require_integer(prefix_chars, "prefix_chars", minimum=1)
    text = text_or_empty()
    rows = docs.select(
        *alias_passthrough_columns(docs),
        "doc_id",
        "text",
        octet_length(text).alias("length"),
        xxhash64(lower_ascii(substring(text, 1, prefix_chars))).alias("prefix_hash"),
    )
    with workspace(docs.sparkSession, "probes") as materialize:
        same_length = filter_duplicate_keys(
            materialize(rows.select(*PREFILTER_COLUMNS)), "length"
        )
        same_prefix = stage_to_parquet(
            same_length.groupBy(*PREFILTER_COLUMNS).count().filter("count > 1"),
            "shared-probes",
        )

    digest = when(col("probably_listed"), unhex(text_digest())).alias("digest")
    rows = with_approx_membership(rows, same_prefix, PREFILTER_COLUMNS)
    rows = rows.select(
        *get_passthrough_names(rows), "doc_id", "probably_listed", digest
    )
    candidate_counts = (
        rows.filter("probably_listed").groupBy("digest", "doc_id").count()
    )
    groups = candidate_counts.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"),
        F.sum("count").alias("group_size"),
        expr("max(struct(doc_id, count)).count > 1 AS tied"),
    )
    return rows.drop("probably_listed"), stage_to_parquet(
        groups.filter("group_size > 1"), "copies"
    )
