"""Column expressions for documents. They all run in the JVM."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    struct,
    translate,
    when,
    xxhash64,
)

from slot_planner.functions.columns import quote_identifier

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PASSTHROUGH_PREFIX = "given_"


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def fingerprint(*columns: Column) -> Column:
    """Return a non-null 128-bit hash of the columns for use as a join or grouping key."""
    return struct(
        xxhash64(lit(1), *columns).alias("high"),
        xxhash64(lit(2), *columns).alias("low"),
    )


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def alias_passthrough_columns(df: DataFrame) -> list[Column]:
    """Alias the input columns to numbered names to avoid collisions with an operator's internal columns."""
    return [
        col(quote_identifier(name)).alias(f"{PASSTHROUGH_PREFIX}{index}")
        for index, name in enumerate(df.columns)
    ]


def get_passthrough_names(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith(PASSTHROUGH_PREFIX)]


def restore_passthrough_columns(
    df: DataFrame, original_df: DataFrame, **new_columns: Column
) -> DataFrame:
    """Restore passthrough column names from ``original_df`` and append ``new_columns``.

    A new column replaces any original column with the same name.
    """
    name_pairs = zip(get_passthrough_names(df), original_df.columns)
    restored_columns = [
        col(alias).alias(name)
        for alias, name in name_pairs
        if name.lower() not in new_columns
    ]
    return df.select(
        *restored_columns, *(column.alias(name) for name, column in new_columns.items())
    )
