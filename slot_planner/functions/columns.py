"""Helpers for referencing columns by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Sequence[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def as_column(value: Column | str | int) -> Column:
    """Convert an expression, column name or integer literal to a ``Column``."""
    return col(value) if isinstance(value, str) else lit(value)


def all_not_null(names: Sequence[str]) -> Column:
    """Return a predicate that is true when all the named columns are non-null."""
    return expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in names)
        or "true"
    )


def comparable_columns(schema: StructType) -> list[str]:
    """Return the names of the columns Spark can sort and hash, excluding any that contain maps or variants."""
    return [field.name for field in schema if _is_comparable(field.dataType)]


def _is_comparable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_comparable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_comparable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))
