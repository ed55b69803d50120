"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    expr,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from slot_planner.arguments import ColumnNames, to_column_names, require_choice
from slot_planner.functions.columns import (
    all_not_null,
    comparable_columns,
    quote_identifier,
    quote_identifiers,
)
from slot_planner.operators.census import count_by_group
from slot_planner.scratch import checkpoint_table, stage_to_parquet
from slot_planner.tuning import (
    MAX_SPLITS,
    broadcast_bytes,
    shuffle_partitions,
    small_rows,
)

JOIN_KINDS = ("inner", "left", "semi", "anti")

# Number of sampled rows a key needs for each additional salt value.
SAMPLED_ROWS_PER_SALT = 50
SALTS_PER_PARTITION = 4
# Per-row hash table overhead, which for narrow rows exceeds the size of the data itself.
INDEX_BYTES_PER_ROW = 80


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: ColumnNames,
    how: str = "inner",
    reused: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per join key. Null keys never match.

    The lookup is checkpointed and its size estimated. If it is small, it is broadcast and ``df`` is
    not shuffled. Otherwise both sides are shuffled, with the hot keys of ``df`` salted. The salted
    join is expensive to recompute, so its result is staged to Parquet when ``reused`` is set.
    """
    require_choice(how, "how", JOIN_KINDS)
    on = to_column_names(on)
    lookup = checkpoint_table(lookup)
    if estimate_broadcast_bytes(lookup) <= broadcast_bytes(df.sparkSession):
        joined = df.join(broadcast(lookup), on, how)
    else:
        joined = _salted_join(df, lookup, on, how)
        if reused:
            joined = stage_to_parquet(joined, "joined")
    added_columns = [name for name in joined.columns if name not in df.columns]
    return joined.select(*quote_identifiers(df.columns + added_columns))


def filter_duplicate_keys(df: DataFrame, key: ColumnNames) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    duplicate_keys = count_by_group(df, key, "_rows").filter("_rows > 1").drop("_rows")
    return lookup_join(df, duplicate_keys, key, "semi")


def find_skewed_keys(df: DataFrame, key: str) -> list:
    """Return up to ``MAX_SPLITS`` values of ``key`` estimated by sampling to exceed ``small_rows`` rows."""
    return [
        row[key] for row in _estimate_hot_key_salts(df, [key], MAX_SPLITS).collect()
    ]


def estimate_broadcast_bytes(df: DataFrame) -> int:
    """Estimate the in-memory broadcast size: the hash index, 8 bytes per field, and variable-length data."""
    variable_length_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    size_exprs = [f"{INDEX_BYTES_PER_ROW + 8 * (len(df.columns) + 1)}L"] + [
        f"coalesce(octet_length(CAST({quote_identifier(field.name)} AS STRING)), 0)"
        for field in df.schema
        if isinstance(field.dataType, variable_length_types)
    ]
    return df.agg(F.sum(expr(" + ".join(size_exprs)))).first()[0] or 0


def repartition_key(df: DataFrame) -> Column:
    """Return a hash that distributes rows evenly, including duplicates from different partitions.

    The hash is independent of row order within a partition, so a task retried after executor loss
    sends every row to the same partition as its first attempt.
    """
    return xxhash64(
        spark_partition_id(), *quote_identifiers(comparable_columns(df.schema))
    )


def _salted_join(
    df: DataFrame, lookup: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join with hot keys salted, replicating their lookup rows once per salt value.

    A row's salt is derived from its partition ID, so it is stable across task retries.
    """
    max_salts = SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    hot_keys = broadcast(_estimate_hot_key_salts(df, on, max_salts))
    num_salts = when(all_not_null(on), expr("coalesce(_salts, 1)")).otherwise(max_salts)
    salted_df = df.join(hot_keys, on, "left").withColumn(
        "_salt", spark_partition_id() % num_salts
    )
    salted_lookup = lookup.join(hot_keys, on, "left").withColumn(
        "_salt", expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
    )
    return (
        salted_df.drop("_salts")
        .join(salted_lookup.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def _estimate_hot_key_salts(df: DataFrame, on: list[str], max_salts: int) -> DataFrame:
    """Return up to ``MAX_SPLITS`` of the most frequent keys in a sample, with the salt count each needs."""
    fraction = min(1.0, SAMPLED_ROWS_PER_SALT / small_rows(df.sparkSession))
    num_salts = expr(f"least(count(*) div {SAMPLED_ROWS_PER_SALT} + 1, {max_salts})")
    sample = df.select(*quote_identifiers(on)).sample(fraction, seed=0)
    salt_counts = sample.groupBy(*quote_identifiers(on)).agg(num_salts.alias("_salts"))
    return checkpoint_table(
        salt_counts.filter("_salts > 1").orderBy(desc("_salts")).limit(MAX_SPLITS)
    )
